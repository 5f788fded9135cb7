"""Schemas of the click table and of the report results.

The click table keeps the log's own column names and order so that report
SQL written against the log runs unchanged.  Two types occur: 64-bit
integers and strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICK_COLUMNS = ("date", "productId", "eventName", "userId")

CLICK_SCHEMA = T.StructType(
    [
        T.StructField("date", T.LongType()),
        T.StructField("productId", T.LongType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("userId", T.LongType()),
    ]
)

# Declared result shapes of the five reports, by position.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "q1": T.StructType(
        [T.StructField("productId", T.LongType()), T.StructField("countProductView", T.LongType())]
    ),
    "q2": T.StructType(
        [T.StructField("eventName", T.StringType()), T.StructField("countEvent", T.LongType())]
    ),
    "q3": T.StructType([T.StructField("userId", T.LongType())]),
    "q4": T.StructType(
        [T.StructField("eventName", T.StringType()), T.StructField("countEvent", T.LongType())]
    ),
    "q5": T.StructType([T.StructField("countProductView", T.LongType())]),
}

REPORT_NAMES = ("q1", "q2", "q3", "q4", "q5")


class ResultShapeError(ValueError):
    """A result does not have the column count or types it was declared with."""


def bind_click_columns(
    source: DataFrame,
    date: Column | str,
    product_id: Column | str,
    event_name: Column | str,
    user_id: Column | str,
) -> DataFrame:
    """Bind four source expressions to the typed click columns, in order.

    Each argument is a column name or expression of ``source``; the result
    has exactly the click schema.  Casts follow Spark's rules, so callers
    that need strict parsing validate first (see ``sources.log_lines``).
    """

    def as_col(value: Column | str) -> Column:
        return F.col(value) if isinstance(value, str) else value

    exprs = [as_col(e) for e in (date, product_id, event_name, user_id)]
    return source.select(
        *[
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, CLICK_SCHEMA.fields, strict=True)
        ]
    )


def typed_result(
    result: DataFrame, names: Sequence[str], types: Sequence[T.DataType]
) -> DataFrame:
    """Give a result its declared column names, checking count and types by position.

    Unlike ``DataFrame.to``, which silently casts and fills, this raises
    ``ResultShapeError`` when the result has a different number of columns
    or a column of a different type than declared.
    """
    if len(names) != len(types):
        raise ResultShapeError(f"{len(names)} names declared for {len(types)} types")
    fields = result.schema.fields
    if len(fields) != len(types):
        raise ResultShapeError(
            f"result has {len(fields)} columns, {len(types)} declared: {result.columns}"
        )
    for position, (field, declared) in enumerate(zip(fields, types, strict=True), start=1):
        if field.dataType != declared:
            raise ResultShapeError(
                f"column {position} ({field.name}) is {field.dataType.simpleString()}, "
                f"declared {declared.simpleString()}"
            )
    return result.toDF(*names)


def typed_report(result: DataFrame, report: str) -> DataFrame:
    """``typed_result`` with the declared shape of one of the five reports."""
    schema = REPORT_SCHEMAS[report]
    return typed_result(result, schema.names, [f.dataType for f in schema.fields])
