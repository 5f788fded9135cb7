"""Pipe-delimited output: '|' between fields, LF after every row, no header.

Values are written exactly as they are; there is no quoting.  Spark's CSV
writer would trim, quote empty strings and wrap values that start with its
comment character, so rows are formatted with column expressions and
written through the text source instead.  Because nothing is quoted, a value
holding '|' or LF could not be read back; ``check_delimitable``
rejects such results before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreports.functions.columns import join_fields
from clickreports.schema import typed_result
from clickreports.workspace import hadoop_fs, replacing


class UnwritableValueError(ValueError):
    """A value holds the field separator or a line break."""


def as_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: fields joined by '|', nulls as empty fields."""
    return df.select(join_fields(*[F.col(c) for c in df.columns]).alias("value"))


def check_delimitable(results: Mapping[str, DataFrame]) -> None:
    """Raise ``UnwritableValueError`` if any string value holds '|' or LF.

    All results are checked by one aggregate job, before any of them is
    written.
    """
    checks: list[DataFrame] = []
    for name, df in results.items():
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strings:
            continue
        bad = F.lit(False)
        for column in strings:
            bad = bad | F.coalesce(F.col(column).rlike(r"[|\n]"), F.lit(False))
        checks.append(df.where(bad).select(F.lit(name).alias("result")).limit(1))
    if not checks:
        return
    union = checks[0]
    for more in checks[1:]:
        union = union.unionByName(more)
    offending = union.limit(1).collect()
    if offending:
        raise UnwritableValueError(
            f"result {offending[0]['result']} holds a value with '|' or a line break"
        )


def write_delimited(
    df: DataFrame,
    path: str,
    num_files: int | None = 1,
    order: Sequence[Column] = (),
) -> None:
    """Replace the folder ``path`` with ``df`` as delimited text, once all of it is written.

    ``order`` sorts the rows over all files in the order of their names.  Without
    ``num_files`` there are as many files as the size of the result asks for.
    """
    if num_files == 1 or not order:
        out = df.repartition(num_files) if num_files else df
    else:
        out = df.repartitionByRange(*([num_files] if num_files else []), *order)
    if order:
        out = out.sortWithinPartitions(*order)
    with replacing(df.sparkSession, path) as new:
        as_lines(out).write.option("lineSep", "\n").text(new)


@dataclass(frozen=True)
class SinkTable:
    """A named delimited sink: a folder plus declared column names and types.

    ``register`` makes the name a session view over the folder with the
    declared columns, so SQL can query the sink by name.  Lines are split at '|' and
    nothing else is changed: quotes, white space and empty names come back as written.
    ``insert_overwrite`` checks a result against the declared columns and replaces the
    folder's rows.
    """

    name: str
    path: str
    names: tuple[str, ...]
    types: tuple[T.DataType, ...]

    def register(self, spark: SparkSession) -> None:
        """Create the sink as a session view over its folder (made if missing)."""
        fs, hpath = hadoop_fs(spark, self.path)
        if not fs.exists(hpath):
            fs.mkdirs(hpath)
        fields = F.split("value", r"\|", -1)
        columns = [
            (F.get(fields, i) if isinstance(kind, T.StringType) else F.get(fields, i).try_cast(kind)).alias(name)
            for i, (name, kind) in enumerate(zip(self.names, self.types, strict=True))
        ]
        self.lines(spark).select(*columns).createOrReplaceTempView(f"`{self.name}`")

    def insert_overwrite(
        self, spark: SparkSession, result: DataFrame, num_files: int | None = 1, order: Sequence[Column] = ()
    ) -> None:
        """Replace the sink's rows with ``result`` after checking its declared shape."""
        typed = typed_result(result, self.names, self.types)
        write_delimited(typed, self.path, num_files, order)
        self.register(spark)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The sink's rows read back with the declared columns."""
        return spark.table(f"`{self.name}`")

    def lines(self, spark: SparkSession) -> DataFrame:
        """The sink's rows exactly as written, one ``value`` line each."""
        return spark.read.option("lineSep", "\n").text(self.path)
