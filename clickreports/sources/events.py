"""Map the shared ``events`` table onto the click schema.

``events`` has ``ts`` (a timestamp without time zone), ``user_id``,
``event_type`` and a JSON text ``props``.  It has no product column; the
integer under key ``k`` of ``props`` stands in for the product id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreports.schema import bind_click_columns

_MICROS_PER_SECOND = 1_000_000


def epoch_seconds_floor(ts_column: str, ts_type: T.DataType) -> Column:
    """Whole epoch seconds of a timestamp column, rounded down (never to nearest).

    A timestamp without time zone is read as UTC wall-clock time by measuring
    its distance from 1970-01-01 00:00, which involves no time zone at all; a
    timestamp with time zone is an instant already.  Integer arithmetic keeps
    every microsecond exact.
    """
    if isinstance(ts_type, T.TimestampNTZType):
        micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts_column}`)"
    else:
        micros = f"unix_micros(`{ts_column}`)"
    return F.expr(
        f"({micros} - pmod({micros}, {_MICROS_PER_SECOND})) div {_MICROS_PER_SECOND}"
    ).cast("long")


def json_integer_k(props: Column) -> Column:
    """The integer under key ``k`` of a JSON object text, else null.

    ``from_json`` with a bigint field rejects strings, decimals, booleans and
    numbers beyond 64 bits.  It also reads an object with other text after it,
    so the text must stand as the one element of an array, too.
    """
    number = F.from_json(props, "k BIGINT", {"allowSingleQuotes": "false"}).getField("k")
    elements = F.json_array_length(F.concat(F.lit("["), props, F.lit("]")))
    return F.when(elements == 1, number)


def events_as_clicks(events: DataFrame) -> DataFrame:
    """One click row per events row; nothing filtered, trimmed or renamed.

    ``date`` is ``ts`` in whole epoch seconds rounded down, ``productId`` the
    integer under ``k`` in ``props`` (null when absent or not an integer),
    ``eventName`` is ``event_type`` unchanged and ``userId`` is ``user_id``.
    """
    seconds = epoch_seconds_floor("ts", events.schema["ts"].dataType)
    return bind_click_columns(
        events,
        date=seconds,
        product_id=json_integer_k(F.col("props")),
        event_name=F.col("event_type"),
        user_id=F.col("user_id"),
    )
