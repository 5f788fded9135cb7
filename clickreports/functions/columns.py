"""Built-in column expressions for log lines, report lines and time buckets.

Everything here is a composition of ``pyspark.sql.functions``, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def field_text(value: Column) -> Column:
    """A value as written in a delimited line: plain decimal, null as empty."""
    return F.coalesce(value.cast("string"), F.lit(""))


def join_fields(*values: Column) -> Column:
    """Fields joined with '|', a null field written as an empty field.

    ``concat_ws`` would drop null fields together with their separator, so
    every field goes through ``field_text`` first.
    """
    parts: list[Column] = []
    for i, value in enumerate(values):
        if i:
            parts.append(F.lit("|"))
        parts.append(field_text(value))
    return F.concat(*parts)


# Epoch seconds of 0001-01-01 and of 10000-01-01.
FIRST_SECOND, END_SECOND = -62135596800, 253402300800


def calendar_seconds(seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999, else null: no date stands for them."""
    return F.when((seconds >= FIRST_SECOND) & (seconds < END_SECOND), seconds)


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value (negative: days before 1970).

    Null outside the years 1 to 9999.  The session time zone plays no part.
    """
    return F.date_from_unix_date(F.floor(calendar_seconds(seconds) / F.lit(86400)).cast("int"))
