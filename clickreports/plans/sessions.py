"""User sessions: each user's clicks split wherever the user was idle too long.

A session is a maximal run of a user's rows, in time order, in which no two
consecutive rows lie more than ``gap`` seconds apart.  Output, one row per
session: ``userId, session_start, session_end`` (epoch seconds),
``n_events`` (rows, repeats included) and ``n_views``.

A window over each user's rows would sort all of one user's rows in one
task; one user may hold a large share of the log.  The rows are therefore
cut into (user, time bucket) pieces of ``bucket`` seconds.  Each piece is
split into sessions of its own, and those that continue across the edge of a
piece are merged afterwards, from one row per piece and session.  The clicks
are shuffled once, and what is ordered by user grows with the time span only.
The number of tasks grows with the number of clicks, so that no task needs more
memory for a longer log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreports.operators.joins import dealt


def user_sessions(clicks: DataFrame, gap: int = 1800, bucket: int = 3600) -> DataFrame:
    """Sessions of every user separated by more than ``gap`` idle seconds.

    The clicks are counted first."""
    n = clicks.count()
    rows = clicks.select(
        "userId",
        "date",
        F.coalesce(F.col("eventName") == F.lit("view"), F.lit(False)).cast("long").alias("_view"),
        F.floor(F.col("date") / F.lit(bucket)).cast("long").alias("_piece"),
    )
    parts = _numbered(dealt(rows, n, "userId", "_piece"), ["userId", "_piece"], "date", "date", gap).groupBy(
        "userId", "_piece", "_session"
    ).agg(
        F.min("date").alias("_start"),
        F.max("date").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.sum("_view").alias("_views"),
    )
    return (
        _numbered(dealt(parts.drop("_session"), n, "userId"), ["userId"], "_start", "_end", gap)
        .groupBy("userId", "_session")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_events").alias("n_events"),
            F.sum("_views").alias("n_views"),
        )
        .drop("_session")
    )


def _numbered(rows: DataFrame, group: list[str], start: str, end: str, gap: int) -> DataFrame:
    """``rows`` with ``_session``, which counts the idle gaps before a row in its group."""
    in_order = Window.partitionBy(*group).orderBy(start)
    idle: Column = F.try_subtract(F.col(start), F.lag(end).over(in_order))
    is_first = F.row_number().over(in_order) == 1
    # A difference too large for 64 bits is a gap as well.
    opens = (~is_first & F.coalesce(idle > gap, F.lit(True))).cast("int")
    # A range frame gives rows with equal times the same number.
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(so_far)).drop("_opens")
