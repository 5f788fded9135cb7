"""Filters, counts, distinct pairs, top-k and row numbering over DataFrames.

Every function takes its input as an argument and returns a lazy DataFrame.
Equality on names is exact: case, white space and Unicode all matter, and a
null name is a value of its own wherever rows are grouped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickreports.operators.joins import measured, stored


def filter_event(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    """Rows whose ``eventName`` equals ``event_name`` exactly (pushed to the scan)."""
    return clicks.where(F.col("eventName") == F.lit(event_name))


def filter_user(clicks: DataFrame, user_id: int = 47) -> DataFrame:
    """Rows of one user (pushed to the scan)."""
    return clicks.where(F.col("userId") == F.lit(user_id).cast("long"))


def project_alias(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{"new_name": column_or_expression}``, duplicates kept."""
    return df.select(
        *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    )


def count_by_key(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Rows per key combination, nulls forming groups of their own.

    Spark aggregates partially before the shuffle, so a key holding a large
    share of the rows becomes one partial row per task, not a hot partition.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def distinct_pairs(df: DataFrame, first: str = "userId", second: str = "eventName") -> DataFrame:
    """Each distinct (first, second) pair once; a null second value is its own pair."""
    return df.select(first, second).distinct()


def kinds_per_user(clicks: DataFrame, count_name: str = "eventKinds") -> DataFrame:
    """Distinct event names per user, a null name counting as one kind.

    Two aggregations on purpose: the distinct (user, name) pairs are formed
    first, with duplicates removed on the map side, and then counted per
    user.  ``count(DISTINCT eventName)`` would ignore the null name, and
    collecting names into sets would hold a user's names in one buffer.
    """
    pairs = distinct_pairs(clicks, "userId", "eventName")
    return pairs.groupBy("userId").agg(F.count(F.lit(1)).alias(count_name))


def having_min_kinds(
    kinds: DataFrame, min_kinds: int = 4, count_name: str = "eventKinds"
) -> DataFrame:
    """Users whose kind count is at least ``min_kinds``."""
    return kinds.where(F.col(count_name) >= F.lit(min_kinds))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``k``
    rows and only those meet in the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1 to ``k`` in ``rank_name``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so at most ``k`` rows per group leave every task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).where(
        F.col(rank_name) <= F.lit(k)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    position_name: str = "pos",
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each ``group``, without a single-task window.

    The rows are sorted with a distributed range sort and checkpointed to the
    session's checkpoint folder, which fixes their partitions and order.  The
    rows of each partition then carry consecutive ids; one small aggregate
    per partition (and per group) gives every partition's starting number.
    Neither the whole result nor a whole group ever meets in one task, and the
    sorted rows are not moved again.
    """
    ordered = stored(df.orderBy(*[F.col(g) for g in group], *order))
    with_id = ordered.withColumn("_row_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_row_id"), 33)
    )
    keys = [*group, "_part"]
    per_part = with_id.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_part_rows"), F.min("_row_id").alias("_first_id")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        *keys,
        "_first_id",
        F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    offsets = offsets.select(*[F.col(k).alias(f"_o{k}") for k in keys], "_first_id", "_before")
    offsets = measured(offsets)
    # Group values may be null, so the keys are matched null-safely.
    condition = [with_id[k].eqNullSafe(offsets[f"_o{k}"]) for k in keys]
    joined = with_id.join(offsets, on=condition, how="inner")
    return joined.withColumn(
        position_name, F.col("_before") + F.col("_row_id") - F.col("_first_id") + F.lit(1)
    ).drop("_row_id", "_part", "_first_id", "_before", *[f"_o{k}" for k in keys])
