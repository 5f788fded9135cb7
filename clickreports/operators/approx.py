"""Approximate aggregates for logs too large for exact distinct counts or sorts.

All are single-pass, mergeable sketches evaluated inside Spark's aggregate
operators, so tasks build partial sketches and only sketches are shuffled:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``); with
  ``lg_config_k = 14`` the relative standard error is about 0.8%, so an
  error of 5% is beyond six standard errors.  Small groups stay in the
  sketch's exact list mode.
* quantiles use ``percentile_approx``, whose rank error is at most
  ``N / accuracy``.
* heavy hitters use ``approx_top_k``, a frequent-items sketch whose count
  error is bounded by a small fraction of the rows it has seen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000
#: Items a heavy-hitter sketch tracks for every value that it may report.
TRACKED_PER_ITEM = 50
#: The most items that a sketch can track: values are counted exactly where more are needed.
MOST_TRACKED = 1_000_000


def approx_distinct(column: str, lg_config_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``column`` (at least 1 when any)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k))


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, name: str, lg_config_k: int = DISTINCT_LG_K
) -> DataFrame:
    """Estimated distinct ``column`` values per key group, as ``*keys, name``."""
    return df.groupBy(*keys).agg(approx_distinct(column, lg_config_k).cast("long").alias(name))


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability ``p`` with ``value``, a member of ``column`` near rank ``p*N``.

    No rows when ``df`` is empty.
    """
    probs = [float(p) for p in probabilities]
    quantiles = df.agg(
        F.percentile_approx(F.col(column), probs, accuracy).alias("values")
    ).where(F.col("values").isNotNull())
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
    return quantiles.select(F.explode(pairs).alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.value").alias("value")
    )


def heavy_hitters(
    df: DataFrame, column: str, share: float, count_name: str = "approx_count",
) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the non-null rows, in one pass.

    Let T be the number of non-null values and c(v) each value's count.  The
    sketch's count error is far below ``share * T / 4`` (it tracks
    ``100 / share`` items), so reporting values whose estimate reaches
    ``3/4 * share * T`` returns every value with c(v) >= share*T and none
    with c(v) < share*T/2.  At most ``1 / (3/4 * share)`` values can reach
    that, and the sketch is asked for ``ceil(2 / share)`` of them.  T is
    counted exactly in the same aggregate.  Shares below 0.0001 need more items
    than a sketch can track; for them every value is counted.
    """
    k = math.ceil(2 / share)
    known = df.where(F.col(column).isNotNull())
    if k * TRACKED_PER_ITEM > MOST_TRACKED:
        counts = known.groupBy(F.col(column).alias("item")).count()
        items = counts.select(F.struct("item", "count").alias("t"), F.lit(known.count()).alias("total"))
    else:
        top = known.agg(
            F.expr(f"approx_top_k(`{column}`, {k}, {k * TRACKED_PER_ITEM})").alias("top"),
            F.count(F.lit(1)).alias("total"),
        )
        items = top.select(F.explode("top").alias("t"), "total")
    return items.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("total")).select(
        F.col("t.item").alias(column), F.col("t.count").cast("long").alias(count_name)
    )
