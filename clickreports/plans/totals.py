"""Running totals kept by merging clean log files into a totals table, once per file.

A run leaves out the files merged before, checks the others, counts the rows of the
clean ones per key, and upserts those counts into the totals: a full outer join of the
old totals with the new counts.  The totals and the list of merged files are published
together as one new state, so a file is merged at most once, and a run stopped midway
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreports.operators.joins import measured
from clickreports.operators.relational import filter_event
from clickreports.plans.versioned import VersionedState
from clickreports.sources.log_lines import bad_files, typed_lines


def product_view_counts_per_file(rows: DataFrame) -> DataFrame:
    """``file_name, productId, n``: view rows per product within each file."""
    return filter_event(rows).groupBy("file_name", "productId").agg(F.count(F.lit(1)).alias("n"))


def event_counts_per_file(rows: DataFrame) -> DataFrame:
    """``file_name, eventName, n``: rows per event name within each file."""
    return rows.groupBy("file_name", "eventName").agg(F.count(F.lit(1)).alias("n"))


def merge_clean_files(
    spark: SparkSession,
    lines: DataFrame,
    state_root: str,
    counts_per_file: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    count_name: str,
) -> DataFrame:
    """Merge every clean file of ``lines`` not merged yet; return the totals.

    Totals have ``*keys, count_name, n_files`` (files holding the key).  Rejected files
    stay out and are checked again by the next run.
    """
    state = VersionedState(spark, state_root)
    record = state.current()
    if record:
        totals = spark.read.parquet(f"{record['folder']}/totals")
        merged = spark.read.parquet(f"{record['folder']}/merged_files")
        lines = lines.join(measured(merged), "file_name", "left_anti")
    pending = lines.select("file_name").distinct()
    clean = measured(pending.join(bad_files(lines), "file_name", "left_anti"))
    if record and clean.isEmpty():
        return totals

    counts = counts_per_file(typed_lines(lines).join(clean, "file_name", "left_semi"))
    new = counts.groupBy(*keys).agg(F.sum("n").alias(count_name), F.count(F.lit(1)).alias("n_files"))
    if record:
        same = [totals[k].eqNullSafe(new[k]) for k in keys]
        new = totals.join(new, same, "full_outer").select(
            *(F.coalesce(totals[k], new[k]).alias(k) for k in keys),
            *(
                (F.coalesce(totals[c], F.lit(0)) + F.coalesce(new[c], F.lit(0))).alias(c)
                for c in (count_name, "n_files")
            ),
        )
        clean = merged.union(clean)
    step = record["step"] + 1 if record else 0
    folder = state.new_folder(step)
    new.write.parquet(f"{folder}/totals")
    clean.write.parquet(f"{folder}/merged_files")
    state.publish(step, {"folder": folder})
    return spark.read.parquet(f"{folder}/totals")


def merge_product_view_totals(spark: SparkSession, lines: DataFrame, state_root: str) -> DataFrame:
    """``productId, countProductView, n_files`` over all merged clean files."""
    return merge_clean_files(
        spark, lines, state_root, product_view_counts_per_file, ["productId"], "countProductView"
    )


def merge_event_count_totals(spark: SparkSession, lines: DataFrame, state_root: str) -> DataFrame:
    """``eventName, countEvent, n_files`` over all merged clean files."""
    return merge_clean_files(
        spark, lines, state_root, event_counts_per_file, ["eventName"], "countEvent"
    )
