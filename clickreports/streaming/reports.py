"""Streaming versions of the click reports.

Each ``*_stream`` function turns a streaming click DataFrame into a
streaming aggregation; ``run_*`` functions run it over a source folder to
completion (``availableNow``) against a result table and return the current
result.  The same aggregations run continuously with a processing-time
trigger through ``result_table.start_update_stream``.

No watermark is set where late rows must count (every report but
``windowed_counts_with_watermark``): their state keeps one row per key,
which is what the result holds anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickreports.functions.columns import calendar_seconds
from clickreports.operators.relational import filter_event, filter_user
from clickreports.schema import CLICK_SCHEMA
from clickreports.streaming.batch_outputs import BatchOutputs
from clickreports.streaming.result_table import current_rows, start_update_stream


def read_click_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Click rows of the Parquet files arriving in ``folder``, as a stream."""
    reader = spark.readStream.schema(CLICK_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def event_time(clicks: DataFrame) -> DataFrame:
    """Add ``event_time``, the ``date`` seconds as a timestamp."""
    return clicks.withColumn("event_time", F.timestamp_seconds(calendar_seconds(F.col("date"))))


def product_views_stream(clicks: DataFrame, event_name: str = "view") -> DataFrame:
    return filter_event(clicks, event_name).groupBy("productId").agg(
        F.count(F.lit(1)).alias("countProductView")
    )


def event_counts_stream(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("eventName").agg(F.count(F.lit(1)).alias("countEvent"))


def user_event_counts_stream(clicks: DataFrame, user_id: int = 47) -> DataFrame:
    return event_counts_stream(filter_user(clicks, user_id))


def user_kinds_stream(clicks: DataFrame) -> DataFrame:
    """Distinct event names seen so far per user: ``userId, kinds``.

    The (user, name) pairs are de-duplicated in state first, so repeated and
    late rows change nothing; a null name is one kind.
    """
    pairs = clicks.select("userId", "eventName").dropDuplicates(["userId", "eventName"])
    return pairs.groupBy("userId").agg(F.count(F.lit(1)).alias("kinds"))


def hourly_event_counts_stream(clicks: DataFrame) -> DataFrame:
    """Rows per UTC hour of event time and event name, late rows included.

    Rows whose time has no calendar date count under a null hour.
    """
    date = calendar_seconds(F.col("date"))
    hour = F.timestamp_seconds(date - F.pmod(date, F.lit(3600))).alias("window_start")
    return clicks.groupBy(hour, "eventName").agg(F.count(F.lit(1)).alias("countEvent"))


def windowed_counts_with_watermark_stream(clicks: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly counts that are final once the watermark passes the hour.

    Rows later than ``delay`` behind the largest event time seen are dropped;
    in append mode each hour is emitted once, when it closes.
    """
    timed = event_time(clicks).withWatermark("event_time", delay)
    return timed.groupBy(F.window("event_time", "1 hour").alias("w"), "eventName").agg(
        F.count(F.lit(1)).alias("countEvent")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "eventName", "countEvent"
    )


def _run_to_result(spark, aggregated: DataFrame, state_root: str, keys: list[str], schema: str) -> DataFrame:
    table = f"{state_root}/result"
    query = start_update_stream(aggregated, table, f"{state_root}/checkpoint", keys, schema)
    query.awaitTermination()
    return current_rows(spark, table, keys, schema)


def run_product_views(spark, clicks: DataFrame, state_root: str) -> DataFrame:
    return _run_to_result(
        spark, product_views_stream(clicks), state_root, ["productId"],
        "productId bigint, countProductView bigint",
    )


def run_event_counts(spark, clicks: DataFrame, state_root: str) -> DataFrame:
    return _run_to_result(
        spark, event_counts_stream(clicks), state_root, ["eventName"], "eventName string, countEvent bigint"
    )


def run_user_event_counts(spark, clicks: DataFrame, state_root: str, user_id: int = 47) -> DataFrame:
    return _run_to_result(
        spark, user_event_counts_stream(clicks, user_id), state_root, ["eventName"],
        "eventName string, countEvent bigint",
    )


def run_hourly_event_counts(spark, clicks: DataFrame, state_root: str) -> DataFrame:
    return _run_to_result(
        spark,
        hourly_event_counts_stream(clicks),
        state_root,
        ["window_start", "eventName"],
        "window_start timestamp, eventName string, countEvent bigint",
    )


def top_users_writer(spark: SparkSession, table_path: str, min_kinds: int, k: int):
    """``foreachBatch`` function keeping the top ``k`` qualifying user ids.

    Qualification only ever grows (kinds never decrease), so the new top
    ``k`` is the top ``k`` of the previous one together with the users whose
    kind count changed in this batch and now reaches ``min_kinds``.  Each
    batch records its complete top ``k``.
    """
    outputs = BatchOutputs(spark, table_path)

    def write(changed: DataFrame, batch_id: int) -> None:
        if outputs.is_committed(batch_id):
            return
        candidates = changed.where(F.col("kinds") >= F.lit(min_kinds)).select("userId")
        earlier = [b for b in outputs.committed() if b < batch_id]
        if earlier:
            previous = outputs.read("userId bigint", [earlier[-1]]).select("userId")
            candidates = candidates.unionByName(previous)
        best = candidates.distinct().orderBy(F.col("userId").desc()).limit(k)
        outputs.write(best, batch_id)

    return write


def run_complete_users(
    spark: SparkSession, clicks: DataFrame, state_root: str, min_kinds: int = 4, k: int = 5
) -> DataFrame:
    """Top ``k`` user ids with ``min_kinds`` kinds over the stream, highest first."""
    table = f"{state_root}/result"
    query: StreamingQuery = (
        user_kinds_stream(clicks)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .foreachBatch(top_users_writer(spark, table, min_kinds, k))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    outputs = BatchOutputs(spark, table)
    latest = outputs.last_batch()
    if latest is None:
        return spark.createDataFrame([], "userId bigint")
    return outputs.read("userId bigint", [latest]).select("userId").distinct().orderBy(F.col("userId").desc())


def run_windowed_counts_with_watermark(
    spark: SparkSession, clicks: DataFrame, state_root: str, delay: str = "1 hour"
) -> DataFrame:
    """Closed hours written once each by the file sink (exactly once through its log)."""
    out = f"{state_root}/result"
    query = (
        windowed_counts_with_watermark_stream(clicks, delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
