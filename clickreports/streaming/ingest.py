"""Ingest raw log files as they arrive, as a stream, into the typed click table.

The file source hands every micro-batch whole files (a file is never split
across batches).  In ``foreachBatch`` the batch's lines are numbered, every
file is checked against the log format, the typed rows of clean files are
written to the click table and rejected files, with their first bad line,
to the quarantine table.  Both are written once per batch through
``BatchOutputs``, so a batch replayed after a restart is written once, and
the checkpointed file log means no file is skipped or repeated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickreports.plans.log_files import rejected_files
from clickreports.sources.delimited import number_scanned_lines, scan_text_lines
from clickreports.sources.log_lines import TYPED_LINE_COLUMNS, typed_lines
from clickreports.streaming.batch_outputs import BatchOutputs

TYPED_SCHEMA = (
    "file_name string, line_no bigint, date bigint, productId bigint, eventName string, userId bigint"
)


def ingest_batch_writer(spark: SparkSession, table_path: str, quarantine_path: str):
    """``foreachBatch`` function for one micro-batch of raw log lines."""
    table = BatchOutputs(spark, table_path)
    quarantine = BatchOutputs(spark, quarantine_path)

    def write(scanned: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        lines = number_scanned_lines(scanned).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = rejected_files(lines).persist(StorageLevel.MEMORY_AND_DISK)
            quarantine.write(rejected, batch_id)
            clean = typed_lines(lines).join(rejected.select("file_name"), "file_name", "left_anti")
            table.write(clean.select(*TYPED_LINE_COLUMNS), batch_id)
            rejected.unpersist()
        finally:
            lines.unpersist()

    return write


def start_log_ingest(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Start the ingest stream over ``input_dir``; returns the ``StreamingQuery``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (
        scan_text_lines(reader, input_dir)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(ingest_batch_writer(spark, table_path, quarantine_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def ingested_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed click table written so far, without its batch columns."""
    return BatchOutputs(spark, table_path).read(TYPED_SCHEMA).select(*TYPED_LINE_COLUMNS)


def run_log_ingest(
    spark: SparkSession, input_dir: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest everything now in ``input_dir`` and return the typed click table."""
    query = start_log_ingest(
        spark,
        input_dir,
        f"{state_root}/clicks",
        f"{state_root}/quarantine",
        f"{state_root}/checkpoint",
        max_files_per_trigger,
    )
    query.awaitTermination()
    return ingested_rows(spark, f"{state_root}/clicks")
