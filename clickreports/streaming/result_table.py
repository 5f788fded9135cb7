"""A result table that a streaming query keeps current, batch after batch.

A stateful aggregation in update mode emits, per micro-batch, the keys whose
value changed.  ``foreachBatch`` writes those rows once per batch through
``BatchOutputs``, so a batch Spark replays after a restart is written once.
The current result is, per key, the row of the highest batch.  Every
``compact_every`` batches the writer folds the current rows into a
write-once snapshot, so reading the result aggregates the latest snapshot
and the batches after it, not the whole history.

Progress and aggregation state live in the query's checkpoint folder, so a
restart resumes after the last committed batch without counting any row
twice.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickreports.streaming.batch_outputs import BatchOutputs
from clickreports.workspace import list_names, read_small_text, write_small_text


SNAPSHOTS = "_snapshots"
COMPACT_EVERY = 50


def changes_writer(
    spark: SparkSession,
    table_path: str,
    keys: Sequence[str],
    schema: str,
    compact_every: int = COMPACT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function recording one batch's changed rows.

    After every ``compact_every``-th batch the current rows are written as a
    snapshot.
    """
    outputs = BatchOutputs(spark, table_path)

    def write(changes: DataFrame, batch_id: int) -> None:
        outputs.write(changes, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_snapshot(spark, table_path, keys, schema, batch_id)

    return write


def _latest_snapshot(spark: SparkSession, table_path: str, up_to: int | None = None) -> tuple[int, str] | None:
    names = sorted(n for n in list_names(spark, f"{table_path}/{SNAPSHOTS}") if n.isdigit())
    names = [n for n in names if up_to is None or int(n) <= up_to]
    if not names:
        return None
    return int(names[-1]), read_small_text(spark, f"{table_path}/{SNAPSHOTS}/{names[-1]}")


def write_snapshot(
    spark: SparkSession, table_path: str, keys: Sequence[str], schema: str, batch_id: int
) -> None:
    """Write the current rows up to ``batch_id`` as a snapshot (once per batch id)."""
    record = f"{table_path}/{SNAPSHOTS}/{batch_id:012d}"
    if read_small_text(spark, record) is not None:
        return
    folder = f"{table_path}/snapshot={batch_id}-{uuid.uuid4().hex[:8]}"
    current_rows(spark, table_path, keys, schema, up_to=batch_id).write.parquet(folder)
    try:
        write_small_text(spark, record, folder)
    except FileExistsError:
        pass


def start_update_stream(
    aggregated: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: Sequence[str],
    schema: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``aggregated`` in update mode, writing its changes to ``table_path``.

    ``keys`` and ``schema`` describe the result rows (key columns first).

    ``available_now`` processes everything present in the source in as many
    batches as the source options say and then stops; otherwise the query
    runs every ``processing_time``.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(changes_writer(aggregated.sparkSession, table_path, keys, schema))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_rows(
    spark: SparkSession,
    table_path: str,
    keys: Sequence[str],
    schema: str,
    up_to: int | None = None,
) -> DataFrame:
    """Per key, the row written by the latest batch (all columns of ``schema``).

    Reads the latest snapshot (up to ``up_to``, if given) and the committed
    batches after it.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    values = [n for n in names if n not in keys]
    outputs = BatchOutputs(spark, table_path)
    snapshot = _latest_snapshot(spark, table_path, up_to)
    after = -1 if snapshot is None else snapshot[0]
    batches = [b for b in outputs.committed() if b > after and (up_to is None or b <= up_to)]
    changes = outputs.read(schema, batches)
    if snapshot is not None:
        base = spark.read.schema(schema).parquet(snapshot[1]).withColumn("batch_id", F.lit(after))
        changes = base.unionByName(changes)
    if len(batches) + (snapshot is not None) == 1:
        # A batch, like a snapshot, has one row for each key.
        return changes.select(*keys, *values)
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
