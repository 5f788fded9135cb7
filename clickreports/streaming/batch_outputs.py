"""Exactly-once outputs of ``foreachBatch``: one committed folder per micro-batch.

Spark may run a micro-batch's ``foreachBatch`` function again after a
restart, with the same batch id and the same rows.  ``BatchOutputs`` makes
such writes idempotent without overwriting or deleting anything:

* a batch whose commit record exists is skipped;
* otherwise its rows go to a new folder ``batch_id=<id>/attempt=<random>``
  and the record ``_commits/<id>`` naming that folder is created
  atomically;
* readers read only the folders named by commit records, so a partial
  folder of a stopped attempt is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickreports.workspace import list_names, read_small_text, write_small_text

COMMITS = "_commits"


class BatchOutputs:
    """Committed per-batch outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _record(self, batch_id: int) -> str:
        return f"{self.root}/{COMMITS}/{batch_id:012d}"

    def is_committed(self, batch_id: int) -> bool:
        return read_small_text(self.spark, self._record(batch_id)) is not None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows once; a repeated call for the same batch does nothing."""
        if self.is_committed(batch_id):
            return
        folder = f"{self.root}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        try:
            write_small_text(self.spark, self._record(batch_id), folder)
        except FileExistsError:
            # Another attempt of the same batch committed first; its rows are the same.
            pass

    def committed(self) -> list[int]:
        """The ids of all committed batches in order, from the records' names alone."""
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/{COMMITS}") if n.isdigit())

    def read(self, schema: str, batches: list[int] | None = None) -> DataFrame:
        """Rows of the committed batches (all, or those listed) with their ``batch_id``."""
        wanted = self.committed()
        if batches is not None:
            wanted = sorted(set(batches) & set(wanted))
        folders = [read_small_text(self.spark, self._record(b)) for b in wanted]
        if not folders:
            return self.spark.createDataFrame([], f"{schema}, batch_id int")
        return (
            self.spark.read.schema(f"{schema}, batch_id int, attempt string")
            .option("basePath", self.root)
            .parquet(*folders)
            .drop("attempt")
        )

    def last_batch(self) -> int | None:
        committed = self.committed()
        return committed[-1] if committed else None
