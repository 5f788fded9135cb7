"""Abandoned carts over a stream: products added and not removed for some time.

Late rows count at their own time, however late, so no add or remove may be forgotten.  The
result table is the state: it keeps the distinct times at which a user added or removed a
product, and which of the adds still stand.  Each micro-batch meets the recorded times of the
same users and products, and records what has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickreports.operators.joins import dealt, stored
from clickreports.streaming.batch_outputs import BatchOutputs
from clickreports.streaming.result_table import changes_writer, current_rows

KEYS = ["userId", "productId", "at"]
SCHEMA = "userId bigint, productId bigint, at bigint, added boolean, removed boolean, kept boolean"


def kept_in_carts(actions: DataFrame, rows: int, wait: int = 3600) -> DataFrame:
    """Distinct ``userId, productId, at`` of about so many ``rows`` of ``actions``, with whether
    the product was ``added`` or ``removed`` then, and whether the add was ``kept``: no remove
    follows within ``wait`` seconds."""
    backwards = Window.partitionBy("userId", "productId").orderBy(F.desc("at"))
    next_removed = F.min(F.when(F.col("removed"), F.col("at"))).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A difference too large for 64 bits is longer than any wait.
    is_removed = F.coalesce(F.try_subtract(next_removed, F.col("at")) <= wait, F.lit(False))
    return (
        dealt(actions, rows, "userId", "productId")
        .groupBy(*KEYS)
        .agg(F.bool_or("added").alias("added"), F.bool_or("removed").alias("removed"))
        .withColumn("kept", F.col("added") & ~is_removed)
    )


def cart_writer(spark: SparkSession, table_path: str, wait: int = 3600):
    """``foreachBatch`` function that brings the carts up to date with a batch of clicks.

    One row of each batch has no product: its ``at`` is the latest time of any click, from
    which it is known whether a wait is over."""
    outputs = BatchOutputs(spark, table_path)
    record = changes_writer(spark, table_path, KEYS, SCHEMA)

    def write(clicks: DataFrame, batch_id: int) -> None:
        if outputs.is_committed(batch_id):
            return
        is_action = F.col("eventName").isin("add", "remove")
        is_known = F.col("userId").isNotNull() & F.col("productId").isNotNull() & F.col("date").isNotNull()
        rows, latest = clicks.agg(F.count_if(is_action), F.max("date")).first()
        is_add = F.col("eventName") == "add"
        actions = clicks.where(is_action & is_known).select(
            "userId", "productId", F.col("date").alias("at"), is_add.alias("added"), (~is_add).alias("removed")
        )
        if outputs.last_batch() is None:
            changed = kept_in_carts(actions, rows, wait)
        else:
            recorded = current_rows(spark, table_path, KEYS, SCHEMA, up_to=batch_id - 1)
            recorded = stored(recorded.join(actions.select("userId", "productId").distinct(), KEYS[:2], "left_semi"))
            both = actions.union(recorded.drop("kept"))
            now = kept_in_carts(both, rows + recorded.count(), wait)
            changed = now.join(recorded, now.columns, "left_anti")
        clock = spark.createDataFrame([(None, None, latest, False, False, False)], SCHEMA)
        record(changed.union(clock), batch_id)

    return write


def run_abandoned_carts(spark: SparkSession, clicks: DataFrame, state_root: str, wait: int = 3600) -> DataFrame:
    """Read what is in the stream now and return ``userId, productId, addedAt`` of all adds whose
    wait is over without a remove."""
    table = f"{state_root}/result"
    query = (
        clicks.writeStream.option("checkpointLocation", f"{state_root}/checkpoint")
        .foreachBatch(cart_writer(spark, table, wait))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = current_rows(spark, table, KEYS, SCHEMA)
    latest = rows.where("productId is null").agg(F.max("at")).first()[0]
    is_over = F.coalesce(F.try_subtract(F.lit(latest).cast("long"), F.col("at")) > wait, F.lit(True))
    return rows.where(F.col("kept") & is_over).select("userId", "productId", F.col("at").alias("addedAt"))
