"""User sessions over a stream, where late rows extend or join sessions already reported.

The result table is the state: each micro-batch cuts its own rows into sessions, meets the
reported sessions of the same users, and records what has changed.  A session that became
part of another one is recorded with no events, which withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickreports.operators.joins import dealt, measured, stored
from clickreports.plans.sessions import user_sessions
from clickreports.streaming.batch_outputs import BatchOutputs
from clickreports.streaming.result_table import changes_writer, current_rows

KEYS = ["userId", "sessionStart"]
SCHEMA = "userId bigint, sessionStart bigint, sessionEnd bigint, events bigint, views bigint"


def joined_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Sessions (columns of ``SCHEMA``) with those of a user joined that overlap or lie at most
    ``gap`` seconds apart.  They are counted first."""
    sessions = dealt(sessions, sessions.count(), "userId")
    in_order = Window.partitionBy("userId").orderBy("sessionStart")
    reached = F.max("sessionEnd").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    idle = F.try_subtract("sessionStart", reached)
    # A difference too large for 64 bits is a gap as well.
    opens = (reached.isNotNull() & F.coalesce(idle > gap, F.lit(True))).cast("int")
    number = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        sessions.withColumn("opens", opens)
        .withColumn("number", number)
        .groupBy("userId", "number")
        .agg(
            F.min("sessionStart").alias("sessionStart"),
            F.max("sessionEnd").alias("sessionEnd"),
            F.sum("events").alias("events"),
            F.sum("views").alias("views"),
        )
        .drop("number")
    )


def session_writer(spark: SparkSession, table_path: str, gap: int = 1800):
    """``foreachBatch`` function that brings the sessions up to date with a batch of clicks."""
    outputs = BatchOutputs(spark, table_path)
    record = changes_writer(spark, table_path, KEYS, SCHEMA)

    def write(clicks: DataFrame, batch_id: int) -> None:
        if outputs.is_committed(batch_id):
            return
        found = user_sessions(clicks, gap).toDF("userId", "sessionStart", "sessionEnd", "events", "views")
        if outputs.last_batch() is None:
            record(found, batch_id)
            return
        found = stored(found)
        reported = current_rows(spark, table_path, KEYS, SCHEMA, up_to=batch_id - 1).where("events > 0")
        users = measured(found.select("userId").distinct())
        reported = stored(reported.join(users, "userId", "left_semi"))
        now = stored(joined_sessions(found.union(reported.select(*found.columns)), gap))
        gone = reported.join(now, KEYS, "left_anti").select(
            *KEYS, "sessionEnd", F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("views")
        )
        changed = now.join(reported, now.columns, "left_anti")
        record(changed.unionByName(gone), batch_id)

    return write


def current_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The sessions as of the last batch."""
    return current_rows(spark, table_path, KEYS, SCHEMA).where("events > 0")


def run_user_sessions(spark: SparkSession, clicks: DataFrame, state_root: str, gap: int = 1800) -> DataFrame:
    """Read what is in the stream now and return ``userId, sessionStart, sessionEnd, events, views``."""
    query = (
        clicks.writeStream.option("checkpointLocation", f"{state_root}/checkpoint")
        .foreachBatch(session_writer(spark, f"{state_root}/result", gap))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_sessions(spark, f"{state_root}/result")
