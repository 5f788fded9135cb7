"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickreports.workspace import fresh_dir

#: A side of a join is broadcast up to about this many bytes; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back, so that lost executors cost no recomputation of what is above."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, purpose: str, column: str, parts: int) -> DataFrame:
    """Like ``saved``, with the rows dealt into ``parts`` by a column.  Tables saved by the same
    column into as many parts are joined on it without moving their rows."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
    name = "saved_" + path.rsplit("-", 1)[1]
    writer = df.write.bucketBy(parts, column).option("compression", "zstd").option("path", path)
    writer.saveAsTable(name, format="parquet")
    table = spark.table(name)
    # Only the name goes; the files were written to a path of their own.
    spark.sql(f"drop table {name}")
    return table


def fits_broadcast(table: DataFrame, limit: int | None = None) -> bool:
    """Whether a saved table has at most ``limit`` bytes of values, by reading them all."""
    varies = ("string", "binary", "array", "struct", "map")
    sizes = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) if kind.startswith(varies) else F.lit(0)
        for name, kind in table.dtypes
    ]
    size = table.agg(F.sum(sum(sizes, F.lit(8 * len(sizes))).cast("long"))).first()[0]
    return (size or 0) <= (BROADCAST_BYTES if limit is None else limit)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A saved table, marked for broadcast if its size allows it."""
    return F.broadcast(table) if fits_broadcast(table) else table


def named_rows(docs: DataFrame, names: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` that the saved table ``names`` has by ``doc_id`` and ``text_key``
    (the text's hash), or with ``how="left_anti"`` all others.  Other texts under the same
    id are other rows, and null ids equal each other."""
    names = broadcast_if_small(names)
    same = docs["doc_id"].eqNullSafe(names["doc_id"]) & (F.xxhash64(docs["text"]) == names["text_key"])
    return docs.join(names, same, how)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
