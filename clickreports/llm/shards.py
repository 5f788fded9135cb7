"""Documents in shards of nearly equal size, over a fixed number of virtual slots.

A document's slot follows from its key alone and never changes.  Which shard a slot
belongs to is stored in a small versioned table; rebalancing writes a new version that
moves as few slots as it can, so that only their documents move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickreports.llm.tables import saved

SLOTS = 4096
#: Rebalancing stops once no shard is off the mean by more than this share.
TOLERANCE = 0.002


def with_slots(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row; size is the text's
    UTF-8 bytes plus one, and a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )


def edited_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A slot-to-shard map with nearly equal bytes in ``shards`` shards.

    Slots of ``current`` stay where they are unless their shard is gone or too full;
    the others go, largest first, to the shard with fewest bytes.
    """
    placed = {s: shard for s, shard in (current or {}).items() if shard < shards and s in sizes}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
    mean = sum(sizes.values()) / shards
    for slot in sorted(placed, key=lambda s: (sizes[s], s)):
        if load[placed[slot]] - sizes[slot] / 2 > mean * (1 + TOLERANCE):
            load[placed.pop(slot)] -= sizes[slot]
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        size, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (size + sizes[slot], shard))
    return placed


def rebalance(slotted: DataFrame, shards: int, maps: DataFrame | None = None) -> DataFrame:
    """``maps`` (``version, virtual_slot, shard``) with one more version for ``shards``
    shards.  At most ``SLOTS`` sums of bytes come to the driver."""
    sizes = dict(slotted.groupBy("virtual_slot").agg(F.sum("size")).collect())
    version, current = 0, None
    if maps is not None:
        version = maps.agg(F.max("version")).first()[0] or 0
        current = dict(maps.where(F.col("version") == version).select("virtual_slot", "shard").collect())
    rows = [(version + 1, slot, shard) for slot, shard in edited_map(sizes, shards, current).items()]
    schema = "version int, virtual_slot int, shard int"
    new = slotted.sparkSession.createDataFrame(rows, schema)
    return saved(new if maps is None else maps.union(new), "slot-map")


def sharded(slotted: DataFrame, maps: DataFrame) -> DataFrame:
    """``slotted`` with its ``shard`` by the newest map and ``place``, gapless from 0 in
    each shard: slot after slot, and within a slot by key.

    Null keys and texts have slots like others, repeated rows a place each; only sizes
    are kept of texts, however long.  No rows give no rows."""
    newest = maps.where(F.col("version") == (maps.agg(F.max("version")).first()[0] or 0))
    counts = slotted.groupBy("virtual_slot").count().join(newest, "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "virtual_slot", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        slotted.withColumn("rank", F.row_number().over(own) - 1)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("place", F.col("first") + F.col("rank"))
        .drop("first", "rank")
    )
