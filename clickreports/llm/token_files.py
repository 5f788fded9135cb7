"""Token ids of a corpus in binary blocks with constant-time access by document key.

A token file is a folder of Parquet rows, one per block of consecutive documents: the
raw ids one after another, where each document starts, and a minimal perfect hash over
the block's document keys.  A key hashes to a bucket, the bucket's seed sends it to a slot
of its own, and the slot has a fingerprint of the key and the document's number.  Blocks
are written by Spark's own writer, so a lost task leaves nothing behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickreports.llm.packing import small_batches
from clickreports.llm.tokens import check_short_ids, piece_encoder, tokenizer_path
from clickreports.llm.word_hashes import mixed

TOKENIZER = "word_bpe_49k.json"
#: Ends every document.
END_ID = 1
#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 20
#: Ids of the tokenizer need 16 bits.
ID_TYPE = np.dtype("<u2")
#: Stands for a missing key.
NO_KEY = -(1 << 63)

BLOCK_SCHEMA = (
    "part int, block int, first_key long, last_key long, n_ids long, ids binary, keys array<long>,"
    " starts array<long>, seeds array<int>, prints array<int>, slots array<int>"
)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds by bucket, and fingerprints and key numbers by slot, for distinct keys.

    Large buckets look for a seed that sends all their keys to free slots; a bucket
    of one key takes any free slot, stored as a negative seed."""
    hashes = mixed(keys.astype(np.int64).view(np.uint64))
    n, buckets = len(keys), len(keys) // 3 + 1
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(sizes)
    seeds, slots, free = np.zeros(buckets, np.int32), np.zeros(n, np.int32), np.ones(n, bool)
    single = []
    for b in np.argsort(-sizes, kind="stable").tolist():
        own = order[ends[b] - sizes[b] : ends[b]]
        if len(own) < 2:
            single += [(b, own[0])] if len(own) else []
            continue
        seed = 0
        while True:
            at = _slots(hashes[own], seed, n)
            if free[at].all() and len(set(at.tolist())) == len(own):
                break
            seed += 1
        seeds[b], slots[at], free[at] = seed, own, False
    for (b, key), slot in zip(single, np.flatnonzero(free).tolist(), strict=True):
        seeds[b], slots[slot] = -slot - 1, key
    return seeds, _prints(hashes)[slots], slots


def _slots(hashes: np.ndarray, seed, n: int) -> np.ndarray:
    return (mixed(hashes + np.asarray(seed).astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def _prints(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(33)).astype(np.int32)


def find_keys(keys: np.ndarray, seeds: np.ndarray, prints: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The number of each key in its block, or -1 where the fingerprint differs."""
    hashes = mixed(keys.astype(np.int64).view(np.uint64))
    seed = seeds[(hashes % np.uint64(len(seeds))).astype(np.int64)]
    slot = np.where(seed < 0, -seed - 1, _slots(hashes, np.maximum(seed, 0), len(slots)))
    return np.where(prints[slot] == _prints(hashes), slots[slot], -1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) into a new token file at ``path``.

    Documents are in ascending order of ``doc_id``, those without one first, each followed
    by ``END_ID``; a null text is that id alone.  Repeated keys keep all their documents."""
    encoder_path = check_short_ids(tokenizer or tokenizer_path(TOKENIZER))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = piece_encoder(encoder_path, False), TaskContext.get().partitionId(), 0
        keys, ids, total = [], [], 0
        for batch in small_batches(batches):
            for key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                own = np.frombuffer(encoder.encode(text or ""), "<u4").astype(ID_TYPE)
                keys.append(key)
                ids.append(np.append(own, ID_TYPE.type(END_ID)))
                total += len(ids[-1])
                if total >= BLOCK_IDS:
                    yield _block(part, block, keys, ids)
                    keys, ids, total, block = [], [], 0, block + 1
        if keys:
            yield _block(part, block, keys, ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _block(part: int, block: int, keys: list, ids: list) -> pa.RecordBatch:
    known = np.array([NO_KEY if k is None else k for k in keys], np.int64)
    distinct, first = np.unique(known, return_index=True)
    seeds, prints, slots = perfect_hash(distinct)
    starts = np.cumsum([0, *map(len, ids)])
    row = {
        "part": part,
        "block": block,
        "first_key": known[0],
        "last_key": known[-1],
        "n_ids": starts[-1],
        "ids": np.concatenate(ids).tobytes(),
        "keys": keys,
        "starts": starts,
        "seeds": seeds,
        "prints": prints,
        "slots": first[slots].astype(np.int32),
    }
    types = [pa.int32()] * 2 + [pa.int64()] * 3 + [pa.binary()] + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 3
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file with ``before``: the ids in all blocks before each."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    up_to = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("all_ids"))
    parts = parts.select("part", F.sum("all_ids").over(Window.orderBy("part").rowsBetween(*up_to)).alias("earlier"))
    own = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*up_to))
    before = F.coalesce("earlier", F.lit(0)) + F.coalesce("own", F.lit(0))
    places = sizes.withColumn("own", own).join(parts, "part").select("part", "block", before.alias("before"))
    return blocks.join(F.broadcast(places), ["part", "block"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in a token file.

    Each document is looked up by its key in its block's index; ``ids_crc32`` is taken
    over its ids as 32-bit numbers, the end mark included."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = np.frombuffer(one["ids"].as_buffer(), ID_TYPE).astype("<u4")
                starts = one["starts"].values.to_numpy()
                known = one["keys"].values.fill_null(NO_KEY).to_numpy()
                index = [one[c].values.to_numpy() for c in ("seeds", "prints", "slots")]
                # Documents that repeat a key follow the first of them.
                at = find_keys(known, *index)
                at = at + np.arange(len(known)) - np.searchsorted(known, known)
                sums = [zlib.crc32(ids[starts[i] : starts[i + 1]]) for i in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        one["keys"].values,
                        pa.array(starts[at] + one["before"].as_py()),
                        pa.array(starts[at + 1] - starts[at]),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return token_blocks(spark, path).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def fetch_ids(spark: SparkSession, path: str, key: int) -> list[int] | None:
    """The ids of one document by its key, or None: reads only blocks that can have it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    for block in blocks.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).toLocalIterator():
        index = (np.array(block[c], np.int64) for c in ("seeds", "prints", "slots"))
        at = int(find_keys(np.array([key]), *index)[0])
        if at >= 0 and block["keys"][at] == key:
            ids = np.frombuffer(block["ids"], ID_TYPE)
            return ids[block["starts"][at] : block["starts"][at + 1]].tolist()
    return None
