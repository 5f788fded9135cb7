"""Exact duplicates by a perfect-hash index over the texts of earlier documents.

Texts are equal if they differ only in white space.  The digests of all texts seen so far
are kept in an index that later runs read again: its rows are small minimal perfect hash
tables whose slots hold a whole digest and the document that won.  New documents are
counted by digest first, so a text with a billion copies is looked up once.  What the index
does not have is grouped among the new documents themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import broadcast_if_small, saved
from clickreports.llm.word_hashes import mixed

#: Runs of white space other than a single blank, which stays as it is.
LOOSE_SPACE = r" [ \t-\r]+|[\t-\r][ \t-\r]*"
#: Digests in one table of the index, about; it is built and searched in one piece.
TABLE_DIGESTS = 1 << 15


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space as one blank; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), LOOSE_SPACE, " "), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of every row, saved: what all other steps work on."""
    return saved(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")


def index_digests(digests: DataFrame) -> DataFrame:
    """The index of ``digests`` (``doc_id, digest``): ``tables, number, widths, bits, digests,
    winners``, a row for each of its hash tables.

    The smallest ``doc_id`` of a digest wins; null ones only where there is no other.  No
    rows give an index without rows.  The result can be written and read by later runs.
    """
    distinct = saved(digests.groupBy("digest").agg(F.min("doc_id").alias("winner")), "distinct-digests")
    tables = distinct.count() // TABLE_DIGESTS + 1
    kind = distinct.schema["winner"].dataType.simpleString()

    def build(rows: pa.Table) -> pa.Table:
        words = _words(rows["digest"])
        levels = perfect_levels(words)
        order = np.argsort(find_slots(words, levels))
        return pa.table(
            {
                "tables": pa.array([tables], pa.int32()),
                "number": rows["number"][:1],
                "widths": pa.array([[len(bits) for bits in levels]], pa.list_(pa.int32())),
                "bits": [np.packbits(np.concatenate(levels)).tobytes()],
                "digests": [words[order].tobytes()],
                "winners": pa.array([rows["winner"].take(pa.array(order)).to_pylist()], pa.list_(rows["winner"].type)),
            }
        )

    schema = f"tables int, number int, widths array<int>, bits binary, digests binary, winners array<{kind}>"
    numbered = distinct.withColumn("number", _table_number(F.lit(tables)))
    return saved(numbered.groupBy("number").applyInArrow(build, schema), "digest-index")


def _table_number(tables: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), tables).cast("int")


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mixed(words[:, level % 4] + np.uint64(level)) % np.uint64(width)).astype(np.int64)


def perfect_levels(words: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct digests (four 64-bit words each).

    On each level, digests with a place of their own mark it and are done; the others go
    on to the next.  A digest's slot is the number of marks before its own."""
    levels = []
    while len(words):
        at = _places(words, len(levels), 2 * len(words))
        levels.append(np.bincount(at, minlength=2 * len(words)) == 1)
        words = words[~levels[-1][at]]
    return levels


def find_slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest, or -1.  Digests that were not hashed may get any slot."""
    slots, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _places(words[left], level, len(bits))
        found, rank = bits[at], np.cumsum(bits)
        slots[left[found]] = before + rank[at[found]] - 1
        left, before = left[~found], before + rank[-1]
    return slots


def mark_repeats(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row of ``digests``.

    ``keep_id`` is the document of the same text that stays: the one that ``index`` names,
    else the smallest ``doc_id`` among ``digests``, which may hold the indexed documents too.
    ``group_size`` counts rows of ``digests``.  Rows that repeat an id with its text are alike
    in all columns; a null id is kept only where its text has no other.
    """
    groups = saved(
        digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    known = saved(_looked_up(groups, index), "known-groups")
    # Rows without a partner are groups of their own, so only the others are joined.
    shared = saved(
        groups.join(known, "digest", "left")
        .select("digest", F.coalesce("winner", "keep_id").alias("keep_id"), "group_size", F.col("keep_id").alias("least"))
        .where("group_size > 1 or not keep_id <=> least")
        .drop("least"),
        "shared-digests",
    )
    joined = digests.join(broadcast_if_small(shared), "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def _looked_up(groups: DataFrame, index: DataFrame) -> DataFrame:
    """``digest, winner`` of the digests that the index has."""
    kind = groups.schema["keep_id"].dataType.simpleString()
    first = index.select("tables").first()
    tables = first[0] if first else 1
    # Where there are more digests than slots, each table goes to several groups of digests.
    copies = groups.count() // (tables * TABLE_DIGESTS) + 1

    def look_up(rows: pa.Table, table: pa.Table) -> pa.Table:
        if not table.num_rows or not rows.num_rows:
            return pa.table({"digest": rows["digest"][:0], "winner": pa.array([], winner_type(table))})
        words = _words(rows["digest"])
        widths = table["widths"][0].values.to_numpy()
        bits = np.unpackbits(np.frombuffer(table["bits"][0].as_buffer(), np.uint8), count=int(widths.sum())) == 1
        slots = find_slots(words, np.split(bits, np.cumsum(widths)[:-1]))
        held = np.frombuffer(table["digests"][0].as_buffer(), "<u8").reshape(-1, 4)
        same = np.flatnonzero((slots >= 0) & (held[slots] == words).all(axis=1))
        return pa.table(
            {
                "digest": rows["digest"].take(pa.array(same)),
                "winner": table["winners"][0].values.take(pa.array(slots[same])),
            }
        )

    def winner_type(table: pa.Table) -> pa.DataType:
        return table.schema.field("winners").type.value_type

    own = groups.select(
        "digest",
        _table_number(F.lit(tables)).alias("number"),
        F.pmod(F.hash("digest"), F.lit(copies)).cast("int").alias("copy"),
    )
    dealt = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<int>")))
    return (
        own.groupBy("number", "copy")
        .cogroup(dealt.groupBy("number", "copy"))
        .applyInArrow(look_up, f"digest binary, winner {kind}")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``mark_repeats`` for one table of documents (``doc_id, text``; others are ignored).

    The older half of the ids is indexed, as if it had come in an earlier run; then every
    row is looked up.  Of equal texts the smallest ``doc_id`` stays.
    """
    digests = text_digests(docs)
    middle = digests.agg(F.min("doc_id") + F.floor((F.max("doc_id") - F.min("doc_id")) / 2)).first()[0]
    return mark_repeats(digests, index_digests(digests.where(F.col("doc_id") <= F.lit(middle))))
