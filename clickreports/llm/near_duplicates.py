"""Near-duplicate documents by circulant MinHash.

1. Every text becomes the set of its word shingles.  Documents with equal sets
   are one node from here on, however many they are.
2. A set's signature comes from two permutations of a fixed universe: the first
   places the shingles, the second is read at the places and, for every further
   coordinate, at the places shifted by one more, around the end.
3. Nodes that agree on all rows of a band share a bucket.  In every bucket the
   node that shares most buckets with others is compared with the rest, so a
   bucket costs as many comparisons as it has nodes.
4. Only members of a bucket that are still in different components after that are
   compared with each other.
5. Every comparison is exact, on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.llm.components import connected_components
from clickreports.llm.tables import broadcast_if_small, named_rows, saved
from clickreports.llm.word_hashes import mixed, text_blocks, word_hashes

#: Places in the universe that the two permutations are over.
UNIVERSE = 1 << 22
#: Nodes of a bucket that are compared with each other in one group.
PART_NODES = 500
#: A sketch keeps a byte of each signature value.  Pairs whose sketches agree in fewer
#: values than the wanted similarity less this many percent (over five standard
#: deviations at 80 percent) are not compared in full.
SKETCH_MARGIN = 12
#: Values of a signature, dealt into bands of as many rows, up to ``MOST_ROWS``, as miss a
#: pair just at the wanted similarity with at most the probability ``MISSED``.
SIGNATURE_VALUES = 384
MOST_ROWS = 8
MISSED = 0.00015


@dataclass(frozen=True)
class NearDuplicateRule:
    """Texts are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``similarity_percent``, from 3 to 100.  A pair
    just there is missed by all bands with a probability of at most ``MISSED``; at
    80 percent there are 48 bands of 8 rows.  Lower ones have shorter bands, which
    more texts share, and so take longer."""

    shingle_words: int = 5
    similarity_percent: int = 80

    def __post_init__(self) -> None:
        if not 3 <= self.similarity_percent <= 100:
            raise ValueError(f"similarity_percent must be from 3 to 100, not {self.similarity_percent}")

    @property
    def rows(self) -> int:
        return next(n for n in range(MOST_ROWS, 0, -1) if self.missed(n) <= MISSED)

    @property
    def bands(self) -> int:
        return SIGNATURE_VALUES // self.rows

    def missed(self, rows: int) -> float:
        """The probability that a pair just similar enough shares no band of ``rows`` rows."""
        return (1 - (self.similarity_percent / 100) ** rows) ** (SIGNATURE_VALUES // rows)


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept``
    tells whether it is the row's own.  A text without words, or null, has no
    shingles and links with nothing; one with fewer words than a shingle is one
    shingle.  Rows that share a ``doc_id`` keep it as their component unless
    linked with a smaller one.  A null ``doc_id`` never names a component: such a
    row is kept only if nothing with an id is linked with it.
    """
    component_id = F.coalesce("first.doc_id", "doc_id")
    return _grouped(docs, rule).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _grouped(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """``doc_id, text_key, n_shingles, first`` for every row of ``docs``.

    ``first`` names the first document of the row's group by ``doc_id`` (nulls last) and
    ``text_key``; it is null for texts without shingles.
    """
    signed = saved(_signed(docs, rule), "signatures")
    nodes = signed.where("node is not null")
    shared = saved(_shared_buckets(nodes), "buckets")

    links = saved(_verified(_pairs_with_hubs(shared), nodes, docs, rule), "near-links")
    components = saved(connected_components(links), "components")

    more = saved(_links_across_components(shared, nodes, components, docs, rule), "near-links")
    if not more.isEmpty():
        components = saved(connected_components(links.union(more)), "components")

    member = signed.join(components, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    order = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_key")
    first = member.where("component is not null").groupBy("component").agg(F.min(order).alias("first"))
    return member.join(first, "component", "left").drop("component")


def without_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the
    smallest ``doc_id``, nulls last.  A row that repeats both id and text stays once.
    Texts without words are in no group, and all of them stay."""
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    rows = _grouped(docs, rule).where("first is not null").groupBy("doc_id", "text_key", is_first.alias("is_first"))
    marked = saved(rows.count().where("not is_first or count > 1"), "dropped")
    kept = named_rows(docs, marked, "left_anti")
    repeated = marked.where("is_first")
    if repeated.isEmpty():
        return kept
    return kept.union(named_rows(docs, repeated).dropDuplicates(["doc_id", "text"]))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, block, offsets in text_blocks(texts):
        hashes, first = word_hashes(block, offsets)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled = rolled * _STEP + hashes[k : k + len(rolled)]
        rolled = mixed(rolled)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - start >= words:
                yield np.unique(rolled[start : end - words + 1])
            else:
                yield _whole(hashes[start:end])


_STEP = np.uint64(0xA0761D6478BD642F)


def _whole(hashes: np.ndarray) -> np.ndarray:
    """A text shorter than a shingle, as one shingle (none if it has no words)."""
    total = np.uint64(len(hashes))
    with np.errstate(over="ignore"):
        for h in hashes:
            total = total * _STEP + h
    return mixed(np.array([total]))[: len(hashes)]


@cache
def _windows(length: int) -> np.ndarray:
    """For each place, the second permutation from there on, around the end."""
    order = np.random.default_rng(7).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[: length - 1]), length)


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Circulant MinHash values of a set of shingle hashes."""
    places = (shingles >> np.uint64(64 - 22)).astype(np.int64)
    least = np.full(length, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 4096):
        part = _windows(length)[places[start : start + 4096]]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _signed(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """``doc_id, text_key, n_shingles, node, buckets, sketch``, the last three null without shingles."""
    bands, in_band = rule.bands, rule.rows
    length = bands * in_band
    seeds = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, buckets, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), rule.shingle_words):
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None)
                    buckets.append(None)
                    sketches.append(None)
                    continue
                sums = [shingles.sum(), mixed(shingles ^ _STEP).sum()]
                nodes.append(np.array(sums, np.uint64).tobytes())
                rows = signature(shingles, length).reshape(bands, in_band)
                sketches.append(rows.astype(np.uint8).tobytes())
                total = seeds.copy()
                for k in range(in_band):
                    total = mixed(total + rows[:, k].astype(np.uint64))
                buckets.append(total.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.array(buckets, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "node", "buckets", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sign, f"doc_id {kind}, text_key long, n_shingles long, node binary, buckets array<long>, sketch binary"
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, band, node, peers`` of buckets with several nodes; peers counts the
    nodes in the bucket."""
    single = nodes.groupBy("node").agg(F.min("buckets").alias("buckets"))
    each = single.select("node", F.posexplode("buckets").alias("band", "bucket"))
    peers = each.groupBy("bucket").agg(F.count("*").alias("peers")).where("peers > 1")
    return each.join(peers, "bucket")


def _pairs_with_hubs(shared: DataFrame) -> DataFrame:
    """Each node of a bucket with the bucket's hub: the node with most peers
    over all of its buckets."""
    degree = shared.groupBy("node").agg(F.sum("peers").alias("degree"))
    ranked = shared.join(degree, "node")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("hub"))
    return (
        shared.join(hubs.select("bucket", F.col("hub.node").alias("b")), "bucket")
        .where("node != b")
        .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b"))
        .distinct()
    )


def _links_across_components(
    shared: DataFrame, nodes: DataFrame, components: DataFrame, docs: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Links between a bucket's nodes that the components do not connect yet.

    A bucket is cut into parts of about ``PART_NODES`` nodes.  Every two parts meet
    in a group of their own, which compares their nodes and returns only links.
    """
    placed = shared.join(components, "node", "left").select(
        "bucket", "band", "node", F.coalesce("component", "node").alias("component")
    )
    mixed_buckets = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low != high and n > 2")
        .select("bucket", F.ceil(F.col("n") / PART_NODES).alias("parts"))
    )
    placed = saved(placed.join(mixed_buckets, "bucket"), "placed")
    texts = _node_texts(placed.select("node").distinct(), nodes, docs)
    signatures = nodes.groupBy("node").agg(F.min("sketch").alias("sketch"), F.min("buckets").alias("buckets"))
    own, other = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meetings = (
        placed.select("bucket", "band", "node", "component", own.alias("own"), other.alias("other"))
        .withColumn("meeting", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
        .join(texts.join(signatures, "node"), "node")
        .select("meeting", "band", "node", "component", "sketch", "buckets", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            yield pa.RecordBatch.from_pydict(
                dict(zip("ab", _links_in_meetings(table, rule), strict=True)),
                pa.schema([("a", pa.binary()), ("b", pa.binary())]),
            )

    return (
        meetings.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compare, "a binary, b binary")
    )


def _links_in_meetings(table: pa.Table, rule: NearDuplicateRule) -> tuple[list, list]:
    """Links between nodes of different components that meet in ``table``.

    A pair is compared in the first band whose bucket it shares, and in full only if
    its sketches agree well enough.
    """
    keys, band = table.column("meeting").to_numpy(), table.column("band").to_numpy()
    nodes = table.column("node").to_pylist()
    component = np.unique(table.column("component").to_pylist(), return_inverse=True)[1]
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8)
    sketch = sketch.reshape(len(nodes), rule.bands * rule.rows)
    buckets = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(nodes), rule.bands)
    least = rule.bands * rule.rows * (rule.similarity_percent - SKETCH_MARGIN) / 100
    ends = np.searchsorted(keys, keys, "right")
    sets: dict[int, set] = {}

    def shingles(i: int) -> set:
        if i not in sets:
            text = table.column("text").slice(i, 1)
            sets[i] = set(next(shingle_sets(text, rule.shingle_words)).tolist())
        return sets[i]

    found: tuple[list, list] = [], []
    for i in range(len(nodes)):
        others = np.flatnonzero(component[i + 1 : ends[i]] != component[i]) + i + 1
        others = others[(buckets[others] == buckets[i]).argmax(axis=1) == band[i]]
        others = others[(sketch[others] == sketch[i]).sum(axis=1) >= least]
        for j in others.tolist():
            both = len(shingles(i) & shingles(j))
            either = len(shingles(i)) + len(shingles(j)) - both
            if 100 * both >= rule.similarity_percent * either:
                found[0].append(nodes[i])
                found[1].append(nodes[j])
    return found


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew so that no key is in two of them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = table.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest:
        yield rest


def _node_texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, text`` of one document for every node in ``wanted``."""
    named = saved(wanted, "named")
    samples = (
        nodes.join(broadcast_if_small(named), "node")
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
        .select("node", F.col("one.doc_id").alias("sample_id"), "one.text_key")
    )
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return (
        keyed.join(
            broadcast_if_small(saved(samples, "samples")).withColumnRenamed("text_key", "key"),
            F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("text_key") == F.col("key")),
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _verified(
    pairs: DataFrame, nodes: DataFrame, docs: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = saved(pairs, "pairs")
    named = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    texts = _node_texts(named, nodes, docs)
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    percent = rule.similarity_percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = shingle_sets(batch.column("text_a"), rule.shingle_words)
            right = shingle_sets(batch.column("text_b"), rule.shingle_words)
            linked = []
            for x, y in zip(left, right, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")
