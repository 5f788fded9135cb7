"""The tree of shared beginnings of conversations.

Many conversations start alike, and work on a common beginning (its tokens, its attention
cache) need be done only once.  The tree has a node for every distinct beginning.

Conversations are sorted by the hashes of their turns, which puts those with a common
beginning next to each other.  With the number of turns that each shares with the one
before it, a node is a stretch in which this number stays at or above the node's depth.  A
table of minima finds both ends of the stretch by binary search, and everything known of
the node's subtree is a difference of running sums over it.

The sorted conversations are handled in blocks of bounded size.  Only nodes that reach over
the edge of a block are put together from parts afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.llm.packing import small_batches
from clickreports.llm.tables import broadcast_if_small, saved
from clickreports.workspace import checkpoint_root

#: A block is closed once its conversations have so many turns.
BLOCK_TURNS = 1 << 17
KEY_BYTES = 16
NO_ENDS = sha256(b"").hexdigest()

NODE_SCHEMA = (
    "start int, depth long, conv_id long, parent_start int, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_bytes long, ends_sha256 string, block int, ends string"
)
PART_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class Minima:
    """The least value of every stretch of an array whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 1 << len(self.levels) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        found = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k, values in enumerate(self.levels):
            own = np.flatnonzero(level == k)
            found[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        return found

    def last_from(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The furthest place after ``at`` with no value below ``floor`` on the way."""
        for k in reversed(range(len(self.levels))):
            values = self.levels[k]
            fits = at + 1 < len(values)
            at = at + ((fits & (values[np.where(fits, at + 1, 0)] >= floor)) << k)
        return at

    def first_to(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The furthest place before ``at`` from which no value after it, up to ``at``, is
        below ``floor``."""
        for k in reversed(range(len(self.levels))):
            start = at - (1 << k) + 1
            fits = start > 0
            at = at - ((fits & (self.levels[k][np.where(fits, start, 0)] >= floor)) << k)
        return at


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """The nodes of the tree of ``turns`` (``conv_id, turn, role, text``; others are ignored).

    A node stands for its first ``depth`` turns; the root has none.  Returns ``conv_id`` (the
    smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that
    begin so), ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_bytes`` (UTF-8 bytes of text in the subtree that need not be read again) and
    ``ends_sha256`` (of the ids, in ascending order and joined by commas, that end here).

    Turns are ordered by ``turn``, a null one first; turns of equal number are in an order
    that depends only on what they hold.  A null role or text is empty.  Rows without
    ``conv_id`` belong to no conversation.  ``conversations`` may name more ids, whose
    conversations are empty if they have no turns.  No conversations give no nodes.  Texts
    may be of any length: only their hashes are moved.  A conversation's hashes, 16 bytes
    each, are held in one row.  ``block_turns`` bounds what a task holds besides, and changes
    no result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(conv_id, F.lit(None).cast(rows.schema["turn"].dataType)))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    paths = saved(rows.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes")), "turn-paths")
    # The checkpoint keeps the partitions and their order for both passes.
    checkpoint_root(turns.sparkSession)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    nodes = saved(ordered.mapInArrow(_node_finder(_block_edges(ordered, block_turns), block_turns), NODE_SCHEMA), "tree-nodes")

    whole, parts = nodes.where("start is null"), nodes.where("start is not null")
    parts = parts.repartition("start", "depth").sortWithinPartitions("start", "depth", "block")
    joined = saved(parts.mapInArrow(_joined_parts, NODE_SCHEMA), "joined-nodes")
    parent = joined.select(
        F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent")
    )
    return (
        whole.union(joined)
        .join(broadcast_if_small(saved(parent, "parents")), ["parent_start", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"),
            *PART_SUMS,
            "ends_sha256",
        )
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of a partition: ids, numbers of turns, keys and sizes of all turns."""
    held, n_turns = [], 0
    for batch in small_batches(batches, 64):
        if batch.num_rows:
            held.append(batch)
            n_turns += len(batch.column("sizes").flatten())
        if n_turns >= block_turns:
            yield _arrays(held)
            held, n_turns = [], 0
    if held:
        yield _arrays(held)


def _arrays(held: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(held)
    paths = table["path"].to_pylist()
    lengths = np.array([len(p) // KEY_BYTES for p in paths], np.int64)
    sizes = table["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["conv_id"].to_numpy(), lengths, np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2), sizes


def shared_with_previous(lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many first turns each conversation has in common with the one before it."""
    firsts, shared = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64)
    limit = np.minimum(lengths, np.roll(lengths, 1))
    alike = np.arange(1, len(lengths))
    while len(alike := alike[limit[alike] > shared[alike]]):
        at = shared[alike]
        alike = alike[(keys[firsts[alike] + at] == keys[firsts[alike - 1] + at]).all(axis=1)]
        shared[alike] += 1
    return shared


def _block_edges(
    ordered: DataFrame, block_turns: int
) -> tuple[dict[tuple[int, int], int], np.ndarray, np.ndarray]:
    """The number of each block by its partition and place there; how many turns its first
    conversation shares with the one before it, and the least number shared anywhere in it.
    The driver gets two conversations' keys for each block."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, (_, lengths, keys, _) in enumerate(_blocks(batches, block_turns)):
            shared = shared_with_previous(lengths, keys)[1:]
            first, last = keys[: lengths[0]].tobytes(), keys[len(keys) - lengths[-1] :].tobytes()
            row = (TaskContext.get().partitionId(), place, first, last, int(shared.min()) if len(shared) else None)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema)

    names = ["part", "place", "first", "last", "least"]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64()]
    schema = pa.schema(list(zip(names, types, strict=True)))
    edges = ordered.mapInArrow(summarise, "part int, place int, first binary, last binary, least long").collect()
    edges.sort(key=lambda e: (e.part, e.place))
    meets = np.full(len(edges) + 1, -1)
    for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False), 1):
        both = [np.frombuffer(k, "<u8").reshape(-1, 2) for k in (a.last, b.first)]
        meets[i] = shared_with_previous(np.array([len(k) for k in both]), np.concatenate(both))[1]
    least = [m if e.least is None else min(m, e.least) for m, e in zip(meets.tolist(), edges, strict=False)]
    return {(e.part, e.place): i for i, e in enumerate(edges)}, meets, np.array(least, np.int64)


def _node_finder(edges: tuple[dict[tuple[int, int], int], np.ndarray, np.ndarray], block_turns: int):
    numbers, meets, least = edges

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima, part = Minima(least), TaskContext.get().partitionId()
        for place, arrays in enumerate(_blocks(batches, block_turns)):
            number = numbers[part, place]
            yield from small_batches([block_nodes(*arrays, number, meets, minima)], 4096)

    return find


def block_nodes(
    ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray, number: int, meets: np.ndarray, minima: Minima
) -> pa.RecordBatch:
    """The nodes with conversations in one block, or the parts of them that lie in it.

    ``number`` is the block's, ``meets`` has how many turns each block's first conversation
    shares with the one before it (-1 before the first and after the last block), and
    ``minima`` is over the least number shared in each block.  Parts have the block where
    their node starts in ``start``; whole nodes have none."""
    n, shared = len(ids), shared_with_previous(lengths, keys)
    shared[0] = meets[number]
    after = np.append(shared[1:], meets[number + 1])
    table, least_id = Minima(shared), Minima(ids)

    # Each conversation adds a node for every turn beyond what it shares; the first one
    # also stands for the nodes that came into the block with it.
    known = shared.copy()
    known[0] = -1
    new = lengths - known
    at = np.repeat(np.arange(n), new)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(new) - new, new) + known[at] + 1
    first, last = table.first_to(at, depth), table.last_from(at, depth)
    above = depth - 1
    parent = least_id.least(table.first_to(at, above), table.last_from(at, above))

    came_in, goes_on = (first == 0) & (depth <= meets[number]), (last == n - 1) & (depth <= meets[number + 1])
    start = np.where(came_in, _start_blocks(minima, number, depth), number)
    parent_came_in = (table.first_to(at, above) == 0) & (above <= meets[number])
    parent_goes_on = (table.last_from(at, above) == n - 1) & (above <= meets[number + 1])
    parent_start = np.where(parent_came_in, _start_blocks(minima, number, above), number)

    # Running sums over conversations: all text, text that is new in each, and leaves.
    bytes_to = np.append(0, np.cumsum(sizes))
    begins = np.cumsum(lengths) - lengths
    text = bytes_to[begins + lengths] - bytes_to[begins]
    fresh = text - (bytes_to[begins + np.maximum(shared, 0)] - bytes_to[begins])
    texts, freshes, leaves = (np.append(0, np.cumsum(x)) for x in (text, fresh, after < lengths))
    n_convs = last - first + 1
    before = bytes_to[begins[at] + np.maximum(above, 0)] - bytes_to[begins[at]]
    own_fresh = np.where(came_in, fresh[at], text[at] - before)
    saved_bytes = texts[last + 1] - texts[first] - n_convs * before - (freshes[last + 1] - freshes[at + 1] + own_fresh)

    # Children begin where exactly the node's turns are shared, and where it starts itself.
    branches = np.flatnonzero(lengths > shared)
    branches = np.sort(shared[branches] * n + branches)
    children = np.searchsorted(branches, depth * n + last, "right") - np.searchsorted(branches, depth * n + at + ~came_in)
    children += ~came_in & (lengths[at] > depth)

    is_part = came_in | goes_on
    ends = _ends(ids, lengths, shared)
    ending = [ends.get(a, "") if d == size else "" for a, d, size in zip(at.tolist(), depth.tolist(), lengths[at].tolist(), strict=True)]
    digests = [sha256(e.encode()).hexdigest() if e else NO_ENDS for e in ending]
    parent_is_part = parent_came_in | parent_goes_on
    no_parent = depth == 0
    columns = [
        pa.array(start, pa.int32(), mask=~is_part),
        pa.array(depth),
        pa.array(least_id.least(first, last)),
        pa.array(parent_start, pa.int32(), mask=~parent_is_part | no_parent),
        pa.array(parent, mask=parent_is_part | no_parent),
        pa.array(n_convs),
        pa.array(children),
        pa.array(leaves[last + 1] - leaves[first]),
        pa.array(saved_bytes),
        pa.array(digests),
        pa.array(np.full(len(at), number), pa.int32()),
        pa.array(np.array(ending, object), pa.string(), mask=~is_part),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NODE_SCHEMA.split(", ")])


def _start_blocks(minima: Minima, number: int, depth: np.ndarray) -> np.ndarray:
    """The block where the node of each depth starts that comes into block ``number``."""
    return minima.first_to(np.full(len(depth), max(number - 1, 0)), depth)


def _ends(ids: np.ndarray, lengths: np.ndarray, shared: np.ndarray) -> dict[int, str]:
    """The joined ids of each run of equal conversations, by the place of its first."""
    is_copy = (shared == lengths) & (np.roll(lengths, 1) == lengths)
    is_copy[0] = False
    firsts = np.flatnonzero(~is_copy).tolist()
    return {a: ",".join(map(str, ids[a:b].tolist())) for a, b in zip(firsts, [*firsts[1:], len(ids)], strict=True)}


def _joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts, which come in order."""
    rows = (row for batch in small_batches(batches, 64) for row in batch.to_pylist())
    schema = None
    for _, parts in groupby(rows, key=itemgetter("start", "depth")):
        node, digest, has_ends = None, sha256(), False
        for part in parts:
            if part["ends"]:
                digest.update(("," * has_ends + part["ends"]).encode())
                has_ends = True
            if node is None:
                node = part
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for name in PART_SUMS:
                node[name] += part[name]
        node |= {"ends_sha256": digest.hexdigest(), "ends": None}
        schema = schema or pa.schema([(f.split()[0], _ARROW[f.split()[1]]) for f in NODE_SCHEMA.split(", ")])
        yield pa.RecordBatch.from_pylist([node], schema)


_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
