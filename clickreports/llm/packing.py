"""Documents packed into fixed-length token sequences with minimum slack.

Only how many pieces there are of each length decides how windows are filled, so the
plan is made from that histogram: subset sums as bits of one integer show how close the
remaining lengths can come to a full window, and going back through them gives the
lengths to take.  The same filling is repeated for as long as the counts last, which
keeps the plan small however many documents there are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickreports.llm.tables import saved
from clickreports.llm.tokens import piece_encoder, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
WINDOW_TOKENS = 1024
#: Ends every document.
END = (0).to_bytes(4, "little")


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that the sum is as close to ``capacity``
    as possible without passing it."""
    full, reach = (1 << (capacity + 1)) - 1, 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], capacity // length), 1
        while left and not reach >> capacity:
            take = min(bundle, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & full
            left, bundle = left - take, bundle * 2
    total, taken = reach.bit_length() - 1, Counter()
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= length * take
    return dict(taken)


def filling_plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often to repeat each, until no length is left.

    Each filling has one of the longest pieces left and the best of the rest."""
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        filling = Counter(closest_filling({k: n for k, n in rest.items() if n}, capacity - longest))
        filling[longest] += 1
        repeats = min(counts[k] // n for k, n in filling.items())
        plan.append((dict(filling), repeats))
        counts = {k: n for k in counts if (n := counts[k] - repeats * filling[k])}
    return plan


def pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW_TOKENS) -> DataFrame:
    """The token ids of every row of ``docs`` with an end mark, cut only where a document
    is longer than a window.

    ``doc_id, start, length, ids`` (little-endian, 32 bits each)``, ids_crc32, doc_tokens``,
    and ``part, rank``: a number among the pieces of the same length in one part.  A null
    or empty text is its end mark alone.
    """
    path = tokenizer or tokenizer_path(TOKENIZER)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long,"
        " part int, rank long"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(path, keeps_spaces=True), TaskContext.get().partitionId()
        met: Counter = Counter()
        for batch in small_batches(batches):
            rows, where = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + END
                for start in range(0, len(ids), 4 * window):
                    own = ids[start : start + 4 * window]
                    length = len(own) // 4
                    rows.append((start // 4, length, own, zlib.crc32(own), len(ids) // 4, part, met[length]))
                    where.append(row)
                    met[length] += 1
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            columns[5] = columns[5].cast(pa.int32())
            names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "part", "rank"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(where)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches cut to at most ``rows`` rows, to bound what is made from them at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def packed(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW_TOKENS) -> DataFrame:
    """The ``pieces`` of ``docs`` with their ``sequence_id`` and ``offset`` in it.

    Null, empty and repeated texts are packed like any others, texts of any length in as
    many pieces as they need, and no documents give no sequences."""
    cut = saved(pieces(docs, tokenizer, window), "pieces")
    counts = saved(cut.groupBy("part", "length").count(), "lengths")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(
        "part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    plan = filling_plan(dict(counts.groupBy("length").agg(F.sum("count")).collect()), window)
    places = docs.sparkSession.createDataFrame(
        _places(plan),
        "length long, first long, end long, each long, sequence long, at long",
    )
    number = F.col("before") + F.col("rank")
    here = [F.col("length") == F.col("own_length"), F.col("number") >= F.col("first"), F.col("number") < F.col("end")]
    nth = F.col("number") - F.col("first")
    return (
        cut.join(firsts, ["part", "length"])
        .withColumn("number", number)
        .join(F.broadcast(places.withColumnRenamed("length", "own_length")), here)
        .select(
            *(c for c in cut.columns if c not in ("part", "rank")),
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """For each length and filling: which of the length's pieces it takes, how many go
    into each sequence, the first sequence and the offset there."""
    rows, used, sequence = [], Counter(), 0
    for filling, repeats in plan:
        at = 0
        for length, each in sorted(filling.items(), reverse=True):
            end = used[length] + each * repeats
            rows.append((length, used[length], end, each, sequence, at))
            used[length] = end
            at += length * each
        sequence += repeats
    return rows
