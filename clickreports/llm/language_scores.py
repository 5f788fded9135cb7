"""Log probabilities of whole documents under two models of the corpus.

The base model counts words.  The other is a causal self-attention model over subword
ids.  Both learn from the documents that are not held out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.llm import attention_model
from clickreports.llm.attention_model import AttentionModel
from clickreports.llm.packing import small_batches
from clickreports.llm.tables import saved, saved_by
from clickreports.llm.tokens import check_short_ids, piece_encoder, tokenizer_path
from clickreports.llm.word_hashes import mixed, text_blocks, word_hashes

TOKENIZER = "byte_bpe_50k.json"
IDS = 50_257
#: Counts of so many of the most frequent words go to every task; others are joined.
FREQUENT_WORDS = 1 << 18
#: A counting task holds a few times so many distinct words.
HELD_KEYS = 1 << 20
#: Texts are read in groups of about so many subword ids, each with the counts that it needs.
GROUP_IDS = 1 << 22
#: The attention model learns in rounds.  In each, every task fits the model to its share of
#: the blocks of its texts, and the mean of what the tasks have learned goes into the next.
ROUNDS = 4
#: A task learns from about so many blocks at least; smaller corpora are read several times.
TASK_BLOCKS = 320_000
#: The tokenizer's own mark for the end of a text, which the attention model predicts too.
END = 50_256
#: Stands for the end of a text among the hashes of words.
END_WORD = np.uint64(1)

HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 1, false)"


def score_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row
    of ``docs`` (``doc_id, text``; others are ignored), scores as log10.

    One document in five is held out, by its ``doc_id``; a missing one is not.  The end of a
    text counts as a word and is predicted like any subword id; of a null or empty text
    there is nothing else."""
    docs = docs.select("doc_id", "text", F.expr(HELD_OUT).alias("held_out"))
    counts = saved(_word_counts(docs.where("not held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    smoothing = 0.5 * (distinct + 1)
    # Both grow with the corpus, so that neither a part of the groups nor one of the keys does.
    group_parts, key_parts = 8 + (total >> 20), 1 + (total >> 22)
    path = check_short_ids(tokenizer or tokenizer_path(TOKENIZER))
    groups = _encoded(docs, frequent, total + smoothing, path, key_parts)
    groups = saved_by(groups, "encoded", "text_group", group_parts)
    followed = saved_by(_followed(groups), "followed", "text_group", group_parts)

    texts = groups.select("held_out", F.inline("texts"))
    rare = texts.select("row", F.explode("rare_words").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total + smoothing))).alias("rare_score"),
    )
    read = groups.join(followed, "text_group").select("held_out", F.col("texts.row").alias("rows"), "ids", "keys", "counts")
    scored = read.drop("held_out").mapInArrow(_scorer(*_trained(read, followed)), "row long, score double")
    zero = F.lit(0)
    return (
        texts.drop("rare_words")
        .join(rare, "row", "left")
        .join(scored, "row")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("frequent_known") + F.coalesce("known", zero)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("frequent_score") + F.coalesce("rare_score", zero)).alias("base_score"),
            "score",
        )
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: hashes of the lower-cased words of all texts, and their ends."""

    def words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, block, offsets in text_blocks(batch.column("text")):
            ends = np.full(len(offsets) - 1, END_WORD)
            yield np.concatenate([word_hashes(block, offsets)[0], ends]).view(np.int64)

    return _key_counts(docs.select("text"), words).withColumnRenamed("key", "word")


def _key_counts(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """``key, n``: how often each key is among the ``keys`` of all batches of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums, held = [], [], 0
        for batch in batches:
            for part in keys(batch):
                distinct, n = np.unique(part, return_counts=True)
                found.append(distinct)
                sums.append(n)
                held += len(distinct)
                if held > 4 * HELD_KEYS:
                    distinct, n = _summed(found, sums)
                    found, sums, held = [distinct], [n], len(distinct)
                    if held > 2 * HELD_KEYS:
                        yield _counted(distinct, n)
                        found, sums, held = [], [], 0
        if found:
            yield _counted(*_summed(found, sums))

    return rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _summed(keys: list, sums: list) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(sums)).astype(np.int64)


def _counted(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["key", "n"])


def _encoded(docs: DataFrame, frequent: pa.Table, whole: float, tokenizer: str, key_parts: int) -> DataFrame:
    """Groups of texts, either all held out or none: their subword ids, what their frequent words
    add to the base scores, the hashes of other words, and the different keys of their ids."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"text_group long, held_out boolean, texts array<struct<row: long, doc_id: {kind}, n_tokens: long,"
        " frequent_known: long, frequent_score: double, rare_words: array<long>>>, ids array<binary>,"
        " keys array<struct<part: int, keys: binary, n: binary>>"
    )
    known = frequent.column("word").to_numpy()
    logs = np.log10((frequent.column("n").to_numpy() + 0.5) / whole)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, keeps_spaces=True)
        row = TaskContext.get().partitionId() << 33
        waiting, held = {False: [], True: []}, {False: 0, True: 0}
        for batch in small_batches(batches, 512):
            rows = []
            for _, _, block, offsets in text_blocks(batch.column("text")):
                hashes, first = word_hashes(block, offsets)
                hashes = np.insert(hashes, first[1:], END_WORD).view(np.int64)
                first = first + np.arange(len(first))
                distinct, place = np.unique(hashes, return_inverse=True)
                at = np.searchsorted(known, distinct)
                at[at == len(known)] = 0
                is_known = known[at] == distinct if len(known) else np.zeros(len(at), bool)
                score = np.where(is_known, logs[at] if len(known) else 0, 0)[place]
                is_known = is_known[place]
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own = is_known[a:b]
                    rows.append((b - a, int(own.sum()), score[a:b].sum(), hashes[a:b][~own]))
            columns = (batch.column(name).to_pylist() for name in ("doc_id", "held_out", "text"))
            for doc_id, held_out, text, words in zip(*columns, rows, strict=True):
                ids = np.append(np.frombuffer(encoder.encode(text or ""), "<u4").astype("<u2"), np.uint16(END))
                waiting[held_out].append((row, doc_id, *words, ids))
                row, held[held_out] = row + 1, held[held_out] + len(ids)
                if held[held_out] >= GROUP_IDS:
                    yield _group(waiting[held_out], held_out, batch.schema.field("doc_id").type, key_parts)
                    waiting[held_out], held[held_out] = [], 0
        for held_out, texts in waiting.items():
            if texts:
                yield _group(texts, held_out, batch.schema.field("doc_id").type, key_parts)

    return docs.mapInArrow(encode, schema)


def _group(texts: list[tuple], held_out: bool, kind: pa.DataType, key_parts: int) -> pa.RecordBatch:
    """One row of ``_encoded``."""
    row, doc_id, n, frequent_known, frequent_score, rare, ids = zip(*texts, strict=True)
    columns = {
        "row": pa.array(row, pa.int64()),
        "doc_id": pa.array(doc_id, kind),
        "n_tokens": pa.array(n, pa.int64()),
        "frequent_known": pa.array(frequent_known, pa.int64()),
        "frequent_score": pa.array(frequent_score, pa.float64()),
        "rare_words": pa.array(rare, pa.list_(pa.int64())),
    }
    keys, n = np.unique(attention_model.triples(np.concatenate(ids), END), return_counts=True)
    # Keys that begin with the same two ids are counted in the same part.
    part = (mixed((keys >> 16).view(np.uint64)) % np.uint64(key_parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    parts = [
        {"part": part[own[0]], "keys": _packed(np.diff(keys[own], prepend=0)), "n": None if held_out else _packed(n[own])}
        for own in np.split(order, cuts)
    ]
    kinds = pa.struct([("part", pa.int32()), ("keys", pa.binary()), ("n", pa.binary())])
    values = [
        pa.array([row[0]], pa.int64()),
        pa.array([held_out]),
        pa.ListArray.from_arrays([0, len(row)], pa.StructArray.from_arrays(list(columns.values()), list(columns))),
        pa.array([[i.tobytes() for i in ids]], pa.list_(pa.binary())),
        pa.array([parts], pa.list_(kinds)),
    ]
    return pa.RecordBatch.from_arrays(values, ["text_group", "held_out", "texts", "ids", "keys"])


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<i8").tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.BufferReader(packed), compression="zstd").read(), "<i8")


def _followed(groups: DataFrame) -> DataFrame:
    """``text_group, counts``: how often the keys of each group are in all training texts, and
    their pairs, in the order of its keys.  Rows with a negative number are of no group, but
    have how often ids came and how many others followed them, each for some pairs."""

    def count(cells: pa.Table) -> pa.Table:
        part = cells.column("part")[0].as_py()
        found, sums, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for keys, n in zip(cells.column("keys"), cells.column("n"), strict=True):
            if n.is_valid:
                found.append(np.cumsum(_unpacked(keys.as_py())))
                sums.append(_unpacked(n.as_py()))
                held += len(found[-1])
                if held > 4 * HELD_KEYS:
                    distinct, n = _summed(found, sums)
                    found, sums, held = [distinct], [n], 0
        known, n = _summed(found, sums)
        pair, times, kinds = attention_model.pair_counts(known, n, END)
        came = times > 0
        ids = [np.bincount(pair[came] >> 16, of, IDS) for of in (times[came], None)]
        rows = [(-1 - part, part, None, *map(_packed, ids))]
        for group, keys in zip(cells.column("text_group").to_pylist(), cells.column("keys"), strict=True):
            keys = np.cumsum(_unpacked(keys.as_py()))
            own = attention_model.pairs(keys)[0]
            counts = _found(known, keys, n), _found(pair, own, times), _found(pair, own, kinds)
            rows.append((group, part, *map(_packed, counts)))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), counted, strict=True)], counted)

    numbers = [(name, pa.binary()) for name in ("n", "times", "kinds")]
    counted = pa.schema([("text_group", pa.int64()), ("part", pa.int32()), *numbers])
    cells = groups.select("text_group", F.inline("keys")).groupBy("part")
    counts = cells.applyInArrow(count, "text_group long, part int, n binary, times binary, kinds binary")
    in_order = F.sort_array(F.collect_list(F.struct("part", "n", "times", "kinds")))
    return counts.groupBy("text_group").agg(in_order.alias("counts"))


def _found(known: np.ndarray, keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The numbers of sorted keys, 0 for unknown ones."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.searchsorted(known, keys).clip(max=len(known) - 1)
    return np.where(known[at] == keys, numbers[at], 0)


def _trained(read: DataFrame, followed: DataFrame) -> tuple[Broadcast, np.ndarray]:
    """A model of how often ids came in training documents, and weights learned from every
    block of them.  Counts of ids after others come with each group of texts."""
    training = read.where("not held_out").select("ids", "keys", "counts")
    counts, kinds = _id_counts(followed)
    none = np.zeros(0, np.int64)
    model = attention_model.with_ids_followed(attention_model.untrained(counts, END, none, none), counts, kinds)
    n_blocks = int(counts.sum()) // attention_model.BLOCK + 1
    shared, flat = read.sparkSession.sparkContext.broadcast(model), attention_model.flat_weights(model.weights)
    tasks, passes = max(1, n_blocks // TASK_BLOCKS), -(-TASK_BLOCKS // n_blocks)
    for number in range(ROUNDS if counts.any() else 0):
        learned = training.coalesce(tasks).mapInArrow(_learner(shared, flat, number, passes), "n long, weights binary")
        # Sums of sums, so that few of them reach the driver.
        sums = learned.repartition(math.isqrt(tasks)).mapInArrow(_added_weights, "n long, weights binary")
        total = next(_added_weights(iter(sums.toArrow().to_batches())))
        flat = np.frombuffer(total.column("weights")[0].as_buffer(), np.float64) / total.column("n")[0].as_py()
    return shared, flat


def _id_counts(followed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each id is in all training texts, and how many different ids followed it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, IDS), np.int64)
        for batch in batches:
            for times, kinds in zip(batch.column("times"), batch.column("kinds"), strict=True):
                sums += _unpacked(times.as_py()), _unpacked(kinds.as_py())
        found = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums[:, found])], ["id", "n", "kinds"])

    parts = followed.where("text_group < 0").select(F.inline("counts")).select("times", "kinds")
    counted = parts.mapInArrow(count, "id long, n long, kinds long").groupBy("id").agg(F.sum("n"), F.sum("kinds"))
    ids, *sums = (column.to_numpy() for column in counted.toArrow().columns)
    counts = np.zeros((2, IDS), np.int64)
    counts[:, ids] = sums
    return counts[0], counts[1]


def _texts(model: AttentionModel, batch: pa.RecordBatch) -> Iterator[tuple[AttentionModel, pa.RecordBatch]]:
    """The texts of each group, and the model with its counts; texts in no group come as they are."""
    if "keys" not in batch.schema.names:
        yield model, batch
        return
    for group in range(batch.num_rows):
        parts = []
        for own, counts in zip(batch.column("keys")[group].as_py(), batch.column("counts")[group].as_py(), strict=True):
            keys = np.cumsum(_unpacked(own["keys"]))
            n, times, kinds = (_unpacked(counts[name]) for name in ("n", "times", "kinds"))
            parts.append((keys, n, attention_model.pairs(keys)[0], times, kinds))
        counted = attention_model.with_followed(model, *map(np.concatenate, zip(*parts, strict=True)))
        names = [name for name in ("rows", "ids") if name in batch.schema.names]
        columns = [batch.column(name).slice(group, 1).flatten() for name in names]
        yield counted, pa.RecordBatch.from_arrays(columns, names)


def _learner(shared: Broadcast, flat: np.ndarray, number: int, passes: int):
    """Fits the model to every ``ROUNDS``-th block of a task's texts, from block ``number`` on,
    and returns their count and the weights times that count."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = attention_model.with_weights(shared.value, flat)
        learner, first = attention_model.Learner(model, 0.01 * (1 - 0.9 * number / (ROUNDS - 1))), number
        for learner.model, texts in (part for batch in batches for part in _texts(model, batch)):
            for some in small_batches([texts], 1024):
                window, known, blocks = attention_model.windows(*_ids(some), END, first, ROUNDS)
                first = (first - blocks[-1]) % ROUNDS
                learner.learn(window, known, passes)
        if learner.seen:
            yield _weighted(learner.seen, attention_model.flat_weights(learner.weights) * learner.seen)

    return learn


def _added_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, np.zeros(1)
    for batch in batches:
        n += sum(batch.column("n").to_pylist())
        for weights in batch.column("weights"):
            total = total + np.frombuffer(weights.as_buffer(), np.float64)
    if n:
        yield _weighted(n, total)


def _weighted(n: int, weights: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([n], pa.int64()), pa.array([weights.tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["n", "weights"])


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch's texts, one text after the other, and where each ends."""
    column = batch.column("ids")
    _, offsets, ids = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // 2
    if not len(column):
        return np.zeros(0, "<u2"), ends[:0]
    return np.frombuffer(ids, "<u2")[ends[0] : ends[-1]], ends[1:] - ends[0]


def _scorer(shared: Broadcast, flat: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = attention_model.with_weights(shared.value, flat)
        for counted, texts in (part for batch in batches for part in _texts(model, batch)):
            for some in small_batches([texts], 256):
                window, known, blocks = attention_model.windows(*_ids(some), END)
                sums = np.append(0, np.cumsum(attention_model.block_scores(counted, window, known)))
                scores = (sums[blocks[1:]] - sums[blocks[:-1]]) / np.log(10)
                yield pa.RecordBatch.from_arrays([some.column("rows"), pa.array(scores)], ["row", "score"])

    return score
