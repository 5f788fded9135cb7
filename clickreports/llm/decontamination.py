"""Removal of benchmark passages from training documents.

Every run of ten words of a benchmark item is looked up at every place of every
document, by a hash join whose hits are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import named_rows, saved
from clickreports.llm.text_columns import ascii_lower, match_windows, words

WINDOW_WORDS = 10


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` per row of ``docs``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored.  ``n_hit`` counts document words inside any passage that a
    benchmark item shares: ten words in a row, or the whole item if it is shorter.
    Items and documents without words, or null, match nothing.  Items that repeat
    a text all count, an ``item_id`` that repeats counts once and a null one as no item.
    """
    return _hits(docs, benchmark).drop("text_key")


def _hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark hits of each row, with its ``text_key``."""
    items = benchmark.select("item_id", words(ascii_lower(F.col("text"))).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    phrases = items.where(F.size("words") > 0).select(
        "item_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("words") - length + 1),
                lambda i: F.slice("words", i, length),
            )
        ).alias("phrase"),
    )
    phrases = saved(phrases.groupBy("phrase").agg(F.collect_set("item_id").alias("items")), "phrases")
    lengths = {r[0] for r in phrases.select(F.size("phrase")).distinct().collect()}
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), words(ascii_lower(F.col("text"))).alias("words")
    )
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    matches = match_windows(rows, phrases, sorted(lengths | {WINDOW_WORDS}))
    per_row = matches.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("text_key").alias("text_key"),
        F.first("n_words").alias("n_words"),
        F.sort_array(
            F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length")))
        ).alias("places"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")
        ).alias("items"),
    )
    return per_row.select(
        "doc_id",
        "text_key",
        "n_words",
        _covered("places").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("places") > 0).alias("contaminated"),
    )


def _covered(places: str):
    """Words inside any of the sorted places."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def step(state, place):
        end = F.greatest(state["end"], place["start"] + place["length"])
        new = end - F.greatest(state["end"], place["start"])
        return F.struct((state["n"] + F.greatest(new, F.lit(0))).alias("n"), end.alias("end"))

    return F.aggregate(places, start, step, lambda state: state["n"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage."""
    hits = _hits(docs, benchmark).where("contaminated").select("doc_id", "text_key").distinct()
    return named_rows(docs, saved(hits, "contaminated"), "left_anti")
