"""Column expressions over the words of whole texts, and matches of word windows."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import broadcast_if_small, fits_broadcast, saved

WHITE_SPACE = r"[ \t-\r]+"
#: ASCII characters other than letters and digits.
PUNCTUATION = r"[\x00-/:-@\[-`{-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, separators: str = PUNCTUATION) -> Column:
    """The words of a text between ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def windows(words: Column, length: int) -> Column:
    """``start, length, gram`` of every window of ``length`` words: its place and a hash."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    kind = "array<struct<start:int,length:int,gram:bigint>>"

    def window(i: Column) -> Column:
        return F.struct((i - 1).alias("start"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, length)).alias("gram"))

    return F.when(F.size(words) >= length, F.transform(starts, window)).otherwise(F.array()).cast(kind)


def match_windows(rows: DataFrame, known: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Where windows of ``known`` stand in the texts of ``rows``.

    ``rows`` has ``doc_id, text_key``, an array ``words`` and any other columns; ``known`` has
    ``phrase``, an array of as many words as one of ``lengths``, and any other columns.
    Returns the other columns of both with ``row`` (a number of each row), ``start`` (from 0)
    and ``length`` of each match, and besides one record of each row without them, so that
    no row gets lost.

    Only the hashes of known windows are sent to the texts, and words are compared where
    a hash is found.  If there are too many hashes, those of the texts are sent to them
    instead, without the words, and what is found returns to the texts.
    """
    known = saved(known.withColumn("gram", F.xxhash64("phrase")), "known-windows")
    grams = saved(known.select(F.col("gram").alias("known_gram")).distinct(), "known-hashes")
    others = [c for c in rows.columns if c != "words"]
    every = F.concat(*(windows(F.col("words"), n) for n in lengths))
    is_known = F.col("at.gram") == F.col("known_gram")
    if fits_broadcast(grams):
        rows = rows.withColumn("places", every)
        placed = _placed(rows).join(F.broadcast(grams), is_known, "left")
    else:
        found = rows.select("doc_id", "text_key", F.explode(every).alias("at")).join(grams, is_known, "left_semi")
        found = found.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        found = saved(found.agg(F.collect_set("at").alias("places")), "places")
        same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
        placed = _placed(rows.join(found, same, "left")).withColumn("known_gram", F.col("at.gram"))
    hit = F.col("known_gram").isNotNull()
    phrase = F.slice("words", F.col("at.start") + 1, F.col("at.length"))
    placed = placed.where(hit | F.col("is_first")).select(
        "row", *others, F.when(hit, F.col("at")).alias("at"), F.when(hit, phrase).alias("words")
    )
    placed = saved(placed, "matches").withColumnRenamed("words", "found")
    same = (F.col("at.gram") == F.col("gram")) & (F.col("found") == F.col("phrase"))
    place = [F.when(F.col("gram").isNotNull(), F.col(f"at.{c}")).alias(c) for c in ("start", "length")]
    added = [c for c in known.columns if c not in ("phrase", "gram")]
    return placed.join(broadcast_if_small(known), same, "left").select("row", *others, *added, *place)


def _placed(rows: DataFrame) -> DataFrame:
    """A record for each of a row's ``places``, at least one, with a number of the row."""
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("*", F.posexplode_outer("places").alias("number", "at")).drop("places")
    return rows.withColumn("is_first", F.coalesce("number", F.lit(0)) == 0)
