"""What each of several document filters removes, in every order they could run in.

Filters overlap, so the order decides which of them a loss is put down to.  Every document
gets the set of filters it fails; only the counts of these sets, of which there are few, are
then played through all orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import broadcast_if_small, saved
from clickreports.llm.text_columns import WHITE_SPACE, words

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
#: Short text, repeated words, capitals, symbols, repeated text; each has a bit in this order.
FILTERS = "ABCDE"
REPEATED_TEXT = 1 << FILTERS.index("E")
#: Copies of a text that are compared with its first one in one group.
GROUP_COPIES = 200


def text_failures(text: Column) -> Column:
    """The bits of the filters that a text fails by itself."""
    found = words(text, WHITE_SPACE)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        F.size(found) < MIN_WORDS,
        100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * F.size(found),
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def repeated_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text_key, text`` and others) whose exact text a smaller
    ``doc_id`` has.  ``rows`` has ``doc_id, text_key`` of them all.

    Texts are only moved where their hash occurs under several ids, and meet one row
    for each text, so copies cost no pairs.  A text with many copies is dealt into groups.
    """
    several = rows.groupBy("text_key").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.ceil(F.count(F.lit(1)) / GROUP_COPIES).cast("int").alias("groups"),
    )
    several = saved(several.where("first < last").select("text_key", "groups"), "repeated-hashes")
    copies = docs.join(broadcast_if_small(several), "text_key")
    first = copies.groupBy("text_key", "text", "groups").agg(F.min("doc_id").alias("first"))
    first = first.select(
        F.col("text_key").alias("key"),
        F.col("text").alias("same"),
        "first",
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("number"),
    )
    smaller = [
        F.col("text_key") == F.col("key"),
        F.pmod(F.hash("doc_id"), F.col("groups")) == F.col("number"),
        F.col("text") == F.col("same"),
        F.col("first") < F.col("doc_id"),
    ]
    return copies.join(first, smaller, "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failures, n, good, toxic``: how many documents of each language fail exactly
    the filters of a set, and how many of them are labelled good or toxic."""
    part, text = F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", part, text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    key = ["doc_id", "part", "text_key"]
    alone = saved(keyed.select(*key, text_failures(F.col("text")).alias("failures"), F.lit(1).alias("n")), "failures")
    repeated = repeated_texts(keyed, alone).select(*key, F.lit(REPEATED_TEXT).alias("failures"), F.lit(0).alias("n"))
    each = alone.union(repeated).groupBy(*key).agg(F.bit_or("failures").alias("failures"), F.sum("n").alias("n"))
    judged = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    sums = [F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in ("good", "toxic")]
    return each.join(judged, "doc_id", "left").groupBy("part", "failures").agg(F.sum("n").alias("n"), *sums)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: what the step's filter does there.

    ``docs`` has ``doc_id, lang, text`` and ``labels`` has ``doc_id, quality, toxic``; other
    columns are ignored.  Returns ``part`` (the language), ``filter_order``, ``step`` and
    counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (would be
    removed, but an earlier step did), ``unique_fails`` (fail this filter only), ``good_lost``
    and ``toxic_lost`` (removed here, by label) and ``shapley`` (removed by this filter, summed
    over all orders).  Null text or language is empty.  A null ``doc_id`` has no copies and
    no labels; rows that repeat an id with its text all count, and none is a copy of the
    other.  Of repeated labels the highest holds.  No documents give no rows.
    """
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    orders = list(permutations(FILTERS))
    steps = docs.sparkSession.createDataFrame(
        [
            ("".join(order), step + 1, bits[name], sum(bits[e] for e in order[:step]))
            for order in orders
            for step, name in enumerate(order)
        ],
        "filter_order string, step int, filter int, earlier int",
    )
    failures, bit, earlier = F.col("failures"), F.col("filter"), F.col("earlier")
    fails = failures.bitwiseAND(bit) != 0
    reached = failures.bitwiseAND(earlier) == 0

    def total(condition: Column, n: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0)).cast("long")

    n = F.col("n")
    every_set = F.sequence(F.lit(0), F.lit(sum(bits.values())))
    return (
        failure_counts(docs, labels)
        .withColumn("filter", F.explode(F.array(*map(F.lit, bits.values()))))
        .withColumn("earlier", F.explode(every_set))
        .groupBy("part", "filter", "earlier")
        .agg(
            total(reached & ~fails, n).alias("kept"),
            total(reached & fails, n).alias("removed"),
            total(~reached & fails, n).alias("redundant"),
            total(failures == bit, n).alias("unique_fails"),
            total(reached & fails, F.col("good")).alias("good_lost"),
            total(reached & fails, F.col("toxic")).alias("toxic_lost"),
            # A filter comes first among the k that a document fails in one of k orders.
            total(fails, n * F.floor(F.lit(len(orders)) / F.bit_count("failures"))).alias("shapley"),
        )
        .join(F.broadcast(steps), ["filter", "earlier"])
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
            "good_lost", "toxic_lost", "shapley",
        )
    )
