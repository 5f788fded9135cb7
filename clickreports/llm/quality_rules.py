"""Document quality by a learned decision list.

Statistics of every text are plain column expressions.  A list of interpretable
rules (conjunctions of thresholds that reject a document) is learned from labelled
rows by sequential covering and applied as one conditional expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import named_rows, saved
from clickreports.llm.text_columns import WHITE_SPACE, words

REPEAT_WORDS = 5
SYMBOLS = r"[#*$%&|<>]"

#: Shares and lengths that rules may test, from the counted statistics.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` (the text's hash) and counts of every text of ``docs``
    (``doc_id, text``); a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    rows = rows.withColumn("words", words(F.col("text"), WHITE_SPACE))
    has_word = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    rows = rows.withColumn("lines", has_word)
    window = F.transform(
        F.sequence(F.lit(1), F.size("words") - REPEAT_WORDS + 1),
        lambda i: F.xxhash64(F.slice("words", i, REPEAT_WORDS)),
    )
    rows = rows.withColumn(
        "windows", F.when(F.size("words") >= REPEAT_WORDS, window).otherwise(F.array().cast("array<long>"))
    )
    return rows.select(
        "doc_id",
        "text_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(_repeated_words())
        .cast("long")
        .alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[0-9]")).cast("long").alias("n_digits"),
    )


def _repeated_words() -> Column:
    """Words in windows that stand twice or more in ``windows``.

    Windows are sorted by hash, so that equal ones are neighbours; what is left
    is sorted by place and covered from left to right.
    """
    placed = F.sort_array(F.transform("windows", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        def stands_again(p: Column, k: Column) -> Column:
            before, after = F.get(pairs, k - 1)["g"], F.get(pairs, k + 1)["g"]
            return F.when(before.eqNullSafe(p["g"]) | after.eqNullSafe(p["g"]), p["i"])

        return F.transform(pairs, stands_again)

    starts = F.sort_array(F.filter(_let(placed, repeated), lambda i: i.isNotNull()))
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        state,
        lambda s, i: F.struct(
            (s["n"] + i + REPEAT_WORDS - F.greatest(s["end"], i)).alias("n"),
            (i + REPEAT_WORDS).alias("end"),
        ),
        lambda s: s["n"],
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, row) -> bool:
        return (row[self.feature] > self.threshold) == self.is_above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleLearning:
    """``rows`` bounds the labelled rows that rules are learned from; a rule must
    reject at least ``support`` of them and be right in ``precision`` of them."""

    rows: int = 20_000
    support: int = 8
    precision: float = 0.97
    max_conditions: int = 3
    max_rules: int = 12
    thresholds: int = 24


def learn_rules(
    statistics: DataFrame, labels: DataFrame, settings: RuleLearning = RuleLearning()
) -> list[Rule]:
    """Rules that reject documents of quality 0, from labelled statistics.

    ``labels`` has ``doc_id, quality``.  Labelled documents are taken in the order of
    a hash of their id up to ``settings.rows``.  Null labels are ignored, and without
    both kinds of label there are no rules.
    """
    values = [F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]
    labelled = labels.where("quality is not null").select("doc_id", "quality")
    sample = (
        statistics.join(labelled, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.rows)
        .select("quality", *values)
        .collect()
    )
    grow, prune = [r for i, r in enumerate(sample) if i % 3], sample[::3]
    rules: list[Rule] = []
    while len(rules) < settings.max_rules:
        rule = _pruned(_grown(grow, settings), prune)
        caught = [r for r in grow + prune if _fires(rule, r)]
        bad = sum(r["quality"] == 0 for r in caught)
        if not rule or bad < settings.support or bad < settings.precision * len(caught):
            break
        rules.append(rule)
        grow = [r for r in grow if not _fires(rule, r)]
        prune = [r for r in prune if not _fires(rule, r)]
    return rules


def _fires(rule: Rule, row) -> bool:
    return all(c.holds(row) for c in rule)


def _grown(rows: Sequence, settings: RuleLearning) -> Rule:
    """Conditions added one at a time, each the best by information gained on bad rows."""
    rule: Rule = ()
    while len(rule) < settings.max_conditions and any(r["quality"] for r in rows):
        best = max(_candidates(rows, settings), default=(0, None), key=lambda x: x[0])
        if best[0] <= 0:
            break
        rule += (best[1],)
        rows = [r for r in rows if best[1].holds(r)]
    return rule


def _candidates(rows: Sequence, settings: RuleLearning):
    """Conditions with their gain: bad rows kept times the rise of log precision."""
    bad = sum(r["quality"] == 0 for r in rows)
    if not bad:
        return
    before = log2(bad / len(rows))
    for feature in FEATURES:
        ordered = sorted((r[feature], r["quality"] == 0) for r in rows)
        sums = [0]
        for _, is_bad in ordered:
            sums.append(sums[-1] + is_bad)
        cuts = [i for i in range(1, len(ordered)) if ordered[i][0] > ordered[i - 1][0]]
        turns = [i for i in cuts if ordered[i][1] != ordered[i - 1][1]] or cuts
        for i in turns[:: max(1, len(turns) // (settings.thresholds * 20))]:
            threshold = (ordered[i - 1][0] + ordered[i][0]) / 2
            for is_above, p, n in ((False, sums[i], i), (True, bad - sums[i], len(rows) - i)):
                if p:
                    yield p * (log2(p / n) - before), Condition(feature, is_above, threshold)


def _pruned(rule: Rule, rows: Sequence) -> Rule:
    """The start of the rule that does best on rows it was not grown on."""

    def worth(length: int) -> float:
        caught = [r["quality"] == 0 for r in rows if _fires(rule[:length], r)]
        return (2 * sum(caught) - len(caught)) / (len(caught) or 1)

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def rejected_by(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that rejects a row of statistics, or null."""
    found = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        found = found.when(reduce(and_, (c.column() for c in rule)), F.lit(number))
    return found


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, settings: RuleLearning = RuleLearning()
) -> DataFrame:
    """The statistics of every row of ``docs``, with ``base_failed``, ``rule`` (the
    number of the learned rule that rejects it, or null) and ``kept``.

    Texts of fewer than ten words, or with over a fifth of their words in repeated
    windows, fail without a learned rule; so do null texts.
    """
    statistics = saved(text_statistics(docs), "statistics")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    rule = rejected_by(learn_rules(statistics.where(~failed), labels, settings))
    return statistics.select("*", failed.alias("base_failed"), rule.alias("rule")).withColumn(
        "kept", F.expr("not base_failed and rule is null")
    )


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep."""
    rejected = quality_verdicts(docs, labels).where("not kept").select("doc_id", "text_key").distinct()
    return named_rows(docs, saved(rejected, "rejected"), "left_anti")
