"""Secrets in documents, searched through an inverted index of trigrams.

Every rule is a regular expression.  What it needs in a text is derived from it as a
Boolean query of trigrams: alternatives, each a set of trigrams that must all occur.
The index lists the documents of each such trigram; intersecting the lists gives the
candidates, and only they are searched with the expression.  A rule that needs no
trigram is searched for in every document.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickreports.llm.tables import broadcast_if_small, saved


@dataclass(frozen=True)
class SecretRule:
    """A match counts if ``group`` (0: all of it) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    is_base: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        is_base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16, is_base=True),
    SecretRule("hex", r"[0-9a-f]{32,}", is_base=True),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def trigram_query(pattern: str) -> Query:
    """Alternatives, each the lower-case trigrams that a match of it must contain."""
    return _of_sequence(regex_parser.parse(pattern))


def _of_sequence(nodes) -> Query:
    query, literal = ANYTHING, ""
    for kind, value in [*nodes, (None, None)]:
        if kind is regex_parser.LITERAL:
            literal += chr(value).lower()
            continue
        query = _both(query, frozenset([frozenset(literal[i : i + 3] for i in range(len(literal) - 2))]))
        literal = ""
        if kind is regex_parser.SUBPATTERN:
            query = _both(query, _of_sequence(value[-1]))
        elif kind is regex_parser.BRANCH:
            query = _both(query, frozenset().union(*map(_of_sequence, value[1])))
        elif kind is regex_parser.MAX_REPEAT and value[0] > 0:
            query = _both(query, _of_sequence(value[2]))
    return query


def _both(x: Query, y: Query) -> Query:
    return frozenset(a | b for a in x for b in y)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram, doc_id, text_key``: the documents of each of ``trigrams``."""
    lower = F.lower("text")
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lower"), t))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), lower.alias("lower")).select(
        F.explode(present).alias("trigram"), "doc_id", "text_key"
    )


def _candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``id, key, kinds``: documents that fulfil the trigram queries of rules."""
    needs = [
        (rule.kind, number, trigram, len(needed))
        for rule in rules
        for number, needed in enumerate(trigram_query(rule.pattern))
        for trigram in needed
    ]
    index = saved(trigram_index(docs, sorted({n[2] for n in needs})), "trigram-index")
    terms = docs.sparkSession.createDataFrame(needs, "kind string, option int, trigram string, needed int")
    return (
        index.distinct()
        .join(F.broadcast(terms), "trigram")
        .groupBy("doc_id", "text_key", "kind", "option", "needed")
        .count()
        .where("count = needed")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_set("kind").alias("kinds"))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, column: str = "secrets"
) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) with ``column``: an array of ``start, rank,
    end, kind`` in code points, ordered by start and then by the rule's place in ``rules``.

    Matches of a rule are leftmost and do not overlap; those of different rules may.
    A null or empty text has none.  A column of ``docs`` named ``column`` is replaced;
    all others keep their values, whatever their names.
    """
    scanned = [r for r in rules if frozenset() in trigram_query(r.pattern)]
    indexed = [r for r in rules if r not in scanned]
    candidates = broadcast_if_small(saved(_candidates(docs, indexed), "candidates"))
    same = docs["doc_id"].eqNullSafe(candidates["id"]) & (F.xxhash64(docs["text"]) == candidates["key"])
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [
        F.when(
            F.lit(rule in scanned) | F.array_contains(candidates["kinds"], rule.kind),
            _spans(rule, rank),
        )
        for rank, rule in enumerate(rules)
    ]
    every = F.flatten(F.array(*(F.coalesce(s, none) for s in spans)))
    return docs.join(candidates, same, "left").select(
        *(docs[c] for c in docs.columns if c != column), F.sort_array(every).alias(column)
    )


def _spans(rule: SecretRule, rank: int) -> Column:
    """The matches of a rule in ``text`` that are long enough.

    What stands between matches comes from splitting at them; lengths add up to places.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    groups = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"), matches.alias("match"), groups.alias("group")
    )
    span = "struct<start:int,rank:int,end:int,kind:string>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(s: Column, part: Column) -> Column:
        start = s["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        is_long = F.length(part["group"]) >= rule.least
        return F.struct(
            end.alias("at"),
            F.when(is_long, F.concat(s["found"], F.array(found))).otherwise(s["found"]).alias("found"),
        )

    return F.aggregate(parts, state, step, lambda s: s["found"])


def describe(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redacted(docs: DataFrame, mark: str = "[secret]", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Every row stays, repeated ones too; a null text stays null."""
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(s: Column, span: Column) -> Column:
        before = F.substr("text", s["at"] + 1, span["start"] - s["at"])
        new = F.concat(s["text"], before, F.lit(mark))
        return F.struct(
            F.when(span["start"] >= s["at"], new).otherwise(s["text"]).alias("text"),
            F.greatest(s["at"], span["end"]).alias("at"),
        )

    column = "secrets"
    while column in docs.columns:
        column += "_"
    clean = F.aggregate(
        column, state, step, lambda s: F.concat(s["text"], F.substr(F.col("text"), s["at"] + 1))
    )
    found = find_secrets(docs, rules, column)
    text = F.when(F.size(column) > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(docs.columns)
