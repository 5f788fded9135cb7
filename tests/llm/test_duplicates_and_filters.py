"""Exact duplicates, filter audits and prefix trees, against plain versions of them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from clickreports.llm import filter_audit, queries
from clickreports.llm.exact_duplicates import (
    exact_duplicates,
    find_slots,
    index_digests,
    mark_repeats,
    perfect_levels,
    text_digests,
)
from clickreports.llm.filter_audit import audit_filters
from clickreports.llm.prefix_tree import Minima, prefix_tree

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module", params=["tables_tiny", "tables_odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def expected_groups(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(SPACE, " ", text or "")].append(doc_id)
    found = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        found.update((i, keep, len(ids), i == keep, digest) for i in ids)
    return found


def test_duplicates_over_whole_tables(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, queries.exact_duplicate_groups(spark, tables).collect())) == expected_groups(rows)


def test_duplicates_of_odd_texts(spark):
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\tb", "a b ", "x" * 100_000, "x" * 100_000, "a b", " " * 100_000]
    rows = [(None if i == 4 else i % 9, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    found = exact_duplicates(docs).selectExpr("doc_id", "keep_id", "group_size", "kept", "lower(hex(digest))").collect()
    assert Counter(map(tuple, found)) == expected_groups([r[:2] for r in rows])
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_documents_of_an_earlier_run_win(spark):
    old = text_digests(spark.createDataFrame([(90, "a b"), (95, "a b"), (91, "c")], "doc_id long, text string"))
    new = text_digests(spark.createDataFrame([(1, "a\nb"), (2, "d"), (3, "d")], "doc_id long, text string"))
    found = mark_repeats(new, index_digests(old)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found)) == [(1, 90, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert mark_repeats(new, index_digests(old.limit(0))).where("kept").count() == 2


def test_perfect_hash_gives_each_digest_a_slot_of_its_own():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), np.uint64)
    words[:2000, 0] = 7
    levels = perfect_levels(words)
    assert sorted(find_slots(words, levels)) == list(range(len(words)))


def expected_audit(docs, labels) -> Counter:
    quality, toxic = defaultdict(int), defaultdict(int)
    for r in labels:
        if r.doc_id is not None:
            quality[r.doc_id] = max(quality[r.doc_id], int(r.quality == 1))
            toxic[r.doc_id] = max(toxic[r.doc_id], int(r.toxic == 1))
    least = {}
    for r in docs:
        if r.doc_id is not None:
            least[r.text or ""] = min(r.doc_id, least.get(r.text or "", r.doc_id))
    fails = defaultdict(list)
    for r in docs:
        text = r.text or ""
        words = [w for w in re.split(SPACE, text) if w]
        found = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": r.doc_id is not None and least[text] < r.doc_id,
        }
        fails[r.lang or ""].append(({k for k, v in found.items() if v}, quality[r.doc_id], toxic[r.doc_id]))
    rows = Counter()
    for part, all_fails in fails.items():
        groups = Counter((frozenset(f), q, t) for f, q, t in all_fails)
        total = Counter()
        for order in permutations("ABCDE"):
            for (failed, _, _), n in groups.items():
                total[next((x for x in order if x in failed), None)] += n
        for order in permutations("ABCDE"):
            for i, own in enumerate(order):
                before, counts = set(order[:i]), Counter()
                for (failed, good, bad), n in groups.items():
                    removed = own in failed and not failed & before
                    counts["kept"] += n * (not failed & (before | {own}))
                    counts["removed"] += n * removed
                    counts["redundant"] += n * (own in failed and not removed)
                    counts["unique"] += n * (failed == {own})
                    counts["good"] += n * removed * good
                    counts["toxic"] += n * removed * bad
                names = ("kept", "removed", "redundant", "unique", "good", "toxic")
                rows[(part, "".join(order), i + 1, *(counts[n] for n in names), total[own])] += 1
    return rows


def test_filter_audit_over_whole_tables(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    expected = expected_audit(docs.select("doc_id", "lang", "text").collect(), labels.collect())
    assert Counter(map(tuple, queries.filter_interactions(spark, tables).collect())) == expected


@pytest.mark.parametrize("group_copies", [1, 200])
def test_filter_audit_of_odd_rows(spark, monkeypatch, group_copies):
    monkeypatch.setattr(filter_audit, "GROUP_COPIES", group_copies)
    long = " ".join(map(str, range(300)))
    texts = [None, "", "", "AB", "AB", "a " * 500, long, long, long + "#", "É" * 300, " " * 10_000]
    rows = [(None if i in (2, 7) else i, None if i % 2 else "en", t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6]], "doc_id long, lang string, text string, n long")
    labels = spark.createDataFrame([(6, 1, None), (6, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert Counter(map(tuple, audit_filters(docs, labels).collect())) == expected_audit(docs.collect(), labels.collect())
    assert audit_filters(docs.limit(0), labels).collect() == []


def test_stretches_of_an_array():
    values = np.random.default_rng(2).integers(0, 5, 40)
    minima, at = Minima(values), np.repeat(np.arange(40), 6)
    floor = np.tile(np.arange(6), 40)
    for a, f, first, last in zip(at, floor, minima.first_to(at, floor), minima.last_from(at, floor), strict=True):
        assert all(values[first + 1 : a + 1] >= f) and (first == 0 or values[first] < f)
        assert all(values[a + 1 : last + 1] >= f) and (last == 39 or values[last + 1] < f)
        assert minima.least(np.array([first]), np.array([last]))[0] == values[first : last + 1].min()


def test_tree_of_odd_conversations(spark):
    # Made-up turns: equal conversations, one that ends inside another, nulls and long texts.
    turns = [
        (1, 0, "user", "a"), (1, 1, "bot", "bb"),
        (2, None, "user", "a"), (2, 7, "bot", "bb"),
        (3, 0, "user", "a"),
        (4, 0, None, None), (4, 1, "", "x" * 100_000),
        (None, 0, "user", "a"),
    ]
    turns = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, path int")
    ids = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    found = {tuple(r)[:7]: r.ends_sha256 for r in prefix_tree(turns, ids).select(*columns, "ends_sha256").collect()}
    assert found == {
        (1, 0, None, 5, 2, 2, 4): sha256(b"9").hexdigest(),
        (1, 1, 1, 3, 1, 1, 4): sha256(b"3").hexdigest(),
        (1, 2, 1, 2, 0, 1, 2): sha256(b"1,2").hexdigest(),
        (4, 1, 1, 1, 1, 1, 0): sha256(b"").hexdigest(),
        (4, 2, 4, 1, 0, 1, 0): sha256(b"4").hexdigest(),
    }
    assert prefix_tree(turns.limit(0)).collect() == []
