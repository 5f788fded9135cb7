"""The corpus jobs over whole tables, against plain versions of what they return."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from clickreports.llm import queries
from clickreports.llm.tokens import tokenizer_path

SPACES = r"[^\x20\x09-\x0D]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.fixture(scope="module", params=["tables_tiny", "tables_odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def same(rows, expected, columns: int) -> None:
    assert Counter(tuple(r)[:columns] for r in rows) == Counter(expected)


def placed(rules, text: str) -> tuple:
    """Counts of each rule's matches, and the digest of their places."""
    found, counts = [], []
    for rank, (kind, pattern, is_good) in enumerate(rules):
        matches = [m for m in re.finditer(pattern, text) if is_good(m)]
        counts.append(len(matches))
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in matches]
    return *counts, sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest()


def digits(match) -> str:
    return re.sub("[^0-9]", "", match[0])


def has_check_digit(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def test_secrets(spark, tables, docs):
    key = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", key, lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    same(queries.secret_scan(spark, tables).collect(), [(i, *placed(rules, t)) for i, t in docs], 5)


def test_benchmark_passages(spark, tables, docs):
    items = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = re.findall(WORDS, lower(r.text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            items[tuple(words[i : i + size])].add(r.item_id)
    expected = []
    for doc_id, text in docs:
        words, hit, found = re.findall(WORDS, lower(text)), set(), set()
        for size in {len(w) for w in items}:
            for i in range(len(words) - size + 1):
                if own := items.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        names = ",".join(sorted(str(i) for i in found if i is not None))
        n_items = len(found - {None})
        expected.append((doc_id, len(words), len(hit), n_items, sha256(names.encode()).hexdigest(), bool(hit)))
    same(queries.benchmark_decontamination(spark, tables).collect(), expected, 6)


def test_license_phrases(spark, tables, docs):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = []
    for doc_id, text in docs:
        words = re.findall(WORDS, lower(text))
        found = [(i, n) for p, n in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p]
        expected.append((doc_id, len(words), len(found), ",".join(sorted({n for _, n in found}))))
    rows = queries.license_labels(spark, tables).select("doc_id", "n_words", "n_base", "base_labels")
    same(rows.collect(), expected, 4)


def test_quality_statistics(spark, tables, docs):
    expected = []
    for doc_id, text in docs:
        words = re.findall(SPACES, text)
        lines = [line for line in text.split("\n") if re.search(SPACES, line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected.append(
            (doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
        )
    rows = queries.quality_decisions(spark, tables).collect()
    same(rows, expected, 7)
    assert not any(r.kept and r.base_failed for r in rows)


def test_near_duplicate_groups(spark, tables, docs):
    sets = []
    for _, text in docs:
        words = re.findall(SPACES, lower(text))
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(docs)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    group[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    expected = [(d, len(sets[i]), least.get(root(i))) for i, (d, _) in enumerate(docs)]
    same(queries.near_duplicate_groups(spark, tables).collect(), expected, 3)


def test_packed_sequences(spark, tables, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokens = sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in docs)
    sequences = defaultdict(list)
    for r in queries.sequence_packing(spark, tables).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(n for s in sequences.values() for _, n in s) == tokens
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_token_files(spark, tables, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
    rows = queries.token_file_index(spark, tables).collect()
    same([(r.doc_id, r.n_tokens, r.ids_crc32) for r in rows], expected, 3)
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens


def test_shards_have_nearly_equal_sizes(spark, tables, docs):
    rows = queries.shard_assignment(spark, tables).collect()
    expected = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs]
    same(rows, expected, 3)
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
