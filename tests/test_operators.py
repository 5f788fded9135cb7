"""Relational building blocks against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickreports.operators.relational import number_rows, top_k_per_group


def test_number_rows_counts_within_groups_in_order(spark):
    rng = random.Random(7)
    # Rows made up for the test: some null groups, many equal sort keys.
    rows = [(rng.choice(["a", "b", None, "c"]), rng.randint(0, 50), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(13)
    numbered = number_rows(df, [F.col("k"), F.col("id")], group=["g"], position_name="pos")
    got = {(r.g, r.id): r.pos for r in numbered.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((k, i) for gg, k, i in rows if gg == g)
        for pos, (_, i) in enumerate(members, start=1):
            expected[(g, i)] = pos
    assert got == expected


def test_number_rows_without_groups(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("k")).repartition(9)
    numbered = number_rows(df, [F.col("k").desc()])
    assert sorted((r.pos, r.k) for r in numbered.collect()) == [(i + 1, 2999 - i) for i in range(3000)]


def test_top_k_per_group_keeps_the_best_k(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), rng.randint(0, 10_000)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(7)
    best = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    got = sorted((r.g, r.rank, r.v) for r in best)
    expected = []
    for g in sorted({g for g, _ in rows}):
        values = sorted((v for gg, v in rows if gg == g), reverse=True)[:3]
        expected += [(g, rank, v) for rank, v in enumerate(values, start=1)]
    assert got == sorted(expected)
