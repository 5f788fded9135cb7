"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest

from clickreports import queries as q
from clickreports.operators.approx import approx_quantiles, heavy_hitters
from tests.helpers import duckdb_rows, spark_rows

FOLDERS = ["tables_small", "tables_odd"]


def _within(estimate: int, exact: int, relative: float) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= relative * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_viewers_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = dict(
        duckdb_rows(
            tables,
            "SELECT productId, count(DISTINCT userId) FROM click_events "
            "WHERE eventName = 'view' GROUP BY productId",
        )
    )
    estimate = dict(spark_rows(q.approx_distinct_viewers_per_product(spark, tables)))
    assert estimate.keys() == exact.keys()
    assert all(_within(estimate[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_event_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = dict(
        duckdb_rows(tables, "SELECT eventName, count(DISTINCT userId) FROM click_events GROUP BY eventName")
    )
    estimate = dict(spark_rows(q.approx_distinct_users_per_event(spark, tables)))
    assert estimate.keys() == exact.keys()
    assert all(_within(estimate[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_view_count_quantiles_rank_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    counts = sorted(
        n for (n,) in duckdb_rows(
            tables, "SELECT count(*) FROM click_events WHERE eventName = 'view' GROUP BY productId"
        )
    )
    result = spark_rows(q.approx_view_count_quantiles(spark, tables))
    assert [p for p, _ in result] == [0.5, 0.9, 0.99, 1.0]
    size = len(counts)
    for p, value in result:
        assert value in counts
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert min(abs(r - p * size) for r in ranks) <= 0.01 * size + 1
    assert result[-1][1] == counts[-1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_viewed_products_share_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = dict(
        duckdb_rows(
            tables,
            "SELECT productId, count(*) FROM click_events "
            "WHERE eventName = 'view' AND productId IS NOT NULL GROUP BY productId",
        )
    )
    total = sum(exact.values())
    share = 0.01
    result = dict(spark_rows(q.approx_top_viewed_products(spark, tables)))
    must = {p for p, c in exact.items() if c >= share * total}
    assert must <= result.keys()
    assert all(exact[p] >= share * total / 2 for p in result)
    assert all(abs(result[p] - exact[p]) <= 0.005 * total for p in result)


def test_quantiles_of_nothing_are_empty(spark):
    empty = spark.createDataFrame([], "n bigint")
    assert approx_quantiles(empty, "n", [0.5, 1.0]).collect() == []


@pytest.mark.parametrize("share", [0.000001, 0.0002])
def test_very_small_shares(spark, share):
    rows = spark.range(30_000).selectExpr("if(id < 20000, 1, id) n").union(spark.createDataFrame([(None,)], "n bigint"))
    found = {r.n: r.times for r in heavy_hitters(rows, "n", share, "times").collect()}
    assert found[1] == 20_000
    assert len(found) == (10_001 if share * 30_000 < 1 else 1)
