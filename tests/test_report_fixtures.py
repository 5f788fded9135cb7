"""The five reports on small hand-built click tables with exact expected rows.

Each fixture holds (date, productId, eventName, userId) rows; the expected
rows follow from the report definitions.
"""

from __future__ import annotations

from collections import Counter

import pytest

from clickreports.plans import reports
from clickreports.schema import CLICK_SCHEMA

# Views, clicks and a removal by one user on three products.
INPUT_A = [
    (0, 10, "view", 0), (1, 11, "view", 0), (2, 22, "view", 0), (3, 11, "click", 0),
    (4, 11, "view", 0), (5, 11, "remove", 0), (6, 11, "view", 0),
]
# Input A plus one "add".
INPUT_B = [*INPUT_A, (7, 33, "add", 0)]
# User 11 does four kinds of event, user 22 only three, over several rows.
INPUT_C = [
    (0, 22, "view", 22), (1, 11, "view", 11), (2, 22, "add", 22), (3, 11, "click", 11),
    (4, 11, "add", 11), (5, 11, "remove", 11), (6, 11, "view", 11), (7, 22, "click", 22),
    (8, 22, "click", 22),
]
# User 47 mixed with user 0.
INPUT_D = [
    (0, 10, "view", 0), (1, 11, "view", 47), (2, 22, "view", 47), (3, 11, "click", 47),
    (4, 11, "view", 0), (5, 11, "remove", 47), (6, 11, "view", 0), (7, 33, "add", 47),
]


def clicks(spark, rows):
    return spark.createDataFrame(rows, CLICK_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_product_views_count_every_view_row(spark):
    assert bag(reports.product_views(clicks(spark, INPUT_A))) == Counter({(10, 1): 1, (11, 3): 1, (22, 1): 1})


def test_event_counts_one_row_per_name(spark):
    expected = Counter({("add", 1): 1, ("click", 1): 1, ("remove", 1): 1, ("view", 5): 1})
    assert bag(reports.event_counts(clicks(spark, INPUT_B))) == expected


def test_top_complete_users_needs_four_kinds(spark):
    assert reports.top_complete_users(clicks(spark, INPUT_C)).collect() == [(11,)]


def test_user_event_counts_only_that_user(spark):
    expected = Counter({("add", 1): 1, ("click", 1): 1, ("remove", 1): 1, ("view", 2): 1})
    assert bag(reports.user_event_counts(clicks(spark, INPUT_D))) == expected


def test_product_view_counts_have_no_user_filter(spark):
    assert bag(reports.product_view_counts(clicks(spark, INPUT_C))) == Counter({(1,): 1, (2,): 1})


def test_result_types_are_declared(spark):
    df = clicks(spark, INPUT_A)
    assert reports.product_views(df).schema.simpleString() == "struct<productId:bigint,countProductView:bigint>"
    assert reports.event_counts(df).schema.simpleString() == "struct<eventName:string,countEvent:bigint>"
    assert reports.top_complete_users(df).schema.simpleString() == "struct<userId:bigint>"
    assert reports.product_view_counts(df).schema.simpleString() == "struct<countProductView:bigint>"


def test_seven_qualifying_users_give_the_five_highest(spark):
    rows = [(0, 1, name, user) for user in range(6, 13) for name in ("view", "add", "remove", "click")]
    assert [r.userId for r in reports.top_complete_users(clicks(spark, rows)).collect()] == [12, 11, 10, 9, 8]


def test_unusual_names_count_as_kinds_and_null_is_one_kind(spark):
    rows = [
        (0, 1, "a", 1), (0, 1, "b", 1), (0, 1, "c", 1), (0, 1, "d", 1),
        (0, 1, "view", 2), (0, 1, "add", 2), (0, 1, "remove", 2), (0, 1, None, 2),
        (0, 1, "view", 3), (0, 1, "View", 3), (0, 1, " view", 3),
    ]
    assert [r.userId for r in reports.top_complete_users(clicks(spark, rows)).collect()] == [2, 1]
    kinds = dict(reports.user_event_kinds(clicks(spark, rows)).collect())
    assert kinds == {1: 4, 2: 4, 3: 3}


def test_equal_counts_and_repeated_rows_are_kept(spark):
    rows = [(0, 1, "view", 1), (0, 1, "view", 1), (0, 2, "view", 1), (0, 2, "view", 2)]
    assert bag(reports.product_view_counts(clicks(spark, rows))) == Counter({(2,): 2})
    assert bag(reports.event_counts(clicks(spark, rows))) == Counter({("view", 4): 1})


def test_name_variants_are_their_own_groups(spark):
    rows = [(0, 1, n, 1) for n in ("view", "View", " view", "view ", '"view"', "")] + [(0, 1, None, 1)]
    counts = dict(reports.event_counts(clicks(spark, rows)).collect())
    assert counts == {"view": 1, "View": 1, " view": 1, "view ": 1, '"view"': 1, "": 1, None: 1}
    assert bag(reports.product_views(clicks(spark, rows))) == Counter({(1, 1): 1})


def test_absent_user_gives_no_rows(spark):
    assert reports.user_event_counts(clicks(spark, INPUT_A)).collect() == []
    assert bag(reports.product_view_counts(clicks(spark, INPUT_A))) == Counter({(1,): 2, (3,): 1})


@pytest.mark.parametrize("k", [1, 3])
def test_ranked_reports_break_ties(spark, k):
    rows = [(0, p, "view", 1) for p in (5, 5, 3, 3, 9)] + [(0, None, "view", 1)]
    top = reports.top_viewed_products(clicks(spark, rows), k=k).collect()
    assert [tuple(r) for r in top] == [(1, 3, 2), (2, 5, 2), (3, 9, 1)][:k]


def test_complete_users_by_activity_requires_the_four_names(spark):
    rows = (
        [(0, 1, n, 1) for n in ("view", "add", "remove", "click", "view")]
        + [(0, 1, n, 2) for n in ("view", "add", "remove", "click")]
        + [(0, 1, n, 3) for n in ("view", "add", "remove", "Click", "x", "y", "z")]
        + [(0, 1, n, 4) for n in ("view", "add", "remove", "click")]
    )
    result = [tuple(r) for r in reports.complete_users_by_activity(clicks(spark, rows)).collect()]
    assert result == [(1, 1, 5), (2, 4, 4), (3, 2, 4)]


def test_daily_and_hourly_buckets_use_utc_floors(spark):
    import datetime as dt

    rows = [(0, 1, "view", 1), (-1, 1, "view", 1), (86399, 1, "view", 1), (86400, 1, "add", 1)]
    days = bag(reports.daily_event_counts(clicks(spark, rows)))
    assert days == Counter({
        (dt.date(1970, 1, 1), "view", 2): 1,
        (dt.date(1969, 12, 31), "view", 1): 1,
        (dt.date(1970, 1, 2), "add", 1): 1,
    })
