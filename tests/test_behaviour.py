"""Reports on users over time, on small click tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from clickreports.operators import joins
from clickreports.plans import also_viewed, behaviour, influence, reports
from tests.helpers import assert_same_bag, spark_rows

DAY = 86400
CLICKS = "date bigint, productId bigint, eventName string, userId bigint"


def test_pairs_of_events_across_pieces_of_time(spark):
    rows = [(0, 1, None, 1), (0, 1, None, 1), (0, 1, "view", 1), (9000, 1, None, 1), (-5000, 1, "add", 1), (5, 1, "x", 2)]
    counts = {tuple(r) for r in behaviour.next_event_counts(spark.createDataFrame(rows, CLICKS)).collect()}
    assert counts == {("add", None, 1), (None, None, 1), (None, "view", 1), ("view", None, 1)}


@pytest.mark.parametrize("busy_rows", [0, 20, 1000])
def test_pairs_of_events_whoever_is_busy(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(behaviour, "BUSY_ROWS", busy_rows)
    rng = random.Random(8)
    names = [None, "", "view", "View", "add"]
    rows = [(rng.randrange(-9, 9) * 2000, None, rng.choice(names), user) for user in range(9) for _ in range(1 + user * 5)]
    rows += rows[:60]
    expected = Counter()
    for user in range(9):
        own = sorted((date, name is not None, name or "") for date, _, name, u in rows if u == user)
        path = [name if known else None for _, known, name in own]
        expected.update(zip(path, path[1:]))
    found = behaviour.next_event_counts(spark.createDataFrame(rows, CLICKS))
    assert_same_bag(spark_rows(found), [(*pair, n) for pair, n in expected.items()])
    assert behaviour.next_event_counts(spark.createDataFrame([], CLICKS)).count() == 0


def test_carts_follow_the_time_of_events(spark):
    rows = [
        (5, 1, "add", 1), (3, 1, "remove", 1),
        (5, 2, "add", 1), (5, 2, "remove", 1),
        (0, 3, "add", 1), (0, 3, "Remove", 1),
        (1, None, "add", 1), (1, 4, "remove", 1),
    ]
    carts = {tuple(r) for r in behaviour.open_carts(spark.createDataFrame(rows, CLICKS)).collect()}
    assert carts == {(1, 1, 5), (1, 3, 0)}


def test_times_without_a_calendar_date(spark):
    far = 2**63 - 1
    clicks = spark.createDataFrame([(far, 1, "view", 1), (-far, 1, "view", 2), (DAY, 1, "view", 2), (0, 1, "view", 2)], CLICKS)
    days = {r.day: r.returning_users for r in behaviour.returning_users_by_day(clicks).collect()}
    assert days == {dt.date(1970, 1, 1): 0, dt.date(1970, 1, 2): 1}
    cohorts = {tuple(r)[1:] for r in behaviour.retention_by_cohort(clicks).collect()}
    assert cohorts == {(0, 1, 1.0), (1, 1, 1.0)}
    assert {r.day: r.countEvent for r in reports.daily_event_counts(clicks).collect()}[None] == 2
    assert {r.hour_start: r.users for r in reports.active_users_by_hour(clicks).collect()}[None] == 2


def test_small_shares_of_views(spark):
    views = spark.range(20_000).selectExpr("0L date", "id % 5000 productId", "'view' eventName", "1L userId")
    assert reports.approx_top_viewed_products(views, share=0.0002).count() == 5000


def expected_pairs(views: list[tuple[int, int]], k: int) -> list[tuple]:
    products, pairs = defaultdict(set), defaultdict(Counter)
    for user, product in views:
        products[user].add(product)
    for own in products.values():
        for a in own:
            pairs[a].update(own - {a})
    rows = []
    for a, others in pairs.items():
        best = sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k]
        rows += [(a, i + 1, b, n) for i, (b, n) in enumerate(best)]
    return rows


@pytest.mark.parametrize("listed_products", [0, 5, 12, 1000])
def test_viewers_of_pairs_however_users_are_counted(spark, monkeypatch, listed_products):
    monkeypatch.setattr(also_viewed, "BLOCK_PRODUCTS", 7)
    rng = random.Random(5)
    views = [(user, rng.randrange(40) - 20) for user in range(30) for _ in range(rng.randrange(user + 2))]
    rows = [(0, product, "view", user) for user, product in views] + [(0, None, "view", 1), (0, 99, "View", 1)]
    found = also_viewed.also_viewed_products(spark.createDataFrame(rows, CLICKS), 3, listed_products)
    assert_same_bag(spark_rows(found), expected_pairs(views, 3))


def test_pairs_of_products_with_many_viewers(spark, monkeypatch):
    monkeypatch.setattr(also_viewed, "MANY_VIEWERS", 9)
    rng = random.Random(6)
    views = [(user, min(rng.randrange(30), rng.randrange(30))) for user in range(40) for _ in range(9)]
    clicks = spark.createDataFrame([(0, product, "view", user) for user, product in views], CLICKS)
    assert_same_bag(spark_rows(also_viewed.also_viewed_products(clicks, 3)), expected_pairs(views, 3))


def test_listed_pairs_are_not_moved_once_listed(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    rows = [(user, product) for user in range(9) for product in range(5)]
    views = spark.createDataFrame(rows, "userId bigint, productId bigint")
    few, _ = also_viewed._listed_pairs(views, 9 * 25)
    assert few.count() == 20
    moved = [line for line in few._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpart" in line]
    assert moved and not any("alsoViewedId" in line for line in moved)


def test_a_user_with_very_many_products(spark):
    clicks = spark.range(20_000).selectExpr("0L date", "id productId", "'view' eventName", "1L userId")
    few = spark.createDataFrame([(0, 7, "view", 2), (0, 19_999, "view", 2)], CLICKS)
    found = also_viewed.also_viewed_products(clicks.union(few), 2)
    assert found.count() == 40_000
    rows = found.where("productId in (0, 7, 500)").collect()
    assert sorted(map(tuple, rows)) == [
        (0, 1, 1, 1), (0, 2, 2, 1), (7, 1, 19_999, 2), (7, 2, 0, 1), (500, 1, 0, 1), (500, 2, 1, 1),
    ]


def test_funnel_steps_follow_each_other_in_time(spark):
    rows = [
        (10, 1, "view", 1), (10, 1, "add", 1), (3610, 2, "add", 1), (3611, 2, "click", 1),
        (7190, 1, "view", 2), (7300, 1, "add", 2), (7300, 1, "click", 2), (10_790, None, "click", 2),
        (DAY - 1, 1, "view", 3), (DAY + 1, 1, "add", 3), (DAY + 2, 1, "click", 3),
        (2**63 - 1, 1, "view", 4), (3 * DAY, 1, "add", 5),
    ]
    found = spark_rows(behaviour.ordered_funnel_by_day(spark.createDataFrame(rows, CLICKS)))
    assert found == [(dt.date(1970, 1, 1), 3, 3, 2)]


@pytest.mark.parametrize("busy_rows", [0, 40, 1000])
def test_funnel_whoever_is_busy(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(behaviour, "BUSY_ROWS", busy_rows)
    rng = random.Random(9)
    names = ["view", "add", "click", "View", None]
    rows = [(rng.randrange(-60, 60) * 1800, None, rng.choice(names), user) for user in range(9) for _ in range(9 + user * 9)]
    rows += rows[:80]
    times = defaultdict(set)
    for date, _, name, user in rows:
        times[user, name].add(date)
    days = defaultdict(lambda: defaultdict(set))
    for user in range(9):
        for view in times[user, "view"]:
            day = days[dt.date(1970, 1, 1) + dt.timedelta(days=view // DAY)]
            day["viewed"].add(user)
            adds = [t for t in times[user, "add"] if view < t <= view + 3600]
            if adds:
                day["added"].add(user)
            if any(min(adds) < t <= view + 3600 for t in times[user, "click"] if adds):
                day["clicked"].add(user)
    expected = [(day, *(len(users[step]) for step in ("viewed", "added", "clicked"))) for day, users in days.items()]
    assert_same_bag(spark_rows(behaviour.ordered_funnel_by_day(spark.createDataFrame(rows, CLICKS))), expected)


def test_last_view_of_earlier_pieces_and_ties(spark):
    far = 2**63 - 1
    rows = [
        (5, 8, "view", 1), (5, -3, "view", 1), (5, None, "view", 1), (5, 1, "add", 1), (6, None, "add", 1),
        (90_000, 1, "add", 1), (-far - 1, 4, "view", 2), (far, 4, "add", 2), (far, 5, "view", 2), (0, 1, "add", 3),
    ]
    found = spark_rows(behaviour.last_view_before_add(spark.createDataFrame(rows, CLICKS)))
    assert_same_bag(
        found,
        [(1, 1, 5, None, None), (1, None, 6, -3, 5), (1, 1, 90_000, -3, 5), (2, 4, far, 4, -far - 1), (3, 1, 0, None, None)],
    )


def test_influence_equals_walks_without_the_name(spark):
    rng = random.Random(3)
    names = [None, "", "view", "add", "click", "stuck"]
    rows = [(t, 1, rng.choice(names[: 2 + user % 5]), user) for user in range(40) for t in range(rng.randrange(1, 7))]
    clicks = spark.createDataFrame(rows, CLICKS)
    moves = defaultdict(Counter)
    for r in influence.path_moves(clicks).collect():
        source, target = (s.eventName if s else end for s, end in ((r.source, "<"), (r.target, ">")))
        moves[source][target] += r.n

    def chances(removed) -> dict:
        """By repeating single steps until nothing changes."""
        chance = defaultdict(float, {"add": 1.0} if removed != "add" else {})
        for _ in range(3000):
            for name, targets in moves.items():
                if name != "add":
                    reached = sum(n * chance[t] for t, n in targets.items() if t != removed)
                    chance[name] = reached / sum(targets.values())
        return chance

    whole = chances("nothing")
    found = {r.eventName: r for r in influence.event_influence(clicks).collect()}
    assert set(found) == {r[2] for r in rows}
    for name, row in found.items():
        assert row.addChance == pytest.approx(whole[name], abs=1e-9)
        assert row.influence == pytest.approx(1 - chances(name)["<"] / whole["<"], abs=1e-9)
    no_adds = influence.event_influence(clicks.where("eventName = 'view'")).collect()
    assert [tuple(r) for r in no_adds] == [("view", 0.0, None)]
    assert influence.event_influence(clicks.limit(0)).collect() == []
