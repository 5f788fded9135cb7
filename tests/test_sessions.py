"""Sessions equal a brute-force split of each user's sorted times."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickreports.operators import joins
from clickreports.plans.sessions import user_sessions
from clickreports.schema import CLICK_SCHEMA
from clickreports.sources.tables import read_clicks
from clickreports.streaming.sessions import joined_sessions


def brute_force(rows, gap):
    by_user: dict[int, list[tuple[int, bool]]] = {}
    for date, _, name, user in rows:
        by_user.setdefault(user, []).append((date, name == "view"))
    sessions = []
    for user, events in by_user.items():
        events.sort()
        start = events[0][0]
        last = start
        count = views = 0
        for date, viewed in events:
            if date - last > gap:
                sessions.append((user, start, last, count, views))
                start, count, views = date, 0, 0
            last = date
            count += 1
            views += int(viewed)
        sessions.append((user, start, last, count, views))
    return Counter(sessions)


@pytest.mark.parametrize(("gap", "bucket"), [(30, 100), (30, 7), (0, 50), (1000, 10)])
def test_sessions_match_brute_force(spark, gap, bucket):
    rng = random.Random(gap * 31 + bucket)
    # Click rows made up for the test: one very busy user, repeats, long pauses.
    rows = []
    for _ in range(3000):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 40)
        date = rng.choice([rng.randint(0, 2000), rng.randint(-500, 50), rng.randint(10_000, 12_000)])
        rows.append((date, rng.randint(1, 9), rng.choice(["view", "add", None, "View"]), user))
    rows += rows[:50]
    result = user_sessions(spark.createDataFrame(rows, CLICK_SCHEMA), gap=gap, bucket=bucket)
    assert Counter(tuple(r) for r in result.collect()) == brute_force(rows, gap)


def test_sessions_cover_every_row(spark, tables_odd):
    clicks = read_clicks(spark, tables_odd)
    sessions = user_sessions(clicks)
    assert sessions.agg({"n_events": "sum"}).first()[0] == clicks.count()
    assert sessions.where("session_end < session_start").count() == 0


def test_longer_logs_have_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    clicks = spark.range(2000).selectExpr("id * 9000 date", "1L productId", "'view' eventName", "id % 500 userId")
    sessions = user_sessions(clicks)
    assert sessions.rdd.getNumPartitions() == 21
    assert sessions.count() == 2000


def test_longer_streams_have_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    sessions = spark.range(2000).selectExpr("id % 500 userId", "id sessionStart", "id sessionEnd", "1L events", "0L views")
    joined = joined_sessions(sessions, 1800)
    assert joined.rdd.getNumPartitions() == 21
    assert joined.count() == 500
