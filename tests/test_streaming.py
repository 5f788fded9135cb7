"""Streaming reports equal their batch reports, whatever the batches, across restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from clickreports.plans import reports
from clickreports.plans.sessions import user_sessions
from clickreports.schema import CLICK_SCHEMA
from clickreports.sources.tables import read_clicks
from clickreports.streaming import reports as streams
from clickreports.streaming.carts import run_abandoned_carts
from clickreports.streaming.sessions import run_user_sessions
from tests.helpers import assert_same_bag, spark_rows


@pytest.fixture(scope="module")
def click_parts(spark, tables_odd, tmp_path_factory):
    """The odd click table split into six Parquet files, in a staging folder."""
    staging = str(tmp_path_factory.mktemp("click-parts"))
    read_clicks(spark, tables_odd).repartition(6).write.mode("overwrite").parquet(f"{staging}/all")
    parts = sorted(f for f in os.listdir(f"{staging}/all") if f.endswith(".parquet"))
    return staging, parts


def _arrive(staging: str, parts: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for name in parts:
        shutil.copy(f"{staging}/all/{name}", f"{source}/{name}")


RUNS = [
    (streams.run_product_views, reports.product_views),
    (streams.run_event_counts, reports.event_counts),
    (streams.run_user_event_counts, reports.user_event_counts),
    (streams.run_complete_users, reports.top_complete_users),
]


@pytest.mark.parametrize(("run", "batch"), RUNS, ids=[r[0].__name__ for r in RUNS])
def test_stream_in_many_batches_with_a_restart_equals_batch(spark, click_parts, scratch_dir, run, batch):
    staging, parts = click_parts
    source = f"{scratch_dir}/source"
    _arrive(staging, parts[:2], source)
    stream = streams.read_click_stream(spark, source, max_files_per_trigger=1)
    run(spark, stream, f"{scratch_dir}/state")
    _arrive(staging, parts[2:], source)
    stream = streams.read_click_stream(spark, source, max_files_per_trigger=2)
    result = spark_rows(run(spark, stream, f"{scratch_dir}/state"))
    expected = spark_rows(batch(spark.read.parquet(f"{staging}/all")))
    if run is streams.run_complete_users:
        assert result == expected
    else:
        assert_same_bag(result, expected)


def test_sessions_join_when_late_rows_close_a_gap(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    batches = [
        [(0, 1), (100, 1), (9000, 1), (5, 2)],
        [(3000, 1), (6000, 1)],
        [(1500, 1), (4500, 1), (50, 1), (7500, 1)],
        [(2**63 - 1, 2), (-(2**63), 2)],
    ]
    counts = []
    for batch in batches:
        rows = [{"date": date, "eventName": "view", "userId": user} for date, user in batch]
        spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = streams.read_click_stream(spark, source)
        counts.append({tuple(r) for r in run_user_sessions(spark, stream, f"{scratch_dir}/state").collect()})
    assert counts[0] == {(1, 0, 100, 2, 2), (1, 9000, 9000, 1, 1), (2, 5, 5, 1, 1)}
    assert counts[1] == counts[0] | {(1, 3000, 3000, 1, 1), (1, 6000, 6000, 1, 1)}
    assert counts[2] == {(1, 0, 9000, 9, 9), (2, 5, 5, 1, 1)}
    assert len(counts[3]) == 4


def test_sessions_in_many_batches_equal_batch_sessions(spark, click_parts, scratch_dir):
    staging, parts = click_parts
    source = f"{scratch_dir}/source"
    for arrived in (parts[:2], parts[2:]):
        _arrive(staging, arrived, source)
        stream = streams.read_click_stream(spark, source, max_files_per_trigger=1)
        result = spark_rows(run_user_sessions(spark, stream, f"{scratch_dir}/state"))
    assert_same_bag(result, spark_rows(user_sessions(spark.read.parquet(f"{staging}/all"))))


def test_late_removals_withdraw_abandoned_carts(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    batches = [
        [(0, 1, "add"), (0, 2, "add"), (3600, 1, "view")],
        [(3601, 1, "view"), (3601, 2, "remove"), (10_000, 3, "add")],
        [(3600, 1, "remove"), (-5, 4, "add"), (20_000, None, "add")],
    ]
    carts = []
    for batch in batches:
        rows = [{"date": d, "productId": p, "eventName": e, "userId": 7} for d, p, e in batch]
        spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = streams.read_click_stream(spark, source)
        carts.append({tuple(r)[1:] for r in run_abandoned_carts(spark, stream, f"{scratch_dir}/state").collect()})
    assert carts == [set(), {(1, 0), (2, 0)}, {(2, 0), (3, 10_000), (4, -5)}]
    # All times are in the result table; executors need not hold them in memory between batches.
    assert not os.path.exists(f"{scratch_dir}/state/checkpoint/state")


def test_hourly_counts_include_late_rows(spark, click_parts, scratch_dir):
    staging, parts = click_parts
    source = f"{scratch_dir}/source"
    _arrive(staging, parts, source)
    stream = streams.read_click_stream(spark, source, max_files_per_trigger=1)
    hourly = streams.run_hourly_event_counts(spark, stream, f"{scratch_dir}/state")
    hour = F.expr("date - pmod(date, 3600)").alias("hour")
    expected = spark.read.parquet(f"{staging}/all").groupBy(hour, "eventName").count()
    result = hourly.select(F.unix_seconds("window_start"), "eventName", "countEvent")
    assert_same_bag(spark_rows(result), spark_rows(expected))


def test_hourly_counts_of_times_without_a_calendar_date(spark, scratch_dir):
    rows = [{"date": date, "eventName": "view"} for date in (2**63 - 1, -(2**63), -1)]
    spark.createDataFrame(rows, CLICK_SCHEMA).write.parquet(f"{scratch_dir}/source")
    stream = streams.read_click_stream(spark, f"{scratch_dir}/source")
    hourly = streams.run_hourly_event_counts(spark, stream, f"{scratch_dir}/state")
    found = hourly.select(F.unix_seconds("window_start"), "countEvent").collect()
    assert {tuple(r) for r in found} == {(None, 2), (-3600, 1)}


def test_rows_behind_the_watermark_are_dropped(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    # Spark drops late rows by the watermark that the batch before the last one set.
    for hour in (100, 101, 0, 200):
        click = spark.createDataFrame([{"eventName": "view", "date": hour * 3600}], CLICK_SCHEMA)
        click.coalesce(1).write.mode("append").parquet(source)
    stream = streams.read_click_stream(spark, source, max_files_per_trigger=1)
    closed = streams.run_windowed_counts_with_watermark(spark, stream, f"{scratch_dir}/state")
    rows = closed.select(F.unix_seconds("window_start"), "eventName", "countEvent").collect()
    assert sorted(map(tuple, rows)) == [(100 * 3600, "view", 1), (101 * 3600, "view", 1)]


def test_watermarked_counts_never_exceed_exact_counts(spark, click_parts, scratch_dir):
    staging, parts = click_parts
    source = f"{scratch_dir}/source"
    _arrive(staging, parts, source)
    stream = streams.read_click_stream(spark, source, max_files_per_trigger=1)
    closed = streams.run_windowed_counts_with_watermark(spark, stream, f"{scratch_dir}/state")
    exact = {
        (r.window_start, r.eventName): r.countEvent
        for r in streams.run_hourly_event_counts(
            spark, streams.read_click_stream(spark, source), f"{scratch_dir}/exact"
        ).collect()
    }
    rows = closed.collect()
    assert rows
    keys = [(r.window_start, r.eventName) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(0 < r.countEvent <= exact[(r.window_start, r.eventName)] for r in rows)
