"""Merging files into totals and replaying launches: results and restarts."""

from __future__ import annotations

import pytest

from clickreports import queries as q
from clickreports.plans import expected_sql as sql
from clickreports.plans.replay import replay_job_runs
from clickreports.plans.totals import merge_event_count_totals, merge_product_view_totals
from clickreports.sources.tables import read_log_line_table, read_table
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    (q.merge_product_view_totals, sql.MERGE_PRODUCT_VIEW_TOTALS_SQL),
    (q.merge_event_count_totals, sql.MERGE_EVENT_COUNT_TOTALS_SQL),
    (q.replay_job_runs, sql.REPLAY_JOB_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
@pytest.mark.parametrize(("query", "statement"), CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, folder, query, statement):
    tables = request.getfixturevalue(folder)
    assert_same_bag(spark_rows(query(spark, tables)), duckdb_rows(tables, statement))


@pytest.mark.parametrize("merge", [merge_product_view_totals, merge_event_count_totals])
def test_later_files_are_added_to_the_totals(spark, tables_small, scratch_dir, merge):
    lines = read_log_line_table(spark, tables_small)
    whole = spark_rows(merge(spark, lines, f"{scratch_dir}/whole"))
    state = f"{scratch_dir}/parts"
    merge(spark, lines.where("crc32(file_name) % 2 = 0"), state)
    assert_same_bag(spark_rows(merge(spark, lines, state)), whole)
    assert_same_bag(spark_rows(merge(spark, lines, state)), whole)


def test_merged_files_are_not_read_again(spark, scratch_dir):
    # Log lines made up for the test.
    schema = "file_name string, line_no bigint, line string"
    first = spark.createDataFrame([("a", 1, "h"), ("a", 2, "1|10|view|1")], schema)
    changed = spark.createDataFrame([("a", 1, "h"), ("a", 2, "broken"), ("b", 1, "h"), ("b", 2, "1|10|view|1")], schema)
    merge_product_view_totals(spark, first, scratch_dir)
    assert spark_rows(merge_product_view_totals(spark, changed, scratch_dir)) == [(10, 2, 2)]


def test_later_launches_are_replayed_after_recorded_ones(spark, tables_small, scratch_dir):
    runs = read_table(spark, tables_small, "job_runs")
    lines = read_log_line_table(spark, tables_small)
    whole = spark_rows(replay_job_runs(spark, runs, lines, f"{scratch_dir}/whole"))
    state = f"{scratch_dir}/parts"
    replay_job_runs(spark, runs.where("run_id % 2 = 0"), lines, state)
    assert_same_bag(spark_rows(replay_job_runs(spark, runs, lines, state)), whole)
    assert_same_bag(spark_rows(replay_job_runs(spark, runs, lines, state)), whole)


def _launches(spark, rows):
    import datetime as dt

    base = dt.datetime(2018, 9, 20, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(run_id, base + dt.timedelta(minutes=minute), variant, args, data_dir)
         for run_id, minute, variant, args, data_dir in rows],
        "run_id bigint, requested_at timestamp, variant string, args array<string>, data_dir string",
    )


def test_replay_keeps_the_last_successful_launch_per_folder(spark, scratch_dir):
    # Log files and launches made up for the test.
    lines = spark.createDataFrame(
        [
            ("a.csv", 1, "h"), ("a.csv", 2, "1|10|view|1"),
            ("b.csv", 1, "h"), ("b.csv", 2, "1|20|view|2"), ("b.csv", 3, "1|20|add|2"),
            ("bad.csv", 1, "h"), ("bad.csv", 2, "1|x|view|2"),
        ],
        "file_name string, line_no bigint, line string",
    )
    runs = _launches(
        spark,
        [
            (1, 0, "v2", ["a.csv"], "/d1"),
            (2, 1, "v2", ["b.csv"], "/d1"),
            (3, 2, "v2", ["bad.csv"], "/d1"),
            (4, 3, "v2", ["a.csv", "x"], "/d1"),
            (5, 4, "v1", ["a.csv"], "/d1"),
            (6, 5, "v1", ["missing.csv"], "/d1"),
            (8, 6, "v2", ["a.csv"], "/d2"),
            (7, 6, "v2", ["b.csv"], "/d2"),
            (9, 7, "v2", ["a.csv"], ""),
            (10, 8, "v2", [" a.csv"], "/d1"),
        ],
    )
    expected = {
        ("/d1", "v2", "q1", "20|1", 2), ("/d1", "v2", "q2", "add|1", 2), ("/d1", "v2", "q2", "view|1", 2),
        ("/d1", "v2", "q5", "1", 2),
        ("/d1", "v1", "q1", "10|1", 5), ("/d1", "v1", "q2", "view|1", 5), ("/d1", "v1", "q5", "1", 5),
        ("/d2", "v2", "q1", "10|1", 8), ("/d2", "v2", "q2", "view|1", 8), ("/d2", "v2", "q5", "1", 8),
    }
    result = replay_job_runs(spark, runs, lines, scratch_dir)
    assert {tuple(r) for r in result.collect()} == expected
