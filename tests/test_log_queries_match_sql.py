"""Queries over raw log lines, launches and the events table match their DuckDB statements."""

from __future__ import annotations

import pytest

from clickreports import queries as q
from clickreports.plans import expected_sql as sql
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    (q.validate_click_files, sql.VALIDATE_CLICK_FILES_SQL),
    (q.scan_click_log, sql.SCAN_CLICK_LOG_SQL),
    (q.reports_per_file, sql.REPORTS_PER_FILE_SQL),
    (q.reports_on_events, sql.REPORTS_ON_EVENTS_SQL),
    (q.check_run_arguments, sql.CHECK_RUN_ARGUMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
@pytest.mark.parametrize(("query", "statement"), CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, folder, query, statement):
    tables = request.getfixturevalue(folder)
    assert_same_bag(spark_rows(query(spark, tables)), duckdb_rows(tables, statement))


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_reports_from_table_lines(spark, request, folder):
    """Written lines and their places in the files equal the statement's."""
    tables = request.getfixturevalue(folder)
    actual = spark_rows(q.reports_from_table(spark, tables))
    expected = duckdb_rows(tables, sql.REPORTS_FROM_TABLE_SQL)
    assert_same_bag(actual, expected)
