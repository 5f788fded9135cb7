"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

from clickreports import queries as q
from clickreports.plans.five_reports import click_summary
from clickreports.plans.report_lines import report_lines
from clickreports.sources.log_lines import clean_file_rows, file_verdicts
from clickreports.sources.tables import read_clicks, read_log_line_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_and_columns_reach_the_scan(spark, tables_small):
    plan = physical(q.product_views(spark, tables_small))
    assert "PushedFilters: [IsNotNull(eventName), EqualTo(eventName,view)]" in plan
    assert "ReadSchema: struct<productId:bigint,eventName:string>" in plan
    assert "partial_count" in plan


def test_user_filter_reaches_the_scan(spark, tables_small):
    plan = physical(q.user_event_counts(spark, tables_small))
    assert "EqualTo(userId,47)" in plan
    assert "ReadSchema: struct<eventName:string,userId:bigint>" in plan


def test_top_k_does_not_sort_everything(spark, tables_small):
    plan = physical(q.top_complete_users(spark, tables_small))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<eventName:string,userId:bigint>" in plan


def test_per_file_top_k_limits_before_the_shuffle(spark, tables_small):
    lines = report_lines(clean_file_rows(read_log_line_table(spark, tables_small)), group=["file_name"])
    plan = physical(lines.where("report = 'q3'"))
    final, partial = plan.index("5, Final"), plan.index("5, Partial")
    assert final < plan.index("Exchange", final) < partial


def test_file_verdicts_are_one_hash_aggregate(spark, tables_small):
    plan = physical(file_verdicts(read_log_line_table(spark, tables_small)))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange") == 1


def test_no_python_in_report_plans(spark, tables_small):
    for query in (q.product_views, q.top_complete_users, q.reports_per_file, q.validate_click_files):
        plan = physical(query(spark, tables_small))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in plan


def test_sessions_never_window_rows_by_user_alone(spark, tables_small):
    plan = physical(q.user_sessions(spark, tables_small))
    row_windows = [line for line in plan.split("\n") if "Window [" in line and "date#" in line]
    assert row_windows
    assert all("_piece" in line for line in row_windows)


def test_clicks_are_moved_once_to_count_steps(spark, tables_small):
    plan = physical(q.next_event_counts(spark, tables_small))
    moved = [line for line in plan.split("\n") if "Exchange hashpart" in line]
    assert len(moved) == 2 and sum("userId" in line for line in moved) == 1


def test_columns_made_for_a_window_are_not_moved(spark, tables_small):
    for query in (q.next_event_counts, q.ordered_funnel_by_day):
        plan = physical(query(spark, tables_small))
        assert "_w0" in plan and "_w0" not in plan[plan.index("Exchange hashpartitioning(userId") :]


def test_clicks_are_moved_once_for_the_funnel(spark, tables_small):
    plan = physical(q.ordered_funnel_by_day(spark, tables_small))
    moved = [line for line in plan.split("\n") if "Exchange hashpart" in line]
    assert len(moved) == 2 and sum("userId" in line for line in moved) == 1


def test_click_summary_reads_the_clicks_once_and_keeps_few_rows(spark, tables_small):
    clicks = read_clicks(spark, tables_small)
    summary = click_summary(clicks)
    assert physical(summary).count("FileScan") == 1
    users = clicks.select("userId", "eventName").distinct().count()
    products = clicks.selectExpr("eventName", "if(eventName = 'view', productId, null)").distinct().count()
    assert summary.count() == users + products
