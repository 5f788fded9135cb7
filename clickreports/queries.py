"""Every named query as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``click_events``,
``click_log_lines``, ``job_runs`` and ``events`` (one ``<name>.parquet``
each).  Each function reads what it needs from there and returns a lazy
DataFrame; queries that write tables or files put them in a fresh folder
under the session's checkpoint directory and return a DataFrame over what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickreports import schema
from clickreports.functions.columns import strip_one_cr
from clickreports.jobs import file_order, read_report_folder, write_report_folder
from clickreports.operators import relational
from clickreports.operators.joins import measured
from clickreports.plans import also_viewed, behaviour, influence, launches, log_files, replay, reports, sessions, totals
from clickreports.plans.report_lines import numbered_report_lines, report_lines
from clickreports.plans.report_sql import CLICK_VIEW
from clickreports.sinks.delimited import SinkTable, write_delimited
from clickreports.sources.events import events_as_clicks as _events_as_clicks
from clickreports.sources.log_lines import bad_files, clean_file_rows, file_verdicts
from clickreports.sources.tables import read_clicks, read_log_line_table, read_table, table_path
from clickreports.streaming import carts, reports as streams
from clickreports.streaming import sessions as session_streams
from clickreports.workspace import fresh_dir, is_folder

# Default range of ``top_complete_users_in_range``: the first week of the
# log, 2018-09-01 00:00 UTC (included) to 2018-09-08 00:00 UTC (excluded).
FIRST_WEEK_START = 1535760000
FIRST_WEEK_END = 1536364800


def product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_views(read_clicks(spark, tables_dir))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_counts(read_clicks(spark, tables_dir))


def top_complete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_complete_users(read_clicks(spark, tables_dir))


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_event_counts(read_clicks(spark, tables_dir))


def product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_view_counts(read_clicks(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_activity(read_clicks(spark, tables_dir))


def product_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_event_counts(read_clicks(spark, tables_dir))


def user_event_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_event_kinds(read_clicks(spark, tables_dir))


def users_with_min_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.users_with_min_kinds(read_clicks(spark, tables_dir))


def distinct_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_user_events(read_clicks(spark, tables_dir))


def event_counts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_counts_per_user(read_clicks(spark, tables_dir))


def distinct_viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_viewers_per_product(read_clicks(spark, tables_dir))


def user_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_product_views(read_clicks(spark, tables_dir))


def product_view_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_view_histogram(read_clicks(spark, tables_dir))


def top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_viewed_products(read_clicks(spark, tables_dir))


def complete_users_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.complete_users_by_activity(read_clicks(spark, tables_dir))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_event_counts(read_clicks(spark, tables_dir))


def top_complete_users_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_complete_users_in_range(
        read_clicks(spark, tables_dir), FIRST_WEEK_START, FIRST_WEEK_END
    )


def events_as_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events_as_clicks(read_table(spark, tables_dir, "events"))


def validate_click_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_verdicts(read_log_line_table(spark, tables_dir))


def scan_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "scan_click_log")
    return log_files.scan_click_log(
        spark, read_log_line_table(spark, tables_dir), f"{out}/clicks", f"{out}/quarantine"
    )


def reports_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_files.reports_per_file(clean_file_rows(read_log_line_table(spark, tables_dir)))


def reports_on_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = _events_as_clicks(read_table(spark, tables_dir, "events"))
    return numbered_report_lines(report_lines(clicks))


def reports_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "reports_from_table")
    write_report_folder(read_clicks(spark, tables_dir), out, num_files=None)
    return read_report_folder(spark, out)


def check_run_arguments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches.check_run_arguments(read_table(spark, tables_dir, "job_runs"))


def merge_product_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.merge_product_view_totals(
        spark, read_log_line_table(spark, tables_dir), fresh_dir(spark, "product_view_totals")
    )


def merge_event_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.merge_event_count_totals(
        spark, read_log_line_table(spark, tables_dir), fresh_dir(spark, "event_count_totals")
    )


def replay_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.replay_job_runs(
        spark,
        read_table(spark, tables_dir, "job_runs"),
        read_log_line_table(spark, tables_dir),
        fresh_dir(spark, "replay_job_runs"),
    )


def approx_distinct_viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_viewers_per_product(read_clicks(spark, tables_dir))


def approx_distinct_users_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_users_per_event(read_clicks(spark, tables_dir))


def approx_view_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_view_count_quantiles(read_clicks(spark, tables_dir))


def approx_top_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_viewed_products(read_clicks(spark, tables_dir))


def _click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click table as a stream, whether it is one file or a folder of files."""
    table = table_path(tables_dir, "click_events")
    if is_folder(spark, table):
        return streams.read_click_stream(spark, table, "*")
    return streams.read_click_stream(spark, tables_dir, "click_events.parquet")


def stream_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.run_product_views(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_product_views")
    )


def stream_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.run_event_counts(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_event_counts")
    )


def stream_user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.run_user_event_counts(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_user_event_counts")
    )


def stream_complete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.run_complete_users(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_complete_users")
    )


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.run_hourly_event_counts(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_hourly_event_counts")
    )


def stream_windowed_counts_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.run_windowed_counts_with_watermark(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_windowed_counts")
    )


# Building blocks of the reports, each runnable on its own over the click
# table: filters, projection, counts, distinct pairs, top-k, SQL over a
# view, declared result types and the delimited writers.


def filter_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.filter_event(read_clicks(spark, tables_dir), "view")


def filter_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.filter_user(read_clicks(spark, tables_dir), 47)


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.project_alias(read_clicks(spark, tables_dir), {"userId": "userId", "event": "eventName"})


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.count_by_key(read_clicks(spark, tables_dir), ["productId", "eventName"], "n")


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.distinct_pairs(read_clicks(spark, tables_dir), "userId", "eventName")


def kinds_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.kinds_per_user(read_clicks(spark, tables_dir))


def having_min_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.having_min_kinds(relational.kinds_per_user(read_clicks(spark, tables_dir)), 4)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest distinct user ids."""
    users = read_clicks(spark, tables_dir).select("userId").distinct()
    return relational.top_k(users, [F.col("userId").desc()], 5)


def sql_on_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report q4's SQL text over a view of the click table, the user as a named parameter."""
    read_clicks(spark, tables_dir).createOrReplaceTempView(CLICK_VIEW)
    return spark.sql(
        f"SELECT eventName, count(*) AS countEvent FROM {CLICK_VIEW} "
        "WHERE userId = :user_id GROUP BY eventName",
        args={"user_id": 47},
    )


def typed_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report q2 declared as ``event string, n bigint``, checked by position."""
    return schema.typed_result(
        reports.event_counts(read_clicks(spark, tables_dir)), ["event", "n"], [T.StringType(), T.LongType()]
    )


def sink_table_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report q2 inserted twice into a named delimited sink, read back as lines."""
    out = fresh_dir(spark, "sink_table_insert")
    sink = SinkTable(
        f"event_counts_sink_{out.rsplit('-', 1)[-1]}", out, ("eventName", "countEvent"),
        (T.StringType(), T.LongType()),
    )
    sink.register(spark)
    counts = reports.event_counts(read_clicks(spark, tables_dir))
    for _ in range(2):
        sink.insert_overwrite(spark, counts, 1, file_order("q2"))
    return sink.lines(spark).select(F.col("value").alias("line"))


def bind_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the clean log files bound by position to the click columns."""
    lines = read_log_line_table(spark, tables_dir)
    text = strip_one_cr(F.col("line"))
    fields = F.split(text, r"\|", -1)
    clean_lines = lines.join(measured(bad_files(lines)), "file_name", "left_anti").where(
        (F.col("line_no") > 1) & (text != "")
    )
    return schema.bind_click_columns(
        clean_lines, F.get(fields, 0), F.get(fields, 1), F.get(fields, 2), F.get(fields, 3)
    )


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_funnel(read_clicks(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.user_sessions(read_clicks(spark, tables_dir))


def conversion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversion_by_day(read_clicks(spark, tables_dir))


def active_users_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_users_by_hour(read_clicks(spark, tables_dir))


def top_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_per_day(read_clicks(spark, tables_dir))


def returning_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.returning_users_by_day(read_clicks(spark, tables_dir))


def retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.retention_by_cohort(read_clicks(spark, tables_dir))


def next_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.next_event_counts(read_clicks(spark, tables_dir))


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.open_carts(read_clicks(spark, tables_dir))


def also_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return also_viewed.also_viewed_products(read_clicks(spark, tables_dir))


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.weekly_active_users(read_clicks(spark, tables_dir))


def ordered_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.ordered_funnel_by_day(read_clicks(spark, tables_dir))


def last_view_before_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.last_view_before_add(read_clicks(spark, tables_dir))


def event_influence_on_adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influence.event_influence(read_clicks(spark, tables_dir))


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_streams.run_user_sessions(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_user_sessions")
    )


def stream_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carts.run_abandoned_carts(
        spark, _click_stream(spark, tables_dir), fresh_dir(spark, "stream_abandoned_carts")
    )
