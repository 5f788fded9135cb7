"""Every table report matches its DuckDB statement on the shared test tables."""

from __future__ import annotations

import pytest

from clickreports import queries as q
from clickreports.plans import expected_sql as sql
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

# (query, statement, whether row order is part of the result)
CASES = [
    (q.product_views, sql.PRODUCT_VIEWS_SQL, False),
    (q.event_counts, sql.EVENT_COUNTS_SQL, False),
    (q.top_complete_users, sql.TOP_COMPLETE_USERS_SQL, True),
    (q.user_event_counts, sql.USER_EVENT_COUNTS_SQL, False),
    (q.product_view_counts, sql.PRODUCT_VIEW_COUNTS_SQL, False),
    (q.user_activity, sql.USER_ACTIVITY_SQL, False),
    (q.product_event_counts, sql.PRODUCT_EVENT_COUNTS_SQL, False),
    (q.user_event_kinds, sql.USER_EVENT_KINDS_SQL, False),
    (q.users_with_min_kinds, sql.USERS_WITH_MIN_KINDS_SQL, False),
    (q.distinct_user_events, sql.DISTINCT_USER_EVENTS_SQL, False),
    (q.event_counts_per_user, sql.EVENT_COUNTS_PER_USER_SQL, False),
    (q.distinct_viewers_per_product, sql.DISTINCT_VIEWERS_PER_PRODUCT_SQL, False),
    (q.user_product_views, sql.USER_PRODUCT_VIEWS_SQL, False),
    (q.product_view_histogram, sql.PRODUCT_VIEW_HISTOGRAM_SQL, False),
    (q.top_viewed_products, sql.TOP_VIEWED_PRODUCTS_SQL, True),
    (q.complete_users_by_activity, sql.COMPLETE_USERS_BY_ACTIVITY_SQL, True),
    (q.daily_event_counts, sql.DAILY_EVENT_COUNTS_SQL, False),
    (q.top_complete_users_in_range, sql.TOP_COMPLETE_USERS_IN_RANGE_SQL, True),
    (q.events_as_clicks, sql.EVENTS_AS_CLICKS_SQL, False),
    (q.product_funnel, sql.PRODUCT_FUNNEL_SQL, False),
    (q.user_sessions, sql.USER_SESSIONS_SQL, False),
    (q.conversion_by_day, sql.CONVERSION_BY_DAY_SQL, False),
    (q.active_users_by_hour, sql.ACTIVE_USERS_BY_HOUR_SQL, False),
    (q.top_products_per_day, sql.TOP_PRODUCTS_PER_DAY_SQL, False),
    (q.returning_users_by_day, sql.RETURNING_USERS_BY_DAY_SQL, False),
    (q.retention_by_cohort, sql.RETENTION_BY_COHORT_SQL, False),
    (q.next_event_counts, sql.NEXT_EVENT_COUNTS_SQL, False),
    (q.open_carts, sql.OPEN_CARTS_SQL, False),
    (q.also_viewed_products, sql.ALSO_VIEWED_PRODUCTS_SQL, False),
    (q.weekly_active_users, sql.WEEKLY_ACTIVE_USERS_SQL, False),
    (q.ordered_funnel_by_day, sql.ORDERED_FUNNEL_BY_DAY_SQL, False),
    (q.last_view_before_add, sql.LAST_VIEW_BEFORE_ADD_SQL, False),
    (q.stream_user_sessions, sql.STREAM_USER_SESSIONS_SQL, False),
    (q.stream_abandoned_carts, sql.ABANDONED_CARTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
@pytest.mark.parametrize(("query", "statement", "ordered"), CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, folder, query, statement, ordered):
    tables = request.getfixturevalue(folder)
    actual = spark_rows(query(spark, tables))
    expected = duckdb_rows(tables, statement)
    if ordered:
        assert actual == expected
    else:
        assert_same_bag(actual, expected)
