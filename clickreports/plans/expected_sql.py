"""DuckDB SQL stating what each table report returns.

Each constant runs over the tables registered as views under their own names
(``click_events``, ``events``, ...).  Tests run the report in Spark and the
statement in DuckDB on the same Parquet files and compare the rows.  The
statements are written for clarity, not speed.
"""

PRODUCT_VIEWS_SQL = """
SELECT productId, count(*) AS countProductView
FROM click_events WHERE eventName = 'view' GROUP BY productId
"""

EVENT_COUNTS_SQL = """
SELECT eventName, count(*) AS countEvent FROM click_events GROUP BY eventName
"""

TOP_COMPLETE_USERS_SQL = """
SELECT userId FROM (
  SELECT userId FROM (SELECT DISTINCT userId, eventName FROM click_events)
  GROUP BY userId HAVING count(*) >= 4)
ORDER BY userId DESC LIMIT 5
"""

USER_EVENT_COUNTS_SQL = """
SELECT eventName, count(*) AS countEvent FROM click_events WHERE userId = 47 GROUP BY eventName
"""

PRODUCT_VIEW_COUNTS_SQL = """
SELECT count(*) AS countProductView FROM click_events WHERE eventName = 'view' GROUP BY productId
"""

USER_ACTIVITY_SQL = """
SELECT "date", productId, eventName, userId FROM click_events WHERE userId = 47
"""

PRODUCT_EVENT_COUNTS_SQL = """
SELECT productId, eventName, count(*) AS n FROM click_events GROUP BY productId, eventName
"""

USER_EVENT_KINDS_SQL = """
SELECT userId, count(*) AS eventKinds
FROM (SELECT DISTINCT userId, eventName FROM click_events) GROUP BY userId
"""

USERS_WITH_MIN_KINDS_SQL = """
SELECT userId, count(*) AS eventKinds
FROM (SELECT DISTINCT userId, eventName FROM click_events) GROUP BY userId
HAVING count(*) >= 4
"""

DISTINCT_USER_EVENTS_SQL = """
SELECT DISTINCT userId, eventName FROM click_events
"""

EVENT_COUNTS_PER_USER_SQL = """
SELECT userId, eventName, count(*) AS countEvent FROM click_events GROUP BY userId, eventName
"""

DISTINCT_VIEWERS_PER_PRODUCT_SQL = """
SELECT productId, count(DISTINCT userId) AS viewers
FROM click_events WHERE eventName = 'view' GROUP BY productId
"""

USER_PRODUCT_VIEWS_SQL = """
SELECT productId, count(*) AS countProductView
FROM click_events WHERE userId = 47 AND eventName = 'view' GROUP BY productId
"""

PRODUCT_VIEW_HISTOGRAM_SQL = """
SELECT countProductView, count(*) AS n_products FROM (
  SELECT productId, count(*) AS countProductView
  FROM click_events WHERE eventName = 'view' GROUP BY productId)
GROUP BY countProductView
"""

TOP_VIEWED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY countProductView DESC, productId ASC) AS INTEGER) AS rank,
       productId, countProductView
FROM (SELECT productId, count(*) AS countProductView FROM click_events
      WHERE eventName = 'view' AND productId IS NOT NULL GROUP BY productId)
QUALIFY rank <= 10
"""

COMPLETE_USERS_BY_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, userId DESC) AS INTEGER) AS rank,
       userId, n_events
FROM (SELECT userId, count(*) AS n_events,
             bool_or(eventName = 'view') AS v, bool_or(eventName = 'add') AS a,
             bool_or(eventName = 'remove') AS r, bool_or(eventName = 'click') AS c
      FROM click_events GROUP BY userId)
WHERE v AND a AND r AND c
QUALIFY rank <= 5
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(to_timestamp("date") AT TIME ZONE 'UTC' AS DATE) AS day, eventName, count(*) AS countEvent
FROM click_events GROUP BY ALL
"""

TOP_COMPLETE_USERS_IN_RANGE_SQL = """
SELECT userId FROM (
  SELECT userId FROM (SELECT DISTINCT userId, eventName FROM click_events
                      WHERE "date" >= 1535760000 AND "date" < 1536364800)
  GROUP BY userId HAVING count(*) >= 4)
ORDER BY userId DESC LIMIT 5
"""

EVENTS_AS_CLICKS_SQL = """
SELECT CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS "date",
       TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS productId,
       event_type AS eventName,
       user_id AS userId
FROM events
"""

# Raw log lines parsed by the log format: one trailing CR removed, line 1 and
# empty lines skipped, four '|' fields, fields 1, 2 and 4 signed 64-bit
# integers written as an optional '-' and ASCII digits.
_PARSED_LINES = """
WITH stripped AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM click_log_lines),
split AS (
  SELECT *, line_no <> 1 AND t <> '' AS is_data, string_split(t, '|') AS f FROM stripped),
parsed AS (
  SELECT *,
         CASE WHEN NOT is_data THEN NULL
              WHEN len(f) <> 4 THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
                THEN 'bad_number'
         END AS reason
  FROM split),
clean AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS "date", CAST(f[2] AS BIGINT) AS productId,
         f[3] AS eventName, CAST(f[4] AS BIGINT) AS userId
  FROM parsed
  WHERE is_data AND file_name NOT IN (SELECT file_name FROM parsed WHERE reason IS NOT NULL))
"""

VALIDATE_CLICK_FILES_SQL = _PARSED_LINES + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE is_data) AS n_rows,
       count(reason) = 0 AS ok,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line,
       arg_min(reason, line_no) FILTER (WHERE reason IS NOT NULL) AS reason
FROM parsed GROUP BY file_name
"""

SCAN_CLICK_LOG_SQL = _PARSED_LINES + """
SELECT file_name, line_no, "date", productId, eventName, userId FROM clean
"""

# The five report lines of one click relation ``c`` (columns of the click
# table plus a grouping column ``g``), numbered as the library numbers them:
# q1 by product id, q2 and q4 by event name, q3 by rank, q5 by count.
_REPORT_LINES_OF_C = """
, views AS (SELECT g, productId, count(*) AS n FROM c WHERE eventName = 'view' GROUP BY ALL),
names AS (SELECT g, eventName, count(*) AS n FROM c GROUP BY ALL),
user47 AS (SELECT g, eventName, count(*) AS n FROM c WHERE userId = 47 GROUP BY ALL),
kinds AS (SELECT g, userId FROM (SELECT DISTINCT g, userId, eventName FROM c)
          GROUP BY ALL HAVING count(*) >= 4),
top5 AS (SELECT g, userId, row_number() OVER (PARTITION BY g ORDER BY userId DESC) AS r FROM kinds
         QUALIFY r <= 5),
lines AS (
  SELECT g, 'q1' AS report, concat(coalesce(CAST(productId AS VARCHAR), ''), '|', n) AS line,
         row_number() OVER (PARTITION BY g ORDER BY productId NULLS FIRST) AS pos FROM views
  UNION ALL
  SELECT g, 'q2', concat(coalesce(eventName, ''), '|', n),
         row_number() OVER (PARTITION BY g ORDER BY eventName NULLS FIRST) FROM names
  UNION ALL
  SELECT g, 'q3', CAST(userId AS VARCHAR), r FROM top5
  UNION ALL
  SELECT g, 'q4', concat(coalesce(eventName, ''), '|', n),
         row_number() OVER (PARTITION BY g ORDER BY eventName NULLS FIRST) FROM user47
  UNION ALL
  SELECT g, 'q5', CAST(n AS VARCHAR),
         row_number() OVER (PARTITION BY g ORDER BY n) FROM views)
"""

REPORTS_PER_FILE_SQL = _PARSED_LINES + """
, c AS (SELECT file_name AS g, * FROM clean)
""" + _REPORT_LINES_OF_C + """
SELECT g AS file_name, report, line, pos FROM lines
"""

REPORTS_ON_EVENTS_SQL = """
WITH c AS (
  SELECT 1 AS g, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS "date",
         TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS productId,
         event_type AS eventName, user_id AS userId
  FROM events)
""" + _REPORT_LINES_OF_C + """
SELECT report, line, pos FROM lines
"""

# Lines of the five report files over the whole click table, with their
# places in the written files.
REPORTS_FROM_TABLE_SQL = """
WITH c AS (SELECT 1 AS g, * FROM click_events)
""" + _REPORT_LINES_OF_C + """
SELECT report, line, pos FROM lines
"""

CHECK_RUN_ARGUMENTS_SQL = """
SELECT run_id, variant,
       CASE WHEN err IS NULL THEN concat(data_dir, '/input/', args[1]) END AS input_path,
       CASE WHEN err IS NULL THEN concat(data_dir, '/output_', variant) END AS output_dir,
       err AS error
FROM (SELECT *, CASE WHEN args IS NULL OR len(args) <> 1 THEN 'arg_count'
                     WHEN coalesce(args[1], '') = '' THEN 'empty_arg'
                     WHEN data_dir IS NULL OR data_dir = '' THEN 'no_data_dir' END AS err
      FROM job_runs)
"""

MERGE_PRODUCT_VIEW_TOTALS_SQL = _PARSED_LINES + """
SELECT productId, count(*) AS countProductView, count(DISTINCT file_name) AS n_files
FROM clean WHERE eventName = 'view' GROUP BY productId
"""

MERGE_EVENT_COUNT_TOTALS_SQL = _PARSED_LINES + """
SELECT eventName, count(*) AS countEvent, count(DISTINCT file_name) AS n_files
FROM clean GROUP BY eventName
"""

# The folder state after all launches: per (data_dir, variant) the last
# successful launch in (requested_at, run_id) order, with its file's lines.
REPLAY_JOB_RUNS_SQL = _PARSED_LINES + """
, c AS (SELECT file_name AS g, * FROM clean)
""" + _REPORT_LINES_OF_C + """
, clean_files AS (
  SELECT DISTINCT file_name FROM click_log_lines
  WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE reason IS NOT NULL)),
ok AS (
  SELECT r.run_id, r.requested_at, r.variant, r.data_dir, r.args[1] AS file_name
  FROM job_runs r JOIN clean_files f ON f.file_name = r.args[1]
  WHERE len(r.args) = 1 AND r.args[1] <> '' AND r.data_dir IS NOT NULL AND r.data_dir <> ''),
winners AS (
  SELECT data_dir, variant, arg_max(run_id, (requested_at, run_id)) AS run_id,
         arg_max(file_name, (requested_at, run_id)) AS file_name
  FROM ok GROUP BY data_dir, variant)
SELECT w.data_dir, w.variant, l.report, l.line, w.run_id
FROM winners w JOIN lines l ON l.g = w.file_name
"""

FILTER_EVENT_SQL = """
SELECT "date", productId, eventName, userId FROM click_events WHERE eventName = 'view'
"""

FILTER_USER_SQL = USER_ACTIVITY_SQL

PROJECT_ALIAS_SQL = """
SELECT userId, eventName AS event FROM click_events
"""

COUNT_BY_KEY_SQL = PRODUCT_EVENT_COUNTS_SQL

DISTINCT_PAIRS_SQL = DISTINCT_USER_EVENTS_SQL

KINDS_PER_USER_SQL = USER_EVENT_KINDS_SQL

HAVING_MIN_KINDS_SQL = USERS_WITH_MIN_KINDS_SQL

TOP_K_SQL = """
SELECT DISTINCT userId FROM click_events ORDER BY userId DESC LIMIT 5
"""

SQL_ON_VIEW_SQL = USER_EVENT_COUNTS_SQL

TYPED_RESULT_SQL = """
SELECT eventName AS event, count(*) AS n FROM click_events GROUP BY eventName
"""

SINK_DELIMITED_SQL = """
SELECT concat(coalesce(CAST(productId AS VARCHAR), ''), '|', count(*)) AS line
FROM click_events WHERE eventName = 'view' GROUP BY productId
"""

SINK_TABLE_INSERT_SQL = """
SELECT concat(coalesce(eventName, ''), '|', count(*)) AS line FROM click_events GROUP BY eventName
"""

BIND_EVENT_SCHEMA_SQL = _PARSED_LINES + """
SELECT "date", productId, eventName, userId FROM clean
"""


HOURLY_EVENT_COUNTS_SQL = """
SELECT to_timestamp("date" - ("date" % 3600 + 3600) % 3600) AS window_start, eventName,
       count(*) AS countEvent
FROM click_events GROUP BY ALL
"""

PRODUCT_FUNNEL_SQL = """
SELECT productId,
       count(*) FILTER (WHERE eventName = 'view') AS views,
       count(*) FILTER (WHERE eventName = 'add') AS adds,
       count(*) FILTER (WHERE eventName = 'remove') AS removes,
       count(*) FILTER (WHERE eventName = 'click') AS clicks,
       count(*) FILTER (WHERE eventName IS NULL OR eventName NOT IN ('view', 'add', 'remove', 'click')) AS other,
       CASE WHEN count(*) FILTER (WHERE eventName = 'view') > 0
            THEN CAST(count(*) FILTER (WHERE eventName = 'add') AS DOUBLE)
                 / count(*) FILTER (WHERE eventName = 'view') END AS add_per_view
FROM click_events GROUP BY productId
"""

USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT userId, "date", eventName,
         CASE WHEN "date" - lag("date") OVER (PARTITION BY userId ORDER BY "date") > 1800
              THEN 1 ELSE 0 END AS starts
  FROM click_events),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userId ORDER BY "date"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps)
SELECT userId, min("date") AS session_start, max("date") AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE eventName = 'view') AS n_views
FROM numbered GROUP BY userId, session
"""

CONVERSION_BY_DAY_SQL = """
WITH known AS (
  SELECT userId, productId, CAST(to_timestamp("date") AT TIME ZONE 'UTC' AS DATE) AS day,
         eventName, "date"
  FROM click_events WHERE productId IS NOT NULL),
per_user AS (
  SELECT v.userId, v.day,
         bool_or(EXISTS (SELECT 1 FROM known a
                         WHERE a.userId = v.userId AND a.productId = v.productId AND a.day = v.day
                           AND a.eventName = 'add' AND a."date" >= v.first_view)) AS converted
  FROM (SELECT userId, productId, day, min("date") AS first_view FROM known
        WHERE eventName = 'view' GROUP BY ALL) v
  GROUP BY v.userId, v.day)
SELECT day, count(*) AS viewers, count(*) FILTER (WHERE converted) AS converters,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion
FROM per_user GROUP BY day
"""

ACTIVE_USERS_BY_HOUR_SQL = """
SELECT to_timestamp("date" - (("date" % 3600) + 3600) % 3600) AS hour_start,
       count(DISTINCT userId) AS users
FROM click_events GROUP BY 1
"""

TOP_PRODUCTS_PER_DAY_SQL = """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY countProductView DESC, productId)
                 AS INTEGER) AS rank,
       productId, countProductView
FROM (SELECT CAST(to_timestamp("date") AT TIME ZONE 'UTC' AS DATE) AS day, productId,
             count(*) AS countProductView
      FROM click_events WHERE eventName = 'view' AND productId IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5
"""

_ACTIVE_DAYS = """
WITH days AS (
  SELECT DISTINCT userId, CAST(to_timestamp("date") AT TIME ZONE 'UTC' AS DATE) AS day
  FROM click_events WHERE "date" >= -62135596800 AND "date" < 253402300800),
cohorts AS (SELECT userId, day, min(day) OVER (PARTITION BY userId) AS cohort_day FROM days)
"""

RETURNING_USERS_BY_DAY_SQL = _ACTIVE_DAYS + """
SELECT day, count(*) FILTER (WHERE day > cohort_day) AS returning_users FROM cohorts GROUP BY day
"""

RETENTION_BY_COHORT_SQL = _ACTIVE_DAYS + """
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS users,
       count(*) / (SELECT count(*) FROM cohorts s WHERE s.day = c.cohort_day AND s.cohort_day = s.day) AS rate
FROM cohorts c GROUP BY cohort_day, day
"""

NEXT_EVENT_COUNTS_SQL = """
SELECT eventName, nextEventName, count(*) AS n
FROM (SELECT eventName, lead(eventName) OVER own AS nextEventName, lead("date") OVER own AS next_date
      FROM click_events WINDOW own AS (PARTITION BY userId ORDER BY "date", eventName NULLS FIRST))
WHERE next_date IS NOT NULL GROUP BY ALL
"""

OPEN_CARTS_SQL = """
SELECT userId, productId, max("date") FILTER (WHERE eventName = 'add') AS lastAdded
FROM click_events WHERE productId IS NOT NULL GROUP BY userId, productId
HAVING lastAdded > coalesce(max("date") FILTER (WHERE eventName = 'remove'), lastAdded - 1)
"""

ALSO_VIEWED_PRODUCTS_SQL = """
WITH views AS (SELECT DISTINCT userId, productId FROM click_events WHERE eventName = 'view' AND productId IS NOT NULL)
SELECT a.productId, CAST(row_number() OVER (PARTITION BY a.productId ORDER BY count(*) DESC, b.productId)
                         AS INTEGER) AS rank,
       b.productId AS alsoViewedId, count(*) AS viewers
FROM views a JOIN views b ON a.userId = b.userId AND a.productId <> b.productId
GROUP BY a.productId, b.productId QUALIFY rank <= 5
"""

WEEKLY_ACTIVE_USERS_SQL = _ACTIVE_DAYS + """
SELECT d.day, count(DISTINCT c.userId) AS activeUsers
FROM (SELECT DISTINCT day FROM days) d JOIN days c ON c.day BETWEEN d.day - 6 AND d.day GROUP BY d.day
"""

ORDERED_FUNNEL_BY_DAY_SQL = """
WITH steps AS (
  SELECT DISTINCT userId, "date" AS t, eventName FROM click_events
  WHERE "date" >= -62135596800 AND "date" < 253402300800)
SELECT CAST(to_timestamp(v.t) AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT v.userId) AS viewed,
       count(DISTINCT a.userId) AS added, count(DISTINCT c.userId) AS clicked
FROM (FROM steps WHERE eventName = 'view') v
LEFT JOIN (FROM steps WHERE eventName = 'add') a ON a.userId = v.userId AND a.t > v.t AND a.t <= v.t + 3600
LEFT JOIN (FROM steps WHERE eventName = 'click') c ON c.userId = v.userId AND c.t > a.t AND c.t <= v.t + 3600
GROUP BY day
"""

LAST_VIEW_BEFORE_ADD_SQL = """
WITH views AS (
  SELECT userId, "date" AS viewedAt, min(productId) AS viewedId FROM click_events
  WHERE eventName = 'view' AND productId IS NOT NULL GROUP BY ALL)
SELECT a.userId, a.productId, a."date" AS addedAt, v.viewedId, v.viewedAt
FROM (FROM click_events WHERE eventName = 'add') a
ASOF LEFT JOIN views v ON a.userId = v.userId AND a."date" > v.viewedAt
"""

#: The sessions of ``user_sessions`` under the stream's column names.
STREAM_USER_SESSIONS_SQL = f"""
SELECT userId, session_start AS sessionStart, session_end AS sessionEnd, n_events AS events, n_views AS views
FROM ({USER_SESSIONS_SQL})
"""

ABANDONED_CARTS_SQL = """
SELECT DISTINCT userId, productId, "date" AS addedAt FROM click_events a
WHERE eventName = 'add' AND productId IS NOT NULL AND "date" + 3600 < (SELECT max("date") FROM click_events)
  AND NOT EXISTS (SELECT 1 FROM click_events r WHERE r.eventName = 'remove' AND r.userId = a.userId
                  AND r.productId = a.productId AND r."date" BETWEEN a."date" AND a."date" + 3600)
"""
