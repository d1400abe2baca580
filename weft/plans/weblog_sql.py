"""Plain SQL statements of the web-log metrics, over a view named ``page_logs``.

They state what each metric returns in standard SQL (DuckDB dialect), and the
tests compare the Spark jobs against them.
"""

_VIEWS = """
WITH v AS (
  SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, *
  FROM page_logs WHERE action = 'View'
)
"""

PAGE_VIEWS = _VIEWS + """
SELECT day, page_id, COUNT(*) AS pv FROM v GROUP BY day, page_id
ORDER BY day, pv DESC, page_id
"""

UNIQUE_VISITORS = _VIEWS + """
SELECT day, page_id, COUNT(DISTINCT user_id) AS uv FROM v GROUP BY day, page_id
ORDER BY day, uv DESC, page_id
"""

HOT_CHANNELS = _VIEWS + """
SELECT day, channel, COUNT(*) AS pv FROM v GROUP BY day, channel
ORDER BY day, pv DESC, channel NULLS FIRST
"""

BOUNCE_RATE = _VIEWS + """
, per_user AS (SELECT day, user_id, COUNT(*) AS n FROM v GROUP BY day, user_id)
SELECT day, CAST(SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bounces,
       CAST(SUM(n) AS BIGINT) AS pv,
       SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END) / SUM(n) AS rate
FROM per_user GROUP BY day
"""

REGISTRATION_RATIO = """
WITH l AS (SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, * FROM page_logs)
SELECT day,
       CAST(SUM(CASE WHEN action = 'Register' THEN 1 ELSE 0 END) AS BIGINT) AS registrations,
       CAST(SUM(CASE WHEN action = 'View' AND user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS anonymous_views,
       SUM(CASE WHEN action = 'Register' THEN 1 ELSE 0 END)
         / NULLIF(SUM(CASE WHEN action = 'View' AND user_id IS NULL THEN 1 ELSE 0 END), 0) AS ratio
FROM l GROUP BY day
"""

DAILY_SUMMARY = """
WITH l AS (SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, * FROM page_logs),
per_user AS (
  SELECT day, user_id,
         SUM(CASE WHEN action = 'View' THEN 1 ELSE 0 END) AS views,
         SUM(CASE WHEN action = 'Register' THEN 1 ELSE 0 END) AS regs
  FROM l GROUP BY day, user_id
)
SELECT day,
       CAST(SUM(views) AS BIGINT) AS views,
       CAST(COUNT(user_id) FILTER (WHERE views > 0) AS BIGINT) AS visitors,
       CAST(SUM(regs) AS BIGINT) AS registrations,
       CAST(SUM(CASE WHEN user_id IS NULL THEN views ELSE 0 END) AS BIGINT) AS anonymous_views,
       SUM(regs) / NULLIF(SUM(CASE WHEN user_id IS NULL THEN views ELSE 0 END), 0)
         AS registration_ratio,
       CAST(COUNT(*) FILTER (WHERE views = 1) AS BIGINT) AS bounces,
       COUNT(*) FILTER (WHERE views = 1) / NULLIF(SUM(views), 0) AS bounce_rate
FROM per_user GROUP BY day
"""

TOP_PAGES_PER_DAY = _VIEWS + """
, c AS (SELECT day, page_id, COUNT(*) AS pv FROM v GROUP BY day, page_id)
SELECT day, CAST(rank AS INTEGER) AS rank, page_id, pv FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY pv DESC, page_id) AS rank FROM c
) WHERE rank <= 10
"""

SINGLE_VIEW_USERS = _VIEWS + """
SELECT day, user_id FROM v GROUP BY day, user_id HAVING COUNT(*) = 1
"""

DISTINCT_PAGE_VISITORS = _VIEWS + """
SELECT DISTINCT day, page_id, user_id FROM v
"""

ANONYMOUS_VIEW_ROWS = """
SELECT log_date, ts_millis, user_id, page_id, channel, action
FROM page_logs WHERE action = 'View' AND user_id IS NULL
"""

COUNT_LOG_ROWS = "SELECT CAST(COUNT(*) AS BIGINT) AS n FROM page_logs"

LOGS_PARTITIONED_BY_DAY = """
SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS log_day,
       ts_millis, user_id, page_id, channel, action
FROM page_logs
"""

PAGE_VIEWS_BY_EVENT_DAY = """
SELECT CAST(epoch_ms(ts_millis) AS DATE) AS day, page_id, COUNT(*) AS pv
FROM page_logs WHERE action = 'View' AND ts_millis IS NOT NULL GROUP BY ALL
"""

LATE_ROWS_PER_DAY = """
SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, COUNT(*) AS rows,
       CAST(COUNT(*) FILTER (WHERE CAST(epoch_ms(ts_millis) AS DATE)
                                   < CAST(strptime(log_date, '%Y-%m-%d') AS DATE)) AS BIGINT) AS late_rows
FROM page_logs GROUP BY ALL
"""

REPEATED_ROWS_PER_DAY = """
WITH c AS (
  SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, log_date, ts_millis, user_id, page_id, channel,
         action, COUNT(*) AS copies
  FROM page_logs GROUP BY ALL
)
SELECT day, COUNT(*) AS distinct_rows, CAST(SUM(copies - 1) AS BIGINT) AS extra_copies FROM c GROUP BY day
"""

CHANNEL_VIEW_SHARE = _VIEWS + """
, c AS (SELECT day, channel, COUNT(*) AS views, COUNT(DISTINCT user_id) AS visitors FROM v GROUP BY day, channel),
d AS (SELECT day, COUNT(*) AS day_views, COUNT(DISTINCT user_id) AS day_visitors FROM v GROUP BY day)
SELECT c.day, channel, views, views / day_views AS view_share, visitors,
       visitors / NULLIF(day_visitors, 0) AS visitor_share
FROM c JOIN d ON c.day = d.day
"""

PAGE_TRENDS = """
WITH d AS (SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, * FROM page_logs),
r AS (SELECT MAX(day) - 1 AS report_day FROM d),
n AS (
  SELECT CAST(report_day AS DATE) AS report_day, page_id, COUNT(*) FILTER (WHERE day = report_day) AS views,
         COUNT(*) FILTER (WHERE day < report_day) AS before
  FROM d, r WHERE action = 'View' AND day BETWEEN report_day - 7 AND report_day GROUP BY ALL
)
SELECT report_day, page_id, views, before / 7 AS usual_views, (7 * views - before) / 7 AS change
FROM n ORDER BY 7 * views - before DESC, page_id
"""
