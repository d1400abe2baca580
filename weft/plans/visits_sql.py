"""Plain SQL statements of the visitor reports over a view ``page_logs`` (DuckDB)."""

VISIT_SESSIONS = """
WITH v AS (
  SELECT user_id, ts_millis AS t, page_id AS p FROM page_logs
  WHERE action = 'View' AND user_id IS NOT NULL AND ts_millis IS NOT NULL
),
o AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS opens FROM v),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS k FROM o)
SELECT user_id, MIN(t) AS start_millis, MAX(t) AS end_millis, COUNT(*) AS views, COUNT(DISTINCT p) AS pages,
       MIN({'t': t, 'p': p}).p AS entry_page, MIN({'t': -t, 'p': p}).p AS exit_page
FROM s GROUP BY user_id, k
"""

_DAYS = """
WITH d AS (SELECT CAST(strptime(log_date, '%Y-%m-%d') AS DATE) AS day, * FROM page_logs)
"""

VISITOR_RETENTION = _DAYS + """
, active AS (SELECT DISTINCT user_id, day FROM d WHERE action = 'View' AND user_id IS NOT NULL),
c AS (SELECT *, MIN(day) OVER (PARTITION BY user_id) AS cohort_day FROM active),
n AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, COUNT(*) AS visitors FROM c GROUP BY ALL)
SELECT *, visitors / (SELECT COUNT(DISTINCT user_id) FROM c WHERE c.cohort_day = n.cohort_day) AS share FROM n
"""

CONVERSION_FUNNEL = _DAYS + """
, v AS (
  SELECT DISTINCT day, channel, user_id,
         EXISTS (SELECT 1 FROM d r WHERE r.action = 'Register' AND r.day = v.day AND r.user_id = v.user_id
                 AND r.ts_millis > v.ts_millis) AS later
  FROM d v WHERE action = 'View' AND user_id IS NOT NULL
),
u AS (SELECT day, channel, user_id, bool_or(later) AS later FROM v GROUP BY ALL)
SELECT day, channel, COUNT(*) AS viewers, COUNT(*) FILTER (WHERE later) AS registered,
       COUNT(*) FILTER (WHERE later) / COUNT(*) AS share
FROM u GROUP BY day, channel
"""

PAGE_NEXT_STEPS = """
WITH s AS (
  SELECT DISTINCT user_id, ts_millis AS t, action = 'Register' AS r, page_id AS p FROM page_logs
  WHERE action IN ('View', 'Register') AND user_id IS NOT NULL AND ts_millis IS NOT NULL
),
n AS (
  SELECT *, lead(t) OVER w - t <= 1800000 AS soon, lead(r) OVER w AS next_r, lead(p) OVER w AS next_p
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY t, r, p)
),
c AS (
  SELECT p AS page_id, CASE WHEN soon IS NOT TRUE THEN 'leave' WHEN next_r THEN 'register' ELSE 'view' END AS next_step,
         CASE WHEN soon AND NOT next_r THEN next_p END AS next_page, COUNT(*) AS times
  FROM n WHERE NOT r GROUP BY ALL
)
SELECT *, times / SUM(times) OVER (PARTITION BY page_id) AS share FROM c
"""
