"""Plain SQL statements of the purchase-line jobs over a view ``amount_log`` (DuckDB)."""

_VALID = """
WITH f AS (SELECT string_split(line, ',') AS f FROM amount_log),
valid AS (
  SELECT CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS day, f[2] AS user_id, f[3] AS url,
         TRY_CAST(f[4] AS BIGINT) AS amount
  FROM f
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL AND f[2] <> ''
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
"""

PARSE_AMOUNT_RECORDS = _VALID + "SELECT day, user_id, url, amount FROM valid"

DAILY_AMOUNT_SUMMARY = _VALID + """
SELECT day, COUNT(DISTINCT user_id) AS users, CAST(SUM(amount) AS BIGINT) AS total,
       MAX(amount) AS max_amount
FROM valid GROUP BY day
"""

CUSTOMER_VALUE_SCORES = _VALID + """
, u AS (SELECT user_id, MAX(day) AS last_day, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(38,0)) AS total
        FROM valid GROUP BY user_id)
SELECT *, CAST((5 * COUNT(*) OVER (ORDER BY last_day) + COUNT(*) OVER () - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST((5 * COUNT(*) OVER (ORDER BY purchases) + COUNT(*) OVER () - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST((5 * COUNT(*) OVER (ORDER BY total) + COUNT(*) OVER () - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM u
"""
