"""Plain SQL statement of the unified log over views ``page_logs`` and ``log_messages`` (DuckDB)."""

UNIFIED_WEBLOG = """
WITH m AS (SELECT string_split(try(decode(value)), chr(9)) AS f FROM log_messages WHERE topic = 'userlogs'),
e AS (
  SELECT ts_millis, user_id, page_id, channel, action FROM page_logs
  UNION
  SELECT TRY_CAST(f[2] AS BIGINT), CASE WHEN f[3] <> 'null' THEN TRY_CAST(f[3] AS BIGINT) END, TRY_CAST(f[4] AS BIGINT), f[5], f[6]
  FROM m WHERE len(f) = 6 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
)
SELECT CAST(epoch_ms(ts_millis) AS DATE) AS day, * FROM e WHERE ts_millis BETWEEN -62135596800000 AND 253402300799999
"""
