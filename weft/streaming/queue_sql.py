"""Plain SQL statements of the queue-stream jobs over a view ``log_messages`` (DuckDB).

They state the final answer of each stream over the whole table: first deliveries
only, bodies decoded as UTF-8, and intervals computed from epoch milliseconds.
"""

_FIRST = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, msg_offset ORDER BY ingest_ts) AS rn
    FROM log_messages
  ) WHERE rn = 1
),
msg AS (
  SELECT *, try(decode(value)) AS body FROM first
  WHERE try(decode(value)) IS NOT NULL AND try(decode(value)) <> ''
)
"""

_USERLOGS = _FIRST + """
, f AS (SELECT kafka_partition, msg_offset, string_split(body, chr(9)) AS f FROM msg WHERE topic = 'userlogs'),
logs AS (
  SELECT kafka_partition, msg_offset, f[1] AS date_text,
         TRY_CAST(f[2] AS BIGINT) AS ts_millis,
         CASE WHEN f[3] = 'null' THEN NULL ELSE TRY_CAST(f[3] AS BIGINT) END AS user_id,
         TRY_CAST(f[4] AS BIGINT) AS page_id, f[5] AS channel, f[6] AS action
  FROM f
  WHERE len(f) = 6 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
),
b AS (SELECT *, epoch_ms(CAST(floor(ts_millis / 5000) AS BIGINT) * 5000) AS bucket_start FROM logs)
"""

STREAM_PAGE_VIEWS = _USERLOGS + """
SELECT bucket_start, page_id, COUNT(*) AS pv FROM b WHERE action = 'View' GROUP BY ALL
"""

STREAM_UNIQUE_VISITORS = _USERLOGS + """
SELECT bucket_start, page_id,
       COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS uv
FROM b WHERE action = 'View' GROUP BY ALL
"""

STREAM_REGISTRATIONS = _USERLOGS + """
SELECT bucket_start, CAST(SUM(CASE WHEN action = 'Register' THEN 1 ELSE 0 END) AS BIGINT) AS registrations
FROM b GROUP BY ALL
"""

STREAM_BOUNCES = _USERLOGS + """
SELECT bucket_start, CAST(COUNT(*) FILTER (WHERE n = 1) AS BIGINT) AS bounces FROM (
  SELECT bucket_start, user_id, COUNT(*) AS n FROM b WHERE action = 'View' GROUP BY ALL
) GROUP BY ALL
"""

STREAM_CHANNEL_ACTIVITY = _USERLOGS + """
SELECT bucket_start, channel, COUNT(*) AS n FROM b GROUP BY ALL
"""

STREAM_HOT_PAGES = _USERLOGS + """
, w AS (
  SELECT epoch_ms((CAST(floor(ts_millis / 20000) AS BIGINT) - i) * 20000) AS window_start, page_id
  FROM logs, range(3) t(i) WHERE action = 'View'
),
c AS (SELECT window_start, page_id, COUNT(*) AS pv FROM w GROUP BY ALL)
SELECT window_start, CAST(rank AS INTEGER) AS rank, page_id, pv FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY pv DESC, page_id) AS rank FROM c
) WHERE rank <= 3
"""

STREAM_LATE_ROWS = _FIRST + """
, f AS (SELECT ingest_ts, string_split(body, chr(9)) AS f FROM msg WHERE topic = 'userlogs'),
logs AS (
  SELECT ingest_ts, TRY_CAST(f[2] AS BIGINT) AS ts_millis FROM f
  WHERE len(f) = 6 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND (f[3] = 'null' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
)
SELECT epoch_ms(CAST(floor(ts_millis / 3600000) AS BIGINT) * 3600000) AS bucket_start, COUNT(*) AS rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(ingest_ts) > ts_millis * 1000 + 600000000) AS BIGINT) AS late_rows,
       MAX(epoch_us(ingest_ts) // 1000 - ts_millis) AS max_lag_ms
FROM logs GROUP BY ALL
"""

WEBLOG_STREAM_INGEST = _USERLOGS + """
SELECT kafka_partition, msg_offset, CAST(strptime(date_text, '%Y-%m-%d') AS DATE) AS log_date,
       epoch_ms(ts_millis) AS ts, user_id, page_id, channel, action
FROM logs
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL
"""

_WORDS = _FIRST + """
, t AS (
  SELECT ingest_ts,
         CASE WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(body, ' '), ' ') END AS words
  FROM msg WHERE topic = 'wordlines'
),
w AS (SELECT ingest_ts, unnest(words) AS word FROM t)
"""

STREAM_WORD_COUNT = _WORDS + """
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) * 5000000) AS bucket_start, word, COUNT(*) AS n
FROM w GROUP BY ALL
"""

KAFKA_WORD_COUNT_RESUME = _WORDS + """
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 2000000) AS BIGINT) * 2000000) AS bucket_start, word, COUNT(*) AS n
FROM w GROUP BY ALL
"""

RUNNING_WORD_COUNT = _WORDS + "SELECT word, COUNT(*) AS n FROM w GROUP BY ALL"

STREAM_RECORD_COUNT = _FIRST + """
, p AS (SELECT ingest_ts, string_split(body, ',') AS f FROM msg WHERE topic = 'persons')
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) * 5000000) AS bucket_start, COUNT(*) AS n
FROM p WHERE len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
GROUP BY ALL
"""

MESSAGE_ARCHIVE = _FIRST + """
SELECT topic, kafka_partition, msg_offset, '(' || COALESCE(msg_key, 'null') || ',' || body || ')' AS line
FROM msg
"""

PERSON_DIRECTORY = _FIRST + """
, p AS (SELECT string_split(body, ',') AS f, ingest_ts, kafka_partition, msg_offset FROM msg WHERE topic = 'persons'),
v AS (
  SELECT f[1] AS name, TRY_CAST(trim(f[2], ' ') AS INTEGER) AS age, * EXCLUDE f FROM p
  WHERE len(f) = 2 AND f[1] <> '' AND regexp_full_match(trim(f[2], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[2], ' ') AS INTEGER) IS NOT NULL
)
SELECT name, age, CAST(ingest_ts AS TIMESTAMP) AS updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, kafka_partition DESC, msg_offset DESC) AS k FROM v
) WHERE k = 1
"""
