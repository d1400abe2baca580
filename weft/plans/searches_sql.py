"""Plain SQL statements of the search-log jobs over views ``search_log`` and ``text_lines`` (DuckDB)."""

KEYWORD_TRENDS = """
WITH c AS (
  SELECT split_part(line, ',', 1) AS keyword, CAST(floor(epoch_us(arrival_ts) / 3600000000) AS BIGINT) * 3600 AS hour_s,
         COUNT(*) AS n
  FROM search_log GROUP BY ALL
)
SELECT c.keyword, make_timestamp(c.hour_s * 1000000) AS hour_start, c.n,
       COALESCE(p.n, 0) AS previous_day_n, c.n - COALESCE(p.n, 0) AS change
FROM c LEFT JOIN c p ON p.keyword = c.keyword AND p.hour_s = c.hour_s - 86400
"""

SEARCH_SUGGESTIONS = """
WITH c AS (
  SELECT lower(trim(split_part(line, ',', 1), ' ')) AS keyword, COUNT(*) AS searches FROM search_log GROUP BY ALL
),
p AS (SELECT keyword, searches, unnest(range(1, length(keyword) + 1)) AS n FROM c WHERE keyword <> '')
SELECT prefix, CAST(rank AS INTEGER) AS rank, keyword, searches FROM (
  SELECT keyword[1:n] AS prefix, keyword, searches,
         row_number() OVER (PARTITION BY keyword[1:n] ORDER BY searches DESC, keyword) AS rank FROM p
) WHERE rank <= 10
"""

SEARCH_ANSWERS = """
WITH a AS (
  SELECT trim(regexp_replace(lower(split_part(line, ',', 1)), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS keyword, COUNT(*) AS searches
  FROM search_log GROUP BY ALL
),
k AS (SELECT * FROM a WHERE keyword <> ''),
q AS (SELECT DISTINCT keyword, unnest(string_split(keyword, ' ')) AS word FROM k),
t AS (SELECT path, unnest(string_split_regex(lower(line), '[ \\t\\r\\n]+')) AS word FROM text_lines),
n AS (SELECT word, path, COUNT(*) AS n FROM t GROUP BY ALL),
w AS (SELECT *, n * ln((SELECT COUNT(DISTINCT path) FROM text_lines) / COUNT(*) OVER (PARTITION BY word)) AS weight FROM n),
m AS (
  SELECT keyword, path, SUM(weight) AS score FROM q JOIN w USING (word) GROUP BY keyword, path
  HAVING COUNT(*) = (SELECT COUNT(*) FROM q same WHERE same.keyword = q.keyword)
),
r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY keyword) AS matches,
         row_number() OVER (PARTITION BY keyword ORDER BY round(score * 1e9 + 0.3183) DESC, path) AS rank FROM m
)
SELECT keyword, searches, COALESCE(matches, 0) AS matches, CAST(COALESCE(rank, 0) AS INTEGER) AS rank, path, score
FROM k LEFT JOIN (SELECT * FROM r WHERE rank <= 10) USING (keyword)
"""
