"""Plain SQL statement of the search index over a view ``text_lines`` (DuckDB)."""

TEXT_SEARCH_INDEX = """
WITH w AS (
  SELECT path, line_no, unnest(string_split_regex(lower(line), '[ \\t\\r\\n]+')) AS word FROM text_lines
),
n AS (SELECT word, path, COUNT(*) AS n, MIN(line_no) AS first_line FROM w WHERE word <> '' GROUP BY word, path)
SELECT *, n * ln((SELECT COUNT(DISTINCT path) FROM text_lines) / COUNT(*) OVER (PARTITION BY word)) AS weight FROM n
"""
