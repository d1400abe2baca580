"""Plain SQL statements of the score-line jobs over a view ``score_lines`` (DuckDB)."""

_PARSED = """
WITH f AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM score_lines),
scores AS (
  SELECT f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS score FROM f
  WHERE len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
"""

_RANKED = _PARSED + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS r FROM scores)
"""

TOP_SCORES_PER_NAME = _RANKED + """
SELECT name, list(score ORDER BY score DESC) AS scores FROM ranked WHERE r <= 5
GROUP BY name ORDER BY name
"""

PADDED_TOP_SCORES_PER_NAME = _RANKED + """
SELECT name, list_resize(list(score ORDER BY score DESC), 5) AS scores FROM ranked WHERE r <= 5
GROUP BY name
"""

NAME_SCORE_LISTS = _PARSED + """
SELECT name, list(score ORDER BY score) AS scores FROM scores GROUP BY name
"""

TOP_FOUR_SCORES_WINDOW = _RANKED + "SELECT name, score FROM ranked WHERE r <= 4"

FLAG_EVEN_SCORES = _PARSED + "SELECT name, score, score % 2 = 0 AS even FROM scores"
