"""Plain SQL statements of the pair-line jobs over a view ``pair_lines`` (DuckDB)."""

_PARSED = """
WITH f AS (SELECT line, string_split(rtrim(line, ' '), ' ') AS f FROM pair_lines),
pairs AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS first, TRY_CAST(f[2] AS INTEGER) AS second, line FROM f
  WHERE len(f) = 2 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
"""

TOP_FIVE_LINES = """
SELECT CAST(row_number() OVER (ORDER BY line DESC) AS INTEGER) AS rank, line
FROM (SELECT line FROM pair_lines ORDER BY line DESC LIMIT 5)
"""

TOP_FIVE_NUMBERS = _PARSED + """
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM (SELECT first AS value FROM pairs ORDER BY first DESC LIMIT 5)
"""

SECONDARY_SORT_PAIRS = _PARSED + "SELECT first, second, line FROM pairs ORDER BY first, second"

SECONDARY_SORT_PAIRS_DESC = _PARSED + """
SELECT first, second, line FROM pairs ORDER BY first DESC, second DESC
"""

MERGED_SCHEMA_PARTITIONS = _PARSED + """
SELECT first AS single,
       CASE WHEN first % 2 = 0 THEN second END AS double,
       CASE WHEN first % 2 <> 0 THEN second END AS triple,
       CASE WHEN first % 2 = 0 THEN 1 ELSE 2 END AS key
FROM pairs
"""
