"""Plain SQL statements of the text-file jobs over a view ``text_lines`` (DuckDB)."""

_WORDS = """
WITH t AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines
),
w AS (
  SELECT path, line_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position,
         unnest(words) AS word
  FROM t
)
"""

TEXT_WORD_COUNT = _WORDS + "SELECT word, COUNT(*) AS n FROM w GROUP BY word"

TEXT_LINE_COUNT = "SELECT line, COUNT(*) AS n FROM text_lines GROUP BY line"

WORD_TOKEN_ROWS = _WORDS + "SELECT path, line_no, position, word FROM w"

MOST_FREQUENT_WORDS = _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, COUNT(*) AS n FROM w WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 3)
"""

LINE_LENGTHS = r"""
SELECT path, line_no, CAST(length(line) AS INTEGER) AS chars,
       CAST(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
            AS INTEGER) AS utf16_units
FROM text_lines
"""

UDF_WORD_LENGTH_AND_COUNT = _WORDS + """
SELECT word, COUNT(*) AS n, CAST(length(word) AS INTEGER) AS length FROM w GROUP BY word
"""
