"""Plain SQL statements of the people and score jobs, over views ``people_json`` and
``score_json`` (DuckDB dialect); the tests compare the Spark jobs against them."""

_PARSED = """
WITH people AS (
  SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
         CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN CAST(line ->> '$.age' AS BIGINT) END AS age
  FROM people_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
scores AS (
  SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
         CASE WHEN json_type(line, '$.score') IN ('BIGINT', 'UBIGINT')
              THEN CAST(line ->> '$.score' AS BIGINT) END AS score
  FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
"""

PEOPLE_AGE_PLUS_TEN = _PARSED + "SELECT name, age, age + 10 AS age_plus_ten FROM people"

PEOPLE_OLDER_THAN_TWENTY = _PARSED + "SELECT name, age FROM people WHERE age > 20"

PEOPLE_COUNT_BY_AGE = _PARSED + "SELECT age, COUNT(*) AS n FROM people GROUP BY age"

TEENAGERS_AS_MAPS = _PARSED + """
SELECT MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS fields
FROM people WHERE age BETWEEN 13 AND 19
"""

SCORE_JSON_FIELDS = """
SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             AND json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
       CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
             AND json_type(line, '$.score') IN ('BIGINT', 'UBIGINT')
            THEN CAST(line ->> '$.score' AS BIGINT) END AS score
FROM score_json
"""

PEOPLE_WITH_TOP_SCORES = _PARSED + """
SELECT name, age FROM people
WHERE name IN (SELECT name FROM scores WHERE score >= 90 AND name IS NOT NULL)
"""

PEOPLE_SCORES_JOIN = _PARSED + """
SELECT p.name, p.age, s.score FROM people p JOIN scores s ON p.name = s.name
"""

PEOPLE_SCORES_COGROUP = _PARSED + """
, names AS (SELECT name FROM people UNION SELECT name FROM scores)
SELECT n.name,
       COALESCE((SELECT list(age ORDER BY age NULLS FIRST) FROM people p
                 WHERE p.name IS NOT DISTINCT FROM n.name), []) AS ages,
       COALESCE((SELECT list(score ORDER BY score NULLS FIRST) FROM scores s
                 WHERE s.name IS NOT DISTINCT FROM n.name), []) AS scores
FROM names n
"""

PARAM_LOOKUP_BY_AGE = _PARSED + "SELECT name, age FROM people WHERE age = 30"

HIGH_SCORERS_JSON = _PARSED + """
SELECT p.name, p.age, s.score FROM scores s JOIN people p ON p.name = s.name WHERE s.score >= 90
"""

CATALOG_PEOPLE_SCORES = _PARSED + """
SELECT p.name, p.age, s.score FROM scores s JOIN people p ON p.name = s.name WHERE s.score > 90
"""

JSON_NAMES_TO_PARQUET = _PARSED + "SELECT name FROM people"
