"""Plain SQL statement of the recommended items over a view ``category_clicks`` (DuckDB)."""

RECOMMENDED_ITEMS = """
WITH f AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM category_clicks),
u AS (SELECT DISTINCT f[1] AS user, f[2] AS item FROM f WHERE len(f) = 3),
n AS (SELECT item, COUNT(*) AS users FROM u GROUP BY item),
c AS (SELECT a.item, b.item AS other, COUNT(*) AS common
      FROM u a JOIN u b ON a.user = b.user AND a.item <> b.item GROUP BY ALL),
s AS (SELECT c.item, c.other, common / (x.users + y.users - common) AS similarity
      FROM c JOIN n x ON c.item = x.item JOIN n y ON c.other = y.item),
r AS (SELECT u.user, s.other AS item, SUM(similarity) AS score FROM u JOIN s ON u.item = s.item GROUP BY ALL)
SELECT user, CAST(rank AS INTEGER) AS rank, item, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY round(score * 1e9 + 0.3183) DESC, item) AS rank
  FROM r ANTI JOIN u ON r.user = u.user AND r.item = u.item
) WHERE rank <= 10
"""
