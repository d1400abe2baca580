"""Plain SQL statement of the related items over a view ``category_clicks`` (DuckDB)."""

RELATED_ITEMS = """
WITH f AS (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM category_clicks),
u AS (SELECT DISTINCT f[1] AS user, f[2] AS item FROM f WHERE len(f) = 3),
n AS (SELECT item, COUNT(*) AS users FROM u GROUP BY item),
c AS (SELECT a.item, b.item AS related_item, COUNT(*) AS common_users
      FROM u a JOIN u b ON a.user = b.user AND a.item <> b.item GROUP BY ALL),
s AS (SELECT c.*, common_users / (x.users + y.users - common_users) AS similarity
      FROM c JOIN n x ON c.item = x.item JOIN n y ON c.related_item = y.item)
SELECT item, CAST(rank AS INTEGER) AS rank, related_item, common_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, related_item) AS rank FROM s
) WHERE rank <= 10
"""
