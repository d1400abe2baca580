"""Plain SQL statement of the batch click filter over ``category_clicks`` and
``block_list`` (DuckDB)."""

EXCLUDE_BLOCKED_CLICKS = """
SELECT line, CAST(arrival_ts AS TIMESTAMP) AS arrival_ts FROM category_clicks
WHERE split_part(line, ' ', 1) NOT IN (SELECT name FROM block_list WHERE flag)
"""

CATEGORY_TOP_ITEMS_DAILY = """
WITH f AS (SELECT CAST(CAST(arrival_ts AS TIMESTAMP) AS DATE) AS day, string_split(rtrim(line, ' '), ' ') AS f
           FROM category_clicks),
c AS (SELECT day, f[3] AS category, f[2] AS item, COUNT(*) AS clicks FROM f WHERE len(f) = 3 GROUP BY ALL)
SELECT day, category, CAST(rank AS INTEGER) AS rank, item, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY day, category ORDER BY clicks DESC, item) AS rank FROM c
) WHERE rank <= 3
"""

AD_CLICK_REGIONS = """
WITH c AS (
  SELECT CAST(CAST(arrival_ts AS TIMESTAMP) AS DATE) AS day, ip, lower(trim(province, ' ')) AS province, lower(trim(city, ' ')) AS city, ad_id,
         COUNT(*) OVER (PARTITION BY CAST(CAST(arrival_ts AS TIMESTAMP) AS DATE), ip) <= 100 AS valid
  FROM (SELECT arrival_ts, coalesce(ip, 'null') AS ip, coalesce(province, 'null') AS province, coalesce(city, 'null') AS city,
               coalesce(ad_id, 'null') AS ad_id FROM ad_click_log)
)
SELECT day, province, city, ad_id, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE valid) AS valid_clicks FROM c GROUP BY ALL
"""
