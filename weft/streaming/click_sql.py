"""Plain SQL statements of the click and search streams' final answers (DuckDB), over
views ``ad_click_log``, ``search_log``, ``category_clicks`` and ``block_list``."""


def _bucket(ts: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us({ts}) / {us}) AS BIGINT) * {us})"


AD_CLICK_COUNTS = f"""
SELECT {_bucket('arrival_ts', 5)} AS bucket_start, click_time, ip, user_id, ad_id, province, city,
       COUNT(*) AS clicks
FROM ad_click_log GROUP BY ALL
"""

VALID_AD_CLICKS = AD_CLICK_COUNTS + " HAVING COUNT(*) <= 1"

IP_DAILY_CLICK_CAP = f"""
SELECT {_bucket('arrival_ts', 86400)} AS bucket_start, ip, COUNT(*) AS clicks
FROM ad_click_log GROUP BY ALL HAVING COUNT(*) <= 100
"""


AD_CLICK_BUSY_ADDRESSES = f"""
WITH c AS (
  SELECT {_bucket('arrival_ts', 86400)} AS bucket_start, ip, COUNT(*) AS clicks FROM ad_click_log GROUP BY ALL
)
SELECT * FROM (
  SELECT bucket_start, ip, clicks, clicks / SUM(clicks) OVER (PARTITION BY bucket_start) AS share FROM c
) WHERE clicks > 100
"""


def _windows(source: str, select: str, length: int, slide: int) -> str:
    n = length // slide
    us = slide * 1_000_000
    return f"""
SELECT make_timestamp((CAST(floor(epoch_us(arrival_ts) / {us}) AS BIGINT) - i) * {us}) AS window_start,
       make_timestamp((CAST(floor(epoch_us(arrival_ts) / {us}) AS BIGINT) - i) * {us} + {length * 1_000_000})
         AS window_end,
       {select}
FROM {source}, range({n}) t(i)
"""


SLIDING_KEYWORD_COUNTS = f"""
SELECT window_start, window_end, keyword, COUNT(*) AS n
FROM ({_windows('search_log', "split_part(line, ',', 1) AS keyword", 60, 20)}) GROUP BY ALL
"""

HOT_SEARCH_KEYWORDS = f"""
WITH c AS (
  SELECT window_start, keyword, COUNT(*) AS n
  FROM ({_windows('search_log', "split_part(line, ',', 1) AS keyword", 60, 20)}) GROUP BY ALL
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, keyword, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, keyword) AS rank FROM c
) WHERE rank <= 3
"""

_VALID_CATEGORY = """
(SELECT arrival_ts, f[1] AS "user", f[2] AS item, f[3] AS category
 FROM (SELECT arrival_ts, string_split(rtrim(line, ' '), ' ') AS f FROM category_clicks) WHERE len(f) = 3)
"""

TOP_ITEMS_PER_CATEGORY = f"""
WITH c AS (
  SELECT window_start, category, item, COUNT(*) AS client_count
  FROM ({_windows(_VALID_CATEGORY, 'category, item', 60, 20)}) GROUP BY ALL
)
SELECT window_start, category, CAST(rank AS INTEGER) AS rank, item, client_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, category ORDER BY client_count DESC, item) AS rank
  FROM c
) WHERE rank <= 3
"""

ITEM_COUNTS_TO_DB = f"""
SELECT {_bucket('arrival_ts', 5)} AS bucket_start, item, COUNT(*) AS n FROM {_VALID_CATEGORY} GROUP BY ALL
"""

STREAM_BLACKLIST_FILTER = """
SELECT line, CAST(arrival_ts AS TIMESTAMP) AS arrival_ts FROM category_clicks
WHERE split_part(line, ' ', 1) NOT IN (SELECT name FROM block_list WHERE flag)
"""

BLACKLIST_HIT_COUNTS = f"""
SELECT {_bucket('arrival_ts', 5)} AS bucket_start, split_part(line, ' ', 1) AS "user", COUNT(*) AS clicks,
       split_part(line, ' ', 1) IN (SELECT name FROM block_list WHERE flag) AS blocked
FROM category_clicks GROUP BY ALL
"""

SEARCH_KEYWORDS_TO_DB_WITHOUT_TIME = f"""
WITH c AS (
  SELECT window_start, keyword, COUNT(*) AS search_count
  FROM ({_windows('search_log', "split_part(line, ',', 1) AS keyword", 60, 10)}) GROUP BY ALL
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, keyword, search_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, keyword) AS rank FROM c
) WHERE rank <= 3
"""

AD_MESSAGE_COUNTS = """
WITH m AS (
  SELECT coalesce(click_time, 'null') AS click_time, coalesce(ip, 'null') AS ip, coalesce(user_id, 'null') AS user_id,
         coalesce(ad_id, 'null') AS ad_id, coalesce(province, 'null') AS province, coalesce(city, 'null') AS city,
         CAST(arrival_ts AS TIMESTAMP) AS arrived
  FROM ad_click_log
)
SELECT epoch_ms(CAST(floor(epoch_ms(arrived) / 5000) AS BIGINT) * 5000) AS bucket_start, click_time, ip, user_id, ad_id, province, city,
       COUNT(*) AS clicks
FROM m GROUP BY ALL
"""
