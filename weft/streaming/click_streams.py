"""Click and search streams: ad-click validation, keyword windows, per-category
top items and block-list filtering.

The sources arrive in arrival-time order and all intervals and windows are over
arrival time.  Counting jobs are partial-aggregate micro-batch jobs (see
:mod:`weft.streaming.partials`), so a window's count is final whatever batch its
rows arrive in.  Jobs that feed a database table write, after every batch, the
current rows of the windows or keys that batch touched; the table is an update log
keyed by ``batch_id`` and readers take each key's newest rows.

Hot keys (a bot address with a tenth of all ad clicks, a keyword with 8% of the
searches) are counted with map-side partial aggregation, so they cost one partial
row per task and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.text import before_first, split_all, strip_trailing
from weft.operators.relational import blocked_names, exclude_blocked
from weft.session import new_run_dir
from weft.sources.catalog import create_database
from weft.sources.tables import read_table
from weft.streaming.batches import read_log, sum_partials, write_batch
from weft.streaming.partials import PartialJob, bucket_start, run_and_merge, since_earliest, summed
from weft.streaming.runner import run_to_files
from weft.streaming.sinks import CatalogTableSink, current_rows
from weft.streaming.sources import table_stream

AD_KEYS = ["click_time", "ip", "user_id", "ad_id", "province", "city"]


def parse_ad_click_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Split tab-separated click messages into the six key fields; lines with another
    field count are dropped."""
    f = split_all(col, "\t")
    parsed = lines.select("*", f.alias("_f")).filter(F.size("_f") == 6)
    return parsed.select(
        *[c for c in lines.columns if c != col], *[F.col("_f")[i].alias(k) for i, k in enumerate(AD_KEYS)]
    )


def ad_click_counts(every: str = "5 seconds", keys: Sequence[str] = AD_KEYS, max_clicks: int | None = None,
                    ts: str = "arrival_ts") -> PartialJob:
    """``bucket_start, *keys, clicks`` per interval; with ``max_clicks`` only keys clicked
    at most that often in their interval are kept (busier keys are dropped entirely,
    not deduplicated)."""
    keys = list(keys)

    def partial(clicks: DataFrame) -> DataFrame:
        return (
            clicks.withColumn("bucket_start", bucket_start(ts, every))
            .groupBy("bucket_start", *keys)
            .agg(F.count(F.lit(1)).alias("clicks"))
        )

    def merge(log: DataFrame) -> DataFrame:
        totals = sum_partials(log, ["bucket_start", *keys], ["clicks"])
        return totals if max_clicks is None else totals.filter(F.col("clicks") <= max_clicks)

    return PartialJob(partial=partial, merge=merge)


def count_click_messages(spark: SparkSession, messages: DataFrame, workdir: str, every: str = "5 seconds") -> DataFrame:
    """``bucket_start, *AD_KEYS, clicks`` over a stream of tab-separated messages ``line, arrival_ts``.

    Messages without exactly six fields count nowhere; a run with the same ``workdir`` goes on where
    the last one stopped.
    """
    return run_and_merge(spark, parse_ad_click_lines(messages), ad_click_counts(every), workdir)


def search_keyword(line: str = "line") -> Column:
    """The keyword of a search line: text before its first comma (whole line if none)."""
    return before_first(line, ",")


def _sliding(df: DataFrame, ts: str, length: str, slide: str) -> DataFrame:
    """One row per sliding window holding ``ts`` (a single window expression, so each
    row expands once), with ``window_start`` and ``window_end``."""
    windowed = df.withColumn("_w", F.window(ts, length, slide))
    return windowed.select("*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")


def keyword_counts(length: str = "60 seconds", slide: str = "20 seconds") -> PartialJob:
    """``window_start, window_end, keyword, n`` over sliding windows of arrival time."""

    def partial(searches: DataFrame) -> DataFrame:
        rows = _sliding(searches.withColumn("keyword", search_keyword()), "arrival_ts", length, slide)
        return rows.groupBy("window_start", "window_end", "keyword").agg(F.count(F.lit(1)).alias("n"))

    return PartialJob(partial=partial, merge=summed(["window_start", "window_end", "keyword"], ["n"]))


def top_per_window(counts: DataFrame, partition: Sequence[str], item: str, n: str, k: int) -> DataFrame:
    """The ``k`` items with the highest ``n`` per ``partition``, ties by item, with ``rank``."""
    order = Window.partitionBy(*partition).orderBy(F.desc(n), F.asc(item))
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hot_keywords(length: str = "60 seconds", slide: str = "20 seconds", k: int = 3) -> PartialJob:
    """``window_start, rank, keyword, n``: the ``k`` most searched keywords per window."""
    counts = keyword_counts(length, slide)

    def merge(log: DataFrame) -> DataFrame:
        return top_per_window(counts.merge(log), ["window_start"], "keyword", "n", k).select(
            "window_start", "rank", "keyword", "n"
        )

    return PartialJob(partial=counts.partial, merge=merge)


def busy_addresses(every: str = "1 day", cap: int = 100) -> PartialJob:
    """``bucket_start, ip, clicks, share``: per interval, client addresses with more than
    ``cap`` clicks (the rejected side of the daily cap) and their share of all clicks
    in the interval."""

    def partial(clicks: DataFrame) -> DataFrame:
        return (
            clicks.withColumn("bucket_start", bucket_start("arrival_ts", every))
            .groupBy("bucket_start", "ip")
            .agg(F.count(F.lit(1)).alias("clicks"))
        )

    def merge(log: DataFrame) -> DataFrame:
        totals = sum_partials(log, ["bucket_start", "ip"], ["clicks"])
        # a join instead of a window, which would bring all addresses of an interval to one task
        every_click = totals.groupBy("bucket_start").agg(F.sum("clicks").alias("_all"))
        return totals.filter(F.col("clicks") > cap).join(every_click, "bucket_start").select(
            "bucket_start", "ip", "clicks", (F.col("clicks") / F.col("_all")).alias("share"))

    return PartialJob(partial=partial, merge=merge)


def parse_category_clicks(clicks: DataFrame, col: str = "line") -> DataFrame:
    """``user, item, category`` of lines with exactly three space-separated fields
    (after removing trailing spaces); other lines are dropped."""
    f = split_all(strip_trailing(col), " ")
    parsed = clicks.select("*", f.alias("_f")).filter(F.size("_f") == 3)
    return parsed.select(
        *[c for c in clicks.columns if c != col],
        F.col("_f")[0].alias("user"), F.col("_f")[1].alias("item"), F.col("_f")[2].alias("category"),
    )


def _touched_top(session: SparkSession, partials: str, schema, batch: DataFrame, window_keys: Sequence[str],
                 item: str, n: str, k: int) -> DataFrame:
    """Current top-``k`` rows of the windows this batch touched, from all partials."""
    log = since_earliest(read_log(session, partials, schema).drop("batch_id"), batch, window_keys, "window_start")
    totals = sum_partials(log, [*window_keys, item], [n])
    return top_per_window(totals, window_keys, item, n, k)


def keywords_to_table(sink, length: str = "60 seconds", slide: str = "10 seconds", k: int = 3) -> PartialJob:
    """After every batch, write the current top-``k`` keywords of each window the batch
    touched to ``sink`` as ``window_start, rank, keyword, search_count, insert_time``."""
    counts = keyword_counts(length, slide)

    def after(session: SparkSession, partial: DataFrame, batch_id: int, partials: str) -> None:
        top = _touched_top(session, partials, partial.schema, partial, ["window_start"], "keyword", "n", k)
        sink.write(
            top.select("window_start", "rank", "keyword", F.col("n").alias("search_count"),
                       F.current_timestamp().alias("insert_time")),
            batch_id,
        )

    return PartialJob(partial=counts.partial, merge=counts.merge, after_batch=after)


def category_item_counts(length: str = "60 seconds", slide: str = "20 seconds") -> PartialJob:
    """``window_start, category, item, client_count`` over sliding windows."""

    def partial(clicks: DataFrame) -> DataFrame:
        rows = _sliding(parse_category_clicks(clicks), "arrival_ts", length, slide)
        return rows.groupBy("window_start", "category", "item").agg(F.count(F.lit(1)).alias("client_count"))

    return PartialJob(partial=partial, merge=summed(["window_start", "category", "item"], ["client_count"]))


def top_items_to_table(sink, length: str = "60 seconds", slide: str = "20 seconds", k: int = 3) -> PartialJob:
    """After every batch, write the current top-``k`` items of each (window, category)
    the batch touched to ``sink`` as ``window_start, category, rank, item, client_count``."""
    counts = category_item_counts(length, slide)

    def after(session: SparkSession, partial: DataFrame, batch_id: int, partials: str) -> None:
        top = _touched_top(session, partials, partial.schema, partial, ["window_start", "category"], "item",
                           "client_count", k)
        sink.write(top.select("window_start", "category", "rank", "item", "client_count"), batch_id)

    return PartialJob(partial=counts.partial, merge=counts.merge, after_batch=after)


def item_counts_to_table(sink, every: str = "5 seconds") -> PartialJob:
    """After every batch, write the current count of each (interval, item) the batch
    touched to ``sink`` as ``bucket_start, item, n``."""

    def partial(clicks: DataFrame) -> DataFrame:
        rows = parse_category_clicks(clicks).withColumn("bucket_start", bucket_start("arrival_ts", every))
        return rows.groupBy("bucket_start", "item").agg(F.count(F.lit(1)).alias("n"))

    def after(session: SparkSession, batch: DataFrame, batch_id: int, partials: str) -> None:
        log = read_log(session, partials, batch.schema).drop("batch_id")
        current = sum_partials(since_earliest(log, batch, ["bucket_start", "item"], "bucket_start"),
                               ["bucket_start", "item"], ["n"])
        sink.write(current, batch_id)

    return PartialJob(partial=partial, merge=summed(["bucket_start", "item"], ["n"]), after_batch=after)


def click_user(line: str = "line") -> Column:
    """The user of a click line: text before its first space (whole line if none)."""
    return before_first(line, " ")


def filter_blocked_stream(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``line, arrival_ts`` of stream rows whose user is not blocked: a stream-static
    anti join, stateless, so every row passes straight through."""
    with_user = clicks.withColumn("_user", click_user())
    return exclude_blocked(with_user, "_user", blocklist).select("line", "arrival_ts")


BLOCKED_METRIC = "blocked_clicks"


def mark_blocked(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add ``user`` and ``blocked`` to click rows (a stream-static left join against the
    blocked names, which Catalyst broadcasts when small).  The number of blocked
    clicks of every micro-batch is observed under :data:`BLOCKED_METRIC` and shows in
    the query's progress reports."""
    blocked = blocked_names(blocklist).withColumnRenamed("name", "_blocked")
    rows = clicks.withColumn("user", click_user())
    marked = rows.join(blocked, rows["user"] == blocked["_blocked"], "left")
    marked = marked.withColumn("blocked", F.col("_blocked").isNotNull()).drop("_blocked")
    return marked.observe(BLOCKED_METRIC, F.count_if(F.col("blocked")).cast("bigint").alias(BLOCKED_METRIC))


def blocklist_hits(every: str = "5 seconds") -> PartialJob:
    """``bucket_start, user, clicks, blocked`` per interval over rows marked by
    :func:`mark_blocked`; blocked users are marked, not removed."""

    def partial(marked: DataFrame) -> DataFrame:
        rows = marked.withColumn("bucket_start", bucket_start("arrival_ts", every))
        return rows.groupBy("bucket_start", "user", "blocked").agg(F.count(F.lit(1)).alias("clicks"))

    def merge(log: DataFrame) -> DataFrame:
        return sum_partials(log, ["bucket_start", "user", "blocked"], ["clicks"]).select(
            "bucket_start", "user", "clicks", "blocked"
        )

    return PartialJob(partial=partial, merge=merge)


METRICS_SCHEMA = "blocked_clicks bigint"


def record_blocked_clicks(metrics: str):
    """An ``after_batch`` hook that writes the batch's blocked clicks under
    ``<metrics>/batch_id=N``; the running total is their sum, and a replayed batch
    rewrites its own entry instead of counting twice."""

    def after(session: SparkSession, partial: DataFrame, batch_id: int, partials: str) -> None:
        blocked = F.coalesce(F.sum(F.when(F.col("blocked"), F.col("clicks"))), F.lit(0)).cast("bigint")
        write_batch(partial.agg(blocked.alias("blocked_clicks")), metrics, batch_id)

    return after


def blocked_click_total(spark: SparkSession, metrics: str) -> DataFrame:
    """``blocked_clicks``: running total of blocked clicks over all batches so far."""
    log = read_log(spark, metrics, METRICS_SCHEMA)
    return log.agg(F.coalesce(F.sum("blocked_clicks"), F.lit(0)).cast("bigint").alias("blocked_clicks"))


# ---------------------------------------------------------------------------
# Jobs that replay a table as a stream and return the final answer.


def ad_click_counts_job(spark: SparkSession, folder: str, every: str = "5 seconds",
                        workdir: str | None = None) -> DataFrame:
    return run_and_merge(spark, table_stream(spark, folder, "ad_click_log"), ad_click_counts(every),
                         workdir or new_run_dir(spark, "ad-clicks"))


def valid_ad_clicks_job(spark: SparkSession, folder: str, every: str = "5 seconds", max_clicks: int = 1,
                        workdir: str | None = None) -> DataFrame:
    return run_and_merge(spark, table_stream(spark, folder, "ad_click_log"),
                         ad_click_counts(every, max_clicks=max_clicks), workdir or new_run_dir(spark, "valid-ads"))


def ip_daily_click_cap_job(spark: SparkSession, folder: str, cap: int = 100, workdir: str | None = None) -> DataFrame:
    return run_and_merge(spark, table_stream(spark, folder, "ad_click_log"),
                         ad_click_counts("1 day", keys=["ip"], max_clicks=cap),
                         workdir or new_run_dir(spark, "ip-cap"))


def ad_click_busy_addresses_job(spark: SparkSession, folder: str, cap: int = 100,
                                workdir: str | None = None) -> DataFrame:
    return run_and_merge(spark, table_stream(spark, folder, "ad_click_log"), busy_addresses("1 day", cap),
                         workdir or new_run_dir(spark, "busy-ips"))


def sliding_keyword_counts_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    return run_and_merge(spark, table_stream(spark, folder, "search_log"), keyword_counts(),
                         workdir or new_run_dir(spark, "keywords"))


def hot_search_keywords_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    return run_and_merge(spark, table_stream(spark, folder, "search_log"), hot_keywords(),
                         workdir or new_run_dir(spark, "hot-keywords"))


def _table_sink(spark: SparkSession, base: str, name: str, schema: str) -> CatalogTableSink:
    """A table whose files stay under ``base``, so that a restart goes on with its rows."""
    db = create_database(spark, f"{base}/db")
    return CatalogTableSink(spark, db, name, schema, f"{base}/tables/{name}")


def search_keywords_to_db_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Top keywords per window written to a catalog table; returns its current rows."""
    base = workdir or new_run_dir(spark, "keywords-db")
    sink = _table_sink(spark, base, "search_keywords",
                       "window_start timestamp, rank int, keyword string, search_count bigint, insert_time timestamp")
    run_and_merge(spark, table_stream(spark, folder, "search_log"), keywords_to_table(sink), base)
    return current_rows(sink, ["window_start"])


def top_items_per_category_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    base = workdir or new_run_dir(spark, "category-top")
    sink = _table_sink(spark, base, "category_top_items",
                       "window_start timestamp, category string, rank int, item string, client_count bigint")
    run_and_merge(spark, table_stream(spark, folder, "category_clicks"), top_items_to_table(sink), base)
    return current_rows(sink, ["window_start", "category"])


def item_counts_to_db_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    base = workdir or new_run_dir(spark, "item-counts")
    sink = _table_sink(spark, base, "item_counts", "bucket_start timestamp, item string, n bigint")
    run_and_merge(spark, table_stream(spark, folder, "category_clicks"), item_counts_to_table(sink), base)
    return current_rows(sink, ["bucket_start", "item"])


def stream_blacklist_filter_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    base = workdir or new_run_dir(spark, "blacklist-filter")
    passed = filter_blocked_stream(table_stream(spark, folder, "category_clicks"),
                                   read_table(spark, folder, "block_list"))
    run_to_files(passed, f"{base}/passed", f"{base}/checkpoint")
    return spark.read.schema("line string, arrival_ts timestamp").parquet(f"{base}/passed")


def blacklist_hit_counts_job(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    base = workdir or new_run_dir(spark, "blacklist-hits")
    job = blocklist_hits()
    job.after_batch = record_blocked_clicks(f"{base}/metrics")
    marked = mark_blocked(table_stream(spark, folder, "category_clicks"), read_table(spark, folder, "block_list"))
    return run_and_merge(spark, marked, job, base)
