"""Forum web-log metrics: page views, visitors, channels, bounces and registrations.

Input rows are ``log_date, ts_millis, user_id, page_id, channel, action`` as loaded
from the daily tab-separated log files.  Rules shared by every metric:

* the day is the date written in ``log_date`` (``2026-11-1`` and ``2026-11-01`` are
  the same day), not the date of ``ts_millis``;
* a view is a row whose action is exactly ``View`` and a registration one whose
  action is exactly ``Register``; matching is case-sensitive;
* a NULL ``user_id`` is an anonymous visitor;
* repeated rows count each time.

Every metric takes an optional ``day``.  It is applied as a bound literal (never
spliced into SQL text) and, to let the Parquet scan skip row groups, also as an
``IN`` list of the day's possible spellings of ``log_date``.

Scale notes: all counts are algebraic, so Spark aggregates map-side before the
shuffle and a hot page or the anonymous group costs one partial row per task.
Distinct visitors shuffle on ``(day, page_id, user_id)``, which spreads a hot page
over many tasks.  Per-day top-k uses ``row_number`` under a limit, which Spark runs
as a group limit before and after the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.parse import event_millis, loose_date
from weft.sources.tables import read_table

VIEW = "View"
REGISTER = "Register"
LOG_COLUMNS = ["log_date", "ts_millis", "user_id", "page_id", "channel", "action"]

DateLike = dt.date | str | None


def _as_date(day: DateLike) -> dt.date | None:
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def day_spellings(day: dt.date) -> list[str]:
    """Every way a log file may write ``day``: month and day padded or not."""
    months = {f"{day.month:02d}", str(day.month)}
    days = {f"{day.day:02d}", str(day.day)}
    return sorted(f"{day.year:04d}-{m}-{d}" for m in months for d in days)


def with_day(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """Add ``day`` (date of ``log_date``) and keep only ``day`` when one is given."""
    target = _as_date(day)
    if target is not None:
        logs = logs.filter(F.col("log_date").isin(day_spellings(target)))
    logs = logs.withColumn("day", loose_date("log_date"))
    if target is not None:
        logs = logs.filter(F.col("day") == F.lit(target))
    return logs


def is_view() -> Column:
    return F.col("action") == F.lit(VIEW)


def is_register() -> Column:
    return F.col("action") == F.lit(REGISTER)


def views(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """View rows with their ``day``."""
    return with_day(logs.filter(is_view()), day)


def page_views(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, page_id, pv``: views per page and day, most viewed first."""
    return (
        views(logs, day)
        .groupBy("day", "page_id")
        .agg(F.count(F.lit(1)).alias("pv"))
        .orderBy("day", F.desc("pv"), "page_id")
    )


def unique_visitors(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, page_id, uv``: distinct signed-in viewers per page and day.

    Anonymous views keep the page in the result but add no visitor, so ``uv`` can be 0.
    """
    return (
        views(logs, day)
        .groupBy("day", "page_id")
        .agg(F.count_distinct("user_id").alias("uv"))
        .orderBy("day", F.desc("uv"), "page_id")
    )


def approx_unique_visitors(logs: DataFrame, day: DateLike = None, lg_config_k: int = 14) -> DataFrame:
    """``day, page_id, uv_estimate``: HyperLogLog estimate of distinct signed-in viewers.

    One mergeable sketch per group, built map-side, so user ids are never shuffled;
    busy pages cost one sketch per task instead of one row per distinct user.  The
    sketch keeps small groups as compact lists (nearly exact) and switches to
    ``2^lg_config_k`` registers only for large ones; ``lg_config_k=14`` has a relative
    standard error of about 0.8%.  Anonymous views add nothing; a page with only
    anonymous views estimates 0.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return (
        views(logs, day)
        .groupBy("day", "page_id")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("uv_estimate"))
    )


def daily_visitor_sketches(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``day, page_id, sketch``: the per-day visitor sketches themselves (binary), which
    can be stored and later merged with ``hll_union_agg`` into weeks or months
    without rereading the log."""
    return views(logs).groupBy("day", "page_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))


def hot_channels(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, channel, pv``: views per channel as written (NULL is one channel)."""
    return (
        views(logs, day)
        .groupBy("day", "channel")
        .agg(F.count(F.lit(1)).alias("pv"))
        .orderBy("day", F.desc("pv"), F.asc_nulls_first("channel"))
    )


def views_per_viewer(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, user_id, n``: views per viewer and day; all anonymous views form one group."""
    return views(logs, day).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))


def bounce_rate(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, bounces, pv, rate``: viewers with exactly one view divided by all views."""
    return (
        views_per_viewer(logs, day)
        .groupBy("day")
        .agg(
            F.count_if(F.col("n") == 1).cast("bigint").alias("bounces"),
            F.sum("n").cast("bigint").alias("pv"),
        )
        .withColumn("rate", F.try_divide(F.col("bounces").cast("double"), F.col("pv")))
    )


def registration_ratio(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, registrations, anonymous_views, ratio``: registrations per anonymous view.

    The ratio can exceed 1 and is NULL when a day has no anonymous view.
    """
    return (
        with_day(logs, day)
        .groupBy("day")
        .agg(
            F.count_if(is_register()).cast("bigint").alias("registrations"),
            F.count_if(is_view() & F.col("user_id").isNull()).cast("bigint").alias("anonymous_views"),
        )
        .withColumn(
            "ratio",
            F.try_divide(F.col("registrations").cast("double"), F.nullif("anonymous_views", F.lit(0))),
        )
    )


def daily_summary(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """One row per day: views, visitors, registrations, anonymous views, bounces and
    the two ratios, from a single shuffle on ``(day, user_id)``."""
    per_user = (
        with_day(logs, day)
        .groupBy("day", "user_id")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_register()).alias("registrations"),
        )
    )
    return (
        per_user.groupBy("day")
        .agg(
            F.sum("views").cast("bigint").alias("views"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("views") > 0)).cast("bigint").alias("visitors"),
            F.sum("registrations").cast("bigint").alias("registrations"),
            F.sum(F.when(F.col("user_id").isNull(), F.col("views")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("anonymous_views"),
            F.count_if(F.col("views") == 1).cast("bigint").alias("bounces"),
        )
        .withColumn(
            "registration_ratio",
            F.try_divide(F.col("registrations").cast("double"), F.nullif("anonymous_views", F.lit(0))),
        )
        .withColumn(
            "bounce_rate", F.try_divide(F.col("bounces").cast("double"), F.nullif("views", F.lit(0)))
        )
        .select(
            "day",
            "views",
            "visitors",
            "registrations",
            "anonymous_views",
            "registration_ratio",
            "bounces",
            "bounce_rate",
        )
    )


def report_cube(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, page_id, channel, user_id, views, registrations``: the log reduced to one
    row per combination, from which every part of the daily report is derived."""
    return with_day(logs, day).groupBy("day", "page_id", "channel", "user_id").agg(
        F.count_if(is_view()).cast("bigint").alias("views"),
        F.count_if(is_register()).cast("bigint").alias("registrations"),
    )


def summary_from_cube(cube: DataFrame) -> DataFrame:
    """The daily summary computed from :func:`report_cube` rows."""
    per_user = cube.groupBy("day", "user_id").agg(
        F.sum("views").alias("views"), F.sum("registrations").alias("registrations")
    )
    return (
        per_user.groupBy("day")
        .agg(
            F.sum("views").cast("bigint").alias("views"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("views") > 0)).cast("bigint").alias("visitors"),
            F.sum("registrations").cast("bigint").alias("registrations"),
            F.sum(F.when(F.col("user_id").isNull(), F.col("views")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("anonymous_views"),
            F.count_if(F.col("views") == 1).cast("bigint").alias("bounces"),
        )
        .withColumn(
            "registration_ratio",
            F.try_divide(F.col("registrations").cast("double"), F.nullif("anonymous_views", F.lit(0))),
        )
        .withColumn(
            "bounce_rate", F.try_divide(F.col("bounces").cast("double"), F.nullif("views", F.lit(0)))
        )
        .select("day", "views", "visitors", "registrations", "anonymous_views", "registration_ratio",
                "bounces", "bounce_rate")
    )


def daily_report(logs: DataFrame, day: DateLike = None, cube_path: str | None = None) -> dict[str, DataFrame]:
    """The forum's daily report: summary plus the page, visitor and channel rankings
    for the same day(s), all derived from one :func:`report_cube`.

    With ``cube_path`` the cube is written there once (one scan of the log, one
    shuffle) and every part reads the compact table, which also cuts the lineage.
    """
    cube = report_cube(logs, day)
    if cube_path is not None:
        cube.write.mode("error").parquet(cube_path)
        cube = logs.sparkSession.read.parquet(cube_path)
    viewed = cube.filter(F.col("views") > 0)
    return {
        "summary": summary_from_cube(cube),
        "page_views": viewed.groupBy("day", "page_id").agg(F.sum("views").cast("bigint").alias("pv"))
        .orderBy("day", F.desc("pv"), "page_id"),
        "unique_visitors": viewed.groupBy("day", "page_id").agg(F.count_distinct("user_id").alias("uv"))
        .orderBy("day", F.desc("uv"), "page_id"),
        "hot_channels": viewed.groupBy("day", "channel").agg(F.sum("views").cast("bigint").alias("pv"))
        .orderBy("day", F.desc("pv"), F.asc_nulls_first("channel")),
    }


def top_pages_per_day(logs: DataFrame, k: int = 10, day: DateLike = None) -> DataFrame:
    """``day, rank, page_id, pv``: the ``k`` most viewed pages of each day, ties by page id."""
    counts = views(logs, day).groupBy("day", "page_id").agg(F.count(F.lit(1)).alias("pv"))
    ranking = Window.partitionBy("day").orderBy(F.desc("pv"), F.asc("page_id"))
    return (
        counts.withColumn("rank", F.row_number().over(ranking))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "page_id", "pv")
    )


def single_view_users(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, user_id``: viewers with exactly one view that day (anonymous as one viewer)."""
    return views_per_viewer(logs, day).filter(F.col("n") == 1).select("day", "user_id")


def distinct_page_visitors(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, page_id, user_id``: distinct page and viewer pairs among views."""
    return views(logs, day).select("day", "page_id", "user_id").distinct()


def anonymous_view_rows(logs: DataFrame) -> DataFrame:
    """Raw rows that are anonymous views, repeats kept, columns unchanged."""
    return logs.filter(is_view() & F.col("user_id").isNull()).select(*LOG_COLUMNS)


def count_rows(df: DataFrame) -> DataFrame:
    """``n``: number of rows; one row holding 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def store_by_day(logs: DataFrame, path: str, mode: str = "error") -> None:
    """Write the log as Parquet under ``log_day=YYYY-MM-DD`` folders of ``path``.

    ``mode`` is the writer's save mode; the default refuses an existing folder.

    No shuffle: each task writes one file per day it holds, so a busy day is spread
    over as many files as there are input splits.
    """
    (
        logs.withColumn("log_day", loose_date("log_date"))
        .select("log_day", *LOG_COLUMNS[1:])
        .write.mode(mode)
        .partitionBy("log_day")
        .parquet(path)
    )


STORED_LOG_SCHEMA = (
    "ts_millis bigint, user_id bigint, page_id bigint, channel string, action string, log_day date"
)


def read_stored_by_day(spark: SparkSession, path: str, day: DateLike = None) -> DataFrame:
    """Read a table written by :func:`store_by_day`; a ``day`` prunes to one folder."""
    stored = spark.read.schema(STORED_LOG_SCHEMA).parquet(path)
    target = _as_date(day)
    if target is not None:
        stored = stored.filter(F.col("log_day") == F.lit(target))
    return stored.select("log_day", *LOG_COLUMNS[1:])


def event_day(ts_millis: str = "ts_millis") -> Column:
    """UTC date of the event time, whatever the session time zone; NULL for an impossible time."""
    return F.date_from_unix_date(F.floor(event_millis(ts_millis) / F.lit(86_400_000)).cast("int"))


def page_views_by_event_day(logs: DataFrame) -> DataFrame:
    """``day, page_id, pv``: views per page keyed by the UTC date of ``ts_millis``
    rather than by the log file's date, so rows written late to the next day's file
    count on the day they happened.  Rows without a valid time are left out."""
    return (
        logs.filter(is_view() & event_millis("ts_millis").isNotNull())
        .groupBy(event_day().alias("day"), "page_id")
        .agg(F.count(F.lit(1)).alias("pv"))
    )


def late_rows_per_day(logs: DataFrame) -> DataFrame:
    """``day, rows, late_rows``: per log-file day, rows whose event date is earlier
    than the file's date (delivered late), for sizing reprocessing windows."""
    with_days = with_day(logs).withColumn("event_day", event_day())
    return with_days.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_day") < F.col("day")).cast("bigint").alias("late_rows"),
    )


def repeated_rows_per_day(logs: DataFrame) -> DataFrame:
    """``day, distinct_rows, extra_copies``: per log-file day, the distinct rows and
    the number of surplus copies of rows delivered more than once."""
    copies = with_day(logs).groupBy("day", *LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("day").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies"),
    )


def channel_view_share(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, channel, views, view_share, visitors, visitor_share``: each channel's views
    and distinct signed-in viewers with their shares of the day's totals; a channel
    whose view share far exceeds its visitor share is driven by a few heavy users.

    The day's distinct viewers are counted once per day (a viewer seen on several
    channels counts once in the denominator)."""
    viewed = views(logs, day)
    per_channel = viewed.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors")
    )
    per_day = viewed.groupBy("day").agg(
        F.count(F.lit(1)).alias("day_views"), F.count_distinct("user_id").alias("day_visitors")
    )
    return per_channel.join(per_day, "day").select(
        "day", "channel", "views",
        F.try_divide(F.col("views").cast("double"), F.col("day_views")).alias("view_share"),
        "visitors",
        F.try_divide(F.col("visitors").cast("double"), F.nullif("day_visitors", F.lit(0))).alias("visitor_share"),
    )


def weekly_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """``week_start, page_id, uv_estimate``: distinct visitors per page and ISO week,
    merged from daily sketches (:func:`daily_visitor_sketches`) without the raw log."""
    return (
        sketches.groupBy(F.date_trunc("week", F.col("day")).cast("date").alias("week_start"), "page_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("uv_estimate"))
    )


def page_trends(logs: DataFrame, as_of: DateLike = None, usual_days: int = 7) -> DataFrame:
    """``report_day, page_id, views, usual_views, change``: views of each page on the day before
    ``as_of`` (by default the last day of the log) against its average over the days before that,
    greatest gain first.  Days without views count as 0.
    """
    last = _as_date(as_of) or with_day(logs).agg(F.max("day")).first()[0]
    days = [] if last is None else [last - dt.timedelta(days=n) for n in range(1, usual_days + 2)]
    spellings = [s for d in days for s in day_spellings(d)]  # lets the scan skip other days
    seen = views(logs.where(F.col("log_date").isin(spellings)))
    yesterday = F.lit(days[0] if days else None).cast("date")
    counts = seen.groupBy("page_id").agg(
        F.count_if(F.col("day") == yesterday).alias("views"), F.count_if(F.col("day") < yesterday).alias("before"))
    gain = usual_days * F.col("views") - F.col("before")  # whole numbers, so equal changes are ties
    return counts.orderBy(gain.desc(), "page_id").select(
        yesterday.alias("report_day"), "page_id", "views", (F.col("before") / usual_days).alias("usual_views"),
        (gain / usual_days).alias("change"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_logs")


def page_views_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return page_views(_logs(spark, folder), day)


def unique_visitors_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return unique_visitors(_logs(spark, folder), day)


def approx_unique_visitors_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return approx_unique_visitors(_logs(spark, folder), day)


def hot_channels_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return hot_channels(_logs(spark, folder), day)


def bounce_rate_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return bounce_rate(_logs(spark, folder), day)


def registration_ratio_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return registration_ratio(_logs(spark, folder), day)


def write_report(report: dict[str, DataFrame], target: str) -> None:
    """Write every ranking of a daily report as Parquet under ``target/<name>``
    (which must not exist yet)."""
    for name, frame in report.items():
        if name != "summary":
            frame.write.mode("error").parquet(f"{target}/{name}")


def daily_summary_job(spark: SparkSession, folder: str, day: DateLike = None,
                      target: str | None = None) -> DataFrame:
    """Run the daily report for ``day`` (every day when omitted): the page, visitor and
    channel rankings are written under ``target`` (a new folder under the work folder
    when omitted) and the summary is returned."""
    from weft.session import new_run_dir

    base = target or new_run_dir(spark, "daily-report")
    report = daily_report(_logs(spark, folder), day, cube_path=f"{base}/cube")
    write_report(report, base)
    return report["summary"]


def top_pages_per_day_job(spark: SparkSession, folder: str, k: int = 10, day: DateLike = None) -> DataFrame:
    return top_pages_per_day(_logs(spark, folder), k, day)


def single_view_users_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return single_view_users(_logs(spark, folder), day)


def distinct_page_visitors_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return distinct_page_visitors(_logs(spark, folder), day)


def anonymous_view_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return anonymous_view_rows(_logs(spark, folder))


def count_log_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_rows(_logs(spark, folder))


def page_views_by_event_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_views_by_event_day(_logs(spark, folder))


def late_rows_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows_per_day(_logs(spark, folder))


def repeated_rows_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rows_per_day(_logs(spark, folder))


def channel_view_share_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return channel_view_share(_logs(spark, folder), day)


def weekly_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_visitors_from_sketches(daily_visitor_sketches(_logs(spark, folder)))


def page_trends_job(spark: SparkSession, folder: str, as_of: DateLike = None) -> DataFrame:
    return page_trends(_logs(spark, folder), as_of)


def logs_partitioned_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``page_logs`` partitioned by day in a folder made for this run under the
    work folder, overwriting it, and return the stored table read back."""
    from weft.session import new_run_dir

    path = f"{new_run_dir(spark, 'logs-by-day')}/logs"
    store_by_day(_logs(spark, folder), path, mode="overwrite")
    return read_stored_by_day(spark, path)
