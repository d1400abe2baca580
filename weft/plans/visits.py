"""What signed-in visitors of the forum do over time: visits, returns and registrations.

One very busy visitor (a crawler, say) may hold a large part of the log, so no job sorts
or collects all rows of a visitor.  Rows are reduced before the shuffle, and windows run only
over tables whose size per visitor is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.columns import ratio
from weft.plans.weblog import DateLike, is_register, is_view, views, with_day
from weft.sources.tables import read_table

MINUTE = 60_000


def time_slice(length: int) -> Column:
    """Number of the slice of ``length`` milliseconds that ``ts_millis`` lies in.

    Rounds down also before 1970; ``floor`` would go through a double.
    """
    return F.expr(f"ts_millis div {length} - if(ts_millis % {length} < 0, 1, 0)").alias("slice")


def visit_sessions(logs: DataFrame, gap: int = 30 * MINUTE) -> DataFrame:
    """``user_id, start_millis, end_millis, views, pages, entry_page, exit_page``: the views of
    each signed-in visitor, parted where the next one comes more than ``gap`` milliseconds later.

    Two views in the same slice of ``gap`` milliseconds always belong together, so the log is
    first reduced to one row per visitor, slice and page.  Slices are then joined to
    sessions where they are close enough; a visitor has at most one for every ``gap`` of the
    time span.  At equal times the smallest page is the first and the last.
    """
    seen = logs.where(is_view() & F.col("user_id").isNotNull() & F.col("ts_millis").isNotNull()).groupBy(
        "user_id", time_slice(gap), "page_id"
    ).agg(F.count("*").alias("n"), F.min("ts_millis").alias("first"), F.max("ts_millis").alias("last"))

    in_order = Window.partitionBy("user_id").orderBy("slice")
    slices = seen.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # the difference of extreme times does not fit 64 bits; it is a gap in any case
    pause = F.try_subtract("first", F.lag("last").over(in_order))
    opened = slices.withColumn("opens", F.when(pause.isNull() | (pause > gap), F.col("first")))
    starts = opened.select("user_id", "slice", F.max("opens").over(in_order).alias("start_millis"))

    return seen.join(starts, ["user_id", "slice"]).groupBy("user_id", "start_millis").agg(
        F.max("last").alias("end_millis"), F.sum("n").alias("views"), F.count_distinct("page_id").alias("pages"),
        F.min(F.struct("first", "page_id"))["page_id"].alias("entry_page"),
        F.min(F.struct(F.bitwise_not("last"), "page_id"))["page_id"].alias("exit_page"),  # turns the order of times round
    )


def next_steps(logs: DataFrame, gap: int = 30 * MINUTE) -> DataFrame:
    """``page_id, next_step, next_page, times, share``: what signed-in visitors do after each page.

    The next step is to ``view`` a page, to ``register``, or to ``leave`` if nothing follows within
    ``gap`` milliseconds.  Repeated rows are one step; at equal times views come first, then
    smaller pages.  Steps are ordered within slices of ``gap`` milliseconds, and only the last
    one of a slice looks at the slice after it, so a busy visitor is spread over many tasks.
    """
    taken = logs.where((is_view() | is_register()) & F.col("user_id").isNotNull() & F.col("ts_millis").isNotNull())
    steps = taken.select("user_id", time_slice(gap), F.struct("ts_millis", is_register().alias("registers"), "page_id").alias("step")).distinct()
    within = steps.withColumn("next", F.lead("step").over(Window.partitionBy("user_id", "slice").orderBy("step")))
    begins = steps.groupBy("user_id", "slice").agg(F.min("step").alias("begin"))
    after = begins.select("user_id", "slice", F.lead("begin").over(Window.partitionBy("user_id").orderBy("slice")).alias("after"))
    following = within.where("NOT step.registers").join(after, ["user_id", "slice"]).select(
        "step", F.coalesce("next", "after").alias("next"))
    soon = F.coalesce(F.try_subtract("next.ts_millis", "step.ts_millis") <= gap, F.lit(False))
    times = following.groupBy(
        F.col("step.page_id").alias("page_id"),
        F.when(~soon, "leave").when(F.col("next.registers"), "register").otherwise("view").alias("next_step"),
        F.when(soon & ~F.col("next.registers"), F.col("next.page_id")).alias("next_page"),
    ).agg(F.count("*").alias("times"))
    return times.join(times.groupBy("page_id").agg(F.sum("times").alias("all")), "page_id").withColumn(
        "share", ratio("times", "all")).drop("all")


def visitor_retention(logs: DataFrame) -> DataFrame:
    """``cohort_day, days_after, visitors, share``: how many of the visitors first seen on a
    day viewed a page so many days later.

    The days of a visitor are gathered as a set before the shuffle, so the log is read once
    and never joined with itself.
    """
    days = views(logs).where("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set("day").alias("days"))
    cohorts = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    returned = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("visitors"))
    own_day = F.first("visitors").over(Window.partitionBy("cohort_day").orderBy("days_after"))
    return returned.withColumn("share", ratio("visitors", own_day))


def conversion_funnel(logs: DataFrame, day: DateLike = None) -> DataFrame:
    """``day, channel, viewers, registered, share``: signed-in viewers of each channel, and those
    who registered later that day, in any channel.

    A viewer registered later if the last registration of the day comes after the first view in
    the channel, so two times for each viewer, day and channel are enough.
    """
    steps = with_day(logs, day).where(F.col("user_id").isNotNull() & (is_view() | is_register())).groupBy("day", "user_id", "channel").agg(
        F.count_if(is_view()).alias("views"), F.min(F.when(is_view(), F.col("ts_millis"))).alias("viewed"),
        F.max(F.when(is_register(), F.col("ts_millis"))).alias("registered"))
    last = F.max("registered").over(Window.partitionBy("day", "user_id"))
    return (
        steps.withColumn("later", last > F.col("viewed")).where("views > 0")
        .groupBy("day", "channel").agg(F.count("*").alias("viewers"), F.count_if("later").alias("registered"))
        .withColumn("share", ratio("registered", "viewers"))
    )


def visit_sessions_job(spark: SparkSession, folder: str, gap: int = 30 * MINUTE) -> DataFrame:
    return visit_sessions(read_table(spark, folder, "page_logs"), gap)


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_retention(read_table(spark, folder, "page_logs"))


def conversion_funnel_job(spark: SparkSession, folder: str, day: DateLike = None) -> DataFrame:
    return conversion_funnel(read_table(spark, folder, "page_logs"), day)


def next_steps_job(spark: SparkSession, folder: str, gap: int = 30 * MINUTE) -> DataFrame:
    return next_steps(read_table(spark, folder, "page_logs"), gap)
