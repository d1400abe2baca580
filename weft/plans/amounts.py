"""Purchase lines ``day,user,url,amount``: typed records with a quarantine, and the
per-day summary.

A valid line splits at commas (no quoting, no trimming) into exactly four fields:
``day`` as year-month-day with one- or two-digit month and day naming a real date,
``user`` non-empty text (leading zeros kept), ``url`` any text, and ``amount`` an
integer (optional minus, digits) fitting 64 bits.  Invalid lines never fail a job;
they can be written aside with their text and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.parse import loose_date, strict_int
from weft.functions.text import split_all
from weft.operators.ranking import group_limits, group_number
from weft.session import staged
from weft.sources.tables import read_table


def _checked(lines: DataFrame, col: str) -> DataFrame:
    f = split_all(col, ",")
    day = loose_date(F.get(f, 0))
    user = F.get(f, 1)
    amount = strict_int(F.get(f, 3), 64)
    reason = (
        F.when(F.size(f) != 4, F.lit("field count"))
        .when(day.isNull(), F.lit("day"))
        .when(user == "", F.lit("user"))
        .when(amount.isNull(), F.lit("amount"))
    )
    return lines.select(
        F.col(col).alias("line"),
        day.alias("day"),
        user.alias("user_id"),
        F.get(f, 2).alias("url"),
        amount.alias("amount"),
        reason.alias("reason"),
    )


def parse_amount_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: typed ``day, user_id, url, amount`` rows, and the rejected
    ``line, reason`` rows.  Both are lazy views of one parse."""
    checked = _checked(lines, col)
    valid = checked.filter(F.col("reason").isNull()).select("day", "user_id", "url", "amount")
    invalid = checked.filter(F.col("reason").isNotNull()).select("line", "reason")
    return valid, invalid


def daily_amount_summary(records: DataFrame) -> DataFrame:
    """``day, users, total, max_amount`` over valid records."""
    return records.groupBy("day").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").cast("bigint").alias("total"),
        F.max("amount").alias("max_amount"),
    )


def customer_value_scores(records: DataFrame, groups: int = 5) -> DataFrame:
    """``user_id, last_day, purchases, total`` and a score from 1 to ``groups`` for how recently,
    how often and how much each user bought.

    A score is the share of users whose value is not higher, in steps of ``1 / groups``, rounded
    up; equal values get equal scores.  Only the limits between the scores are worked out
    over all users, and each user is then compared with them.
    """
    users = staged(records.groupBy("user_id").agg(
        F.max("day").alias("last_day"), F.count("*").alias("purchases"),
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("total")), "customers")
    scores = {"recency_score": "last_day", "frequency_score": "purchases", "monetary_score": "total"}
    return users.select("*", *[
        group_number(F.col(value), group_limits(users, value, groups)).alias(score) for score, value in scores.items()])


def parse_amount_records_job(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed purchase records; invalid lines are written to ``quarantine`` (a new
    folder under the work folder when omitted) as Parquet ``line, reason``."""
    from weft.session import new_run_dir

    valid, invalid = parse_amount_lines(read_table(spark, folder, "amount_log"))
    target = quarantine or f"{new_run_dir(spark, 'amount-quarantine')}/invalid"
    invalid.write.mode("append").parquet(target)
    return valid


def daily_amount_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = parse_amount_lines(read_table(spark, folder, "amount_log"))
    return daily_amount_summary(valid)


def customer_value_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = parse_amount_lines(read_table(spark, folder, "amount_log"))
    return customer_value_scores(valid)
