"""Micro-batch jobs built from per-batch partial results.

A :class:`PartialJob` names three things: how one batch becomes partial rows, how the
union of all partial rows becomes the answer, and whether queue messages must first
be reduced to their first delivery.  :func:`run_partial_job` drives the stream; the
answer can be read at any time with :func:`merged` and is final once the stream has
been drained.

Why partials: counts merge by summing, distinct visitors by a distinct union and
rankings by re-ranking merged counts, so every batch does a bounded batch job and no
row is ever dropped for arriving late.  Each batch's partials replace its own
``batch_id=N`` folder, so replays after a failure are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.streaming.batches import read_log, sum_partials, write_batch
from weft.streaming.messages import first_deliveries
from weft.streaming.runner import run_foreach_batch

Transform = Callable[[DataFrame], DataFrame]


@dataclass
class PartialJob:
    """``first_delivery`` reduces queue messages to their first delivery.  A job whose results depend on
    the arrival time sets ``by_arrival`` too and sums the column ``sign`` of its messages."""

    partial: Transform
    merge: Transform
    first_delivery: bool = False
    by_arrival: bool = False
    after_batch: Callable[[SparkSession, DataFrame, int, str], None] | None = field(default=None)


def summed(keys: Sequence[str], counts: Sequence[str]) -> Transform:
    """A merge that sums ``counts`` per ``keys``."""
    return lambda log: sum_partials(log, keys, counts)


def layout(workdir: str) -> dict[str, str]:
    return {
        "partials": f"{workdir}/partials",
        "seen": f"{workdir}/seen",
        "checkpoint": f"{workdir}/checkpoint",
    }


def partial_schema(spark: SparkSession, stream: DataFrame, job: PartialJob):
    """Schema of the partial rows, derived by planning the job on an empty batch."""
    none = spark.createDataFrame([], stream.schema)
    return job.partial(none.withColumn("sign", F.lit(1)) if job.by_arrival else none).schema


def run_partial_job(spark: SparkSession, stream: DataFrame, job: PartialJob, workdir: str,
                    trigger: str | None = None, wait: bool = True):
    """Start (or resume, with the same ``workdir``) the job over ``stream``."""
    paths = layout(workdir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if job.first_delivery:
            if batch_id > 0:  # it is compared with earlier batches too; keep one copy instead of rescanning
                batch = batch.persist()
            rows = first_deliveries(session, batch, paths["seen"], batch_id, job.by_arrival)
        else:
            rows = batch
        partial = job.partial(rows)
        write_batch(partial, paths["partials"], batch_id)
        if job.after_batch is not None:
            # hand on the partials just written rather than computing them again
            written = session.read.schema(partial.schema).parquet(f"{paths['partials']}/batch_id={batch_id}")
            job.after_batch(session, written, batch_id, paths["partials"])
        if job.first_delivery:
            rows.unpersist()
            batch.unpersist()

    return run_foreach_batch(stream, handle, paths["checkpoint"], trigger, wait=wait)


def merged(spark: SparkSession, stream: DataFrame, job: PartialJob, workdir: str) -> DataFrame:
    """The job's answer from all partials written so far."""
    schema = partial_schema(spark, stream, job)
    log = read_log(spark, layout(workdir)["partials"], schema)
    return job.merge(log.drop("batch_id"))


def run_and_merge(spark: SparkSession, stream: DataFrame, job: PartialJob, workdir: str,
                  trigger: str | None = None) -> DataFrame:
    """Drain the stream (``available_now``) and return the merged answer."""
    run_partial_job(spark, stream, job, workdir, trigger)
    return merged(spark, stream, job, workdir)


def since_earliest(log: DataFrame, touched: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Rows of ``log`` whose ``keys`` occur in ``touched``.

    ``log`` is first cut to ``time_col >= min(touched.time_col)``; with a stream in
    time order that skips the files of old batches through their Parquet statistics.
    The semi join then probes the remaining rows against the (small) touched keys.
    """
    earliest = touched.agg(F.min(time_col)).first()[0]
    if earliest is not None:
        log = log.filter(F.col(time_col) >= F.lit(earliest))
    return log.join(touched.select(*keys).distinct(), list(keys), "left_semi")


def bucket_start(ts: str, every: str):
    """Start of the tumbling interval of length ``every`` holding ``ts``."""
    return F.window(ts, every).start
