"""Starting, running and restarting streaming queries.

One place owns the checkpoint and the trigger.  ``available_now`` processes what is
there in as many micro-batches as the source limits allow, then stops; a processing
time trigger keeps the query running.  Restarting with the same checkpoint resumes
after the last committed batch with state and source progress intact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_foreach_batch(stream: DataFrame, handler: BatchHandler, checkpoint: str, trigger: str | None = None,
                      name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for every micro-batch of ``stream``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = _trigger(writer, trigger).start()
    if wait and (trigger is None or trigger == "available_now"):
        query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
                 trigger: str | None = None, wait: bool = True) -> StreamingQuery:
    """Write ``stream`` to a file sink (exactly once through the sink's own log)."""
    writer = (
        stream.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    query = _trigger(writer, trigger).start()
    if wait and (trigger is None or trigger == "available_now"):
        query.awaitTermination()
    return query


def run_update_mode(aggregate: DataFrame, handler: BatchHandler, checkpoint: str, trigger: str | None = None,
                    wait: bool = True) -> StreamingQuery:
    """Run a stateful aggregation in update mode, handing each batch's changed rows
    (with their current totals) to ``handler``."""
    writer = (
        aggregate.writeStream.outputMode("update").foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    query = _trigger(writer, trigger).start()
    if wait and (trigger is None or trigger == "available_now"):
        query.awaitTermination()
    return query


def to_console(stream: DataFrame, rows: int = 10, mode: str = "append") -> StreamingQuery:
    """Print the head of each micro-batch (for interactive use)."""
    return stream.writeStream.format("console").outputMode(mode).option("numRows", str(rows)).start()
