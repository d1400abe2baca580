"""Column functions over Arrow batches of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Takes the text column of one batch and returns the new columns, in order.
TextFunction = Callable[[pa.Array], list[pa.Array]]


def add_columns(
    table: DataFrame, column: str, start: Callable[[], TextFunction], new: T.StructType, keep: list[str] | None = None
) -> DataFrame:
    """``table`` with the columns ``new``, computed from its text column ``column``.

    ``start`` runs once in each task and returns the function for its batches.  Rows are
    neither moved nor reordered.  ``keep`` names the columns to return besides the new
    ones (all by default); a column of ``table`` that has the name of a new one is replaced.
    """
    taken = {f.name.lower() for f in new}
    kept = [c for c in (table.columns if keep is None else keep) if c.lower() not in taken]
    sent = table.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{column}`").cast("string").alias("_text_in"))
    schema = T.StructType([f for f in sent.schema.fields[:-1]] + [T.StructField(f.name, f.dataType) for f in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = None
        for batch in batches:
            if batch.num_rows:
                function = function or start()
                columns = batch.columns[:-1] + function(batch.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return sent.mapInArrow(run, schema)
