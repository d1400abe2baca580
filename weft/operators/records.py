"""Delimited text lines to typed records, with bad lines set aside.

Fields are split at a literal separator (no quoting), counted, and each is cast to
its declared type with ``try_cast`` after trimming, so a short line or a bad number
never fails the job.  ``require_clean`` raises instead, for inputs that must be clean.
"""

from __future__ import annotations

import dataclasses
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from weft.functions.text import split_all

_PYTHON_TYPES: dict[type, DataType] = {
    str: StringType(),
    int: LongType(),
    float: DoubleType(),
    bool: BooleanType(),
}


def schema_of(record_class: type) -> StructType:
    """A StructType from a dataclass, fields in declared order.  ``int`` maps to
    bigint; annotate with ``typing.Annotated[int, IntegerType()]`` for a 32-bit int."""
    fields = []
    hints = typing.get_type_hints(record_class, include_extras=True)
    for f in dataclasses.fields(record_class):
        hint = hints[f.name]
        if typing.get_origin(hint) is typing.Annotated:
            dtype = typing.get_args(hint)[1]
        else:
            dtype = _PYTHON_TYPES[hint]
        fields.append(StructField(f.name, dtype, True))
    return StructType(fields)


def parse_delimited(df: DataFrame, col: str, schema: StructType, sep: str = ",",
                    keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: lines of ``col`` split at ``sep`` into ``schema``.

    A line is rejected (kept with its text and a ``reason``) when its field count
    differs from the schema's or a non-empty field does not convert to its type.
    String fields are taken as written; other fields are trimmed before casting.
    """
    f = split_all(col, sep)
    casts = []
    bad = F.size(f) != len(schema.fields)
    for i, field in enumerate(schema.fields):
        raw = F.get(f, i)
        if isinstance(field.dataType, StringType):
            value = raw
        else:
            value = F.trim(raw).try_cast(field.dataType)
            bad = bad | (raw.isNotNull() & (F.trim(raw) != "") & value.isNull())
        casts.append(value.alias(field.name))
    checked = df.select(*keep, F.col(col).alias("_line"), F.coalesce(bad, F.lit(True)).alias("_bad"), *casts)
    records = checked.filter(~F.col("_bad")).select(*keep, *[c.name for c in schema.fields])
    rejected = checked.filter("_bad").select(*keep, F.col("_line").alias("line"),
                                              F.lit("does not match schema").alias("reason"))
    return records, rejected


def parse_records(df: DataFrame, col: str, record_class: type, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """:func:`parse_delimited` with the schema taken from a dataclass."""
    return parse_delimited(df, col, schema_of(record_class), sep)


def require_clean(rejected: DataFrame) -> None:
    """Fail when any line was rejected (for inputs that must parse completely)."""
    bad = rejected.limit(1).collect()
    if bad:
        raise ValueError(f"unparsable line: {bad[0]['line']!r}")

