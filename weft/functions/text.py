"""Text expressions: tokenising, fields of delimited lines and string lengths.

All of them are built-in Column expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c: ColumnOrName, char: str = " ") -> Column:
    """Remove trailing runs of ``char`` (default: the space U+0020 only, not tabs).

    Anchored with \\z, the very end of the text, so a space before a final carriage
    return is kept (Java's $ would match before a line terminator)."""
    return F.regexp_replace(_col(c), re.escape(char) + "+\\z", "")


def split_keep_inner(c: ColumnOrName, sep: str = " ") -> Column:
    """Split like the JVM's ``String.split``: trailing empty pieces are dropped,
    leading and inner empty pieces are kept.

    ``''`` gives ``['']`` (one empty piece); a string made only of separators gives
    ``[]``.  ``sep`` is literal text, not a pattern.
    """
    col = _col(c)
    stripped = strip_trailing(col, sep)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def split_all(c: ColumnOrName, sep: str) -> Column:
    """Split at every ``sep`` keeping all pieces, trailing empty ones included."""
    return F.split(_col(c), re.escape(sep), -1)


def field_at(c: ColumnOrName, sep: str, index: int) -> Column:
    """Zero-based field of a delimited string; NULL when the line is too short."""
    return F.get(split_all(c, sep), index)


def before_first(c: ColumnOrName, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when ``sep`` does not occur)."""
    return F.substring_index(_col(c), sep, 1)


def code_points(c: ColumnOrName) -> Column:
    """Length in Unicode code points (NULL for NULL)."""
    return F.char_length(_col(c))


def utf16_units(c: ColumnOrName) -> Column:
    """Length in UTF-16 code units: characters outside the basic plane count twice."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")
