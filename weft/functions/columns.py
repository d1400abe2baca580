"""Small column helpers: labels, ratios, defaults, report days, maps and matching."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft.functions.text import ColumnOrName, _col


def join_text(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with ``sep``; a NULL part is written as the text ``null`` (as the
    JVM prints it), so a composite key never silently loses a field."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Double division; NULL (not infinity or an error) when the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), F.nullif(_col(denominator), F.lit(0)))


def null_text_as(c: ColumnOrName, default: Any) -> Column:
    """The text ``null`` (and NULL) replaced by ``default``; e.g. an anonymous user -1."""
    return F.coalesce(F.nullif(_col(c), F.lit("null")), F.lit(default))


def default_if_missing(c: ColumnOrName, default: Any) -> Column:
    """``default`` where the value is NULL, e.g. a flag absent after an outer join."""
    return F.coalesce(_col(c), F.lit(default))


def report_day(as_of: dt.date | str | None = None, days_back: int = 1) -> Column:
    """The day ``days_back`` before ``as_of`` (default: today) as ``yyyy-MM-dd`` text."""
    base = F.current_date() if as_of is None else F.lit(dt.date.fromisoformat(str(as_of)))
    return F.date_format(F.date_sub(base, days_back), "yyyy-MM-dd")


def row_as_map(cols: Sequence[str]) -> Column:
    """Map of column name to the value as text."""
    parts: list[Column] = []
    for name in cols:
        parts += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*parts)


def matches(values: Mapping[str, Any]) -> Column:
    """Conjunction of exact, case-sensitive equalities; a ``None`` value means IS NULL."""
    terms = [F.col(k).eqNullSafe(F.lit(v)) for k, v in values.items()]
    out = F.lit(True)
    for term in terms:
        out = out & term
    return out


def insert_time() -> Column:
    """Write time stamped on each sink row."""
    return F.current_timestamp()


SCORE_STEPS, SCORE_SHIFT = 1e9, 0.3183  # of without_noise


def without_noise(score: ColumnOrName) -> Column:
    """A score to rank by: sums that differ only by the order they were added in are equal.

    Counts steps of a billionth.  The odd shift keeps the common fractions away from the
    edges between two steps, where noise would tell equal sums apart.
    """
    return F.rint((F.col(score) if isinstance(score, str) else score) * SCORE_STEPS + SCORE_SHIFT)
