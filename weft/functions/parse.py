"""Strict parsers for text fields: integers, dates and JSON members.

Bad input gives NULL rather than an error, so one malformed record never fails a
job; callers decide whether to skip or quarantine such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft.functions.text import ColumnOrName, _col

# Patterns end with \z (the very end of the text): Java's $ would also match before a
# final line terminator, letting "12\n" through.
# Optional minus sign followed by digits; no plus sign, spaces or decimal point.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Year, then month and day of one or two digits: 2026-11-9 and 2026-11-09 are both valid.
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strict_int(c: ColumnOrName, bits: int = 32) -> Column:
    """Parse ``-?[0-9]+`` into an int (32 bits) or bigint (64 bits); NULL when the
    text has another shape or does not fit."""
    col = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(target))


def loose_date(c: ColumnOrName) -> Column:
    """Parse year-month-day with one- or two-digit month and day; NULL when the text
    has another shape or names no real date (2026-2-30)."""
    col = _col(c)
    return F.when(col.rlike(LOOSE_DATE_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def event_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds of a time in the years 1 to 9999, else NULL.

    Times in another unit (nanoseconds, say) would overflow when converted."""
    return F.when(_col(c).between(-62_135_596_800_000, 253_402_300_799_999), _col(c))


def json_object(c: ColumnOrName) -> Column:
    """The members of a JSON text that is exactly one JSON object, as a map from name to VARIANT, else NULL.

    The parser stops after the first value, so ``{"a":1} rest`` would pass by itself.  A
    text is one complete value only if it can stand both in an array and in an object.
    An object may repeat a member; :func:`json_member` takes the last one.
    """
    text = _col(c)
    members, strict = "map<string,variant>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{members}>", strict)
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {members}", strict)["v"].isNotNull()
    return F.when(whole & (F.size(listed) == 1), F.get(listed, F.lit(0)))


def json_member(v: Column, name: str) -> Column:
    """The last member ``name`` of a parsed object, else NULL."""
    return F.try_element_at(F.map_values(F.map_filter(v, lambda key, _: key == name)), F.lit(-1))


def json_string_member(v: Column, name: str) -> Column:
    """Member ``name`` of a parsed object when it is a JSON string, else NULL."""
    member = json_member(v, name)
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def json_integer_member(v: Column, name: str) -> Column:
    """Member ``name`` of a parsed object when it is a JSON integer fitting 64 bits,
    else NULL (quoted numbers, decimals, booleans and nulls all give NULL)."""
    member = json_member(v, name)
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "bigint"))
