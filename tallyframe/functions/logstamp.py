"""nginx time stamps and quoted fields.

A stamp field reads ``[dd/Mon/yyyy:HH:mm:ss``; the UTC offset is a separate field and is not
used, so times stay wall-clock times as written and are typed ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import bind

# English month abbreviations, matched case-insensitively; "sept" is accepted for September.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}

STAMP_PATTERN = (
    "^\\[[0-9]{2}/[A-Za-z]{3,4}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
)


def _month_number(name: Column) -> Column:
    months = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    return F.try_element_at(months, F.lower(name))


def parse_stamp(field: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of a ``[dd/Mon/yyyy:HH:mm:ss`` field; NULL unless a real time."""

    def from_parts(parts: Column) -> Column:
        def part(i: int) -> Column:
            return F.get(parts, i).cast("int")

        hour, minute, second = part(3), part(4), part(5)
        ts = F.try_make_timestamp_ntz(part(2), _month_number(F.get(parts, 1)), part(0), hour, minute, second)
        return F.when((hour < 24) & (minute < 60) & (second < 60), ts)

    valid = F.coalesce(field.rlike(STAMP_PATTERN), F.lit(False))
    return F.when(valid, bind(F.split(F.substring(field, 2, 32), "[/:]", -1), from_parts))


def unquote(field: Column) -> Column:
    """Drop one leading and one trailing double quote."""
    return F.regexp_replace(F.regexp_replace(field, '^"', ""), '"\\z', "")
