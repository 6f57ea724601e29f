"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` that never consults the session time zone.

Spark's ``timestamp_diff`` casts wall-clock times to instants in the session zone, so a gap
across a daylight-saving change would gain or lose an hour. These expressions count days and
time of day instead, which is exact for wall-clock times in any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


MILLIS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts``, as written on the wall clock."""
    t = _col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def wall_millis(ts: str | Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to ``ts``, as written on the wall clock."""
    t = _col(ts)
    millis = (F.date_part(F.lit("SECOND"), t) * 1000).cast("bigint") % 1000
    return wall_seconds(t) * 1000 + millis


def wall_time(millis: str | Column) -> Column:
    """The wall-clock time so many milliseconds after 1970-01-01 00:00:00: the reverse of ``wall_millis``."""
    of_day = F.pmod(_col(millis), F.lit(MILLIS_PER_DAY))
    seconds = (of_day / 1000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(wall_day(millis), F.lit(0), F.lit(0), seconds)


def wall_day(millis: str | Column) -> Column:
    """Whole days from 1970-01-01 to a time given as in ``wall_millis``."""
    m = _col(millis)
    return ((m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / MILLIS_PER_DAY).cast("int")


def gap_millis(start: str | Column, end: str | Column) -> Column:
    """Wall-clock milliseconds from ``start`` to ``end``."""
    return wall_millis(end) - wall_millis(start)


def gap_seconds(start: str | Column, end: str | Column) -> Column:
    """Wall-clock whole seconds from ``start`` to ``end`` (fractions of a second ignored)."""
    return wall_seconds(end) - wall_seconds(start)
