"""nginx access logs: raw lines to typed hits, and the lines the parser rejects.

A line is split on every single space, with trailing empty fields dropped. Field 0 is the
client address, field 3 the bracketed stamp, field 6 the URL and field 10 the quoted referrer.
Lines with under 7 fields are rejected as ``fields``; lines whose stamp is not a real date and
time are rejected as ``timestamp``. The UTC offset is ignored: ``ts`` is the wall-clock time as
written and ``day`` its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.logstamp import parse_stamp, unquote
from tallyframe.functions.text import bind, split_fields, strip_cr, with_struct_columns
from tallyframe.sources.lines import distinct_lines

HIT_COLUMNS = ["file", "offset", "ip", "ts", "day", "url", "referrer"]
HIT_SCHEMA = (
    "file STRING, offset BIGINT, ip STRING, ts TIMESTAMP_NTZ, day DATE, url STRING, referrer STRING"
)
MIN_FIELDS = 7
# The three digits after the quoted request, whatever spaces the request holds.
STATUS_PATTERN = r'^[^"]*"[^"]*" ([0-9]{3})(?: |$)'


def _parsed(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with ``_n`` (field count), ``ip``, ``ts``, ``url`` and ``referrer``, each line split once.

    Of ``keep``, ``status`` is cut from the line; the others are columns of ``lines``.
    """
    status = F.nullif(F.regexp_extract("line", STATUS_PATTERN, 1), F.lit("")).alias("status")

    def record(f):
        return F.struct(
            F.size(f).alias("_n"),
            F.get(f, 0).alias("ip"),
            parse_stamp(F.get(f, 3)).alias("ts"),
            F.get(f, 6).alias("url"),
            unquote(F.get(f, 10)).alias("referrer"),
            *([status] if "status" in keep else []),
        )

    rec = bind(split_fields(strip_cr(F.col("line")), " "), record)
    return with_struct_columns(lines, rec, ["file", "offset", "line", *(k for k in keep if k not in ("status", "line"))])


def parse_access_log(lines: DataFrame, dedup: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed hits ``(file, offset, ip, ts, day, url, referrer)`` of an access-log line table.

    With ``dedup`` each ``(file, offset)`` gives at most one hit; the duplicates are removed
    after parsing, so the shuffle carries the narrow parsed columns rather than whole lines.
    Reports that only count distinct values may pass ``dedup=False`` and skip that shuffle.
    Columns named in ``keep`` are carried along: columns of ``lines``, or ``status`` (null without one).
    """
    p = _parsed(lines, keep).where((F.col("_n") >= MIN_FIELDS) & F.col("ts").isNotNull())
    hits = p.select("file", "offset", "ip", "ts", F.col("ts").cast("date").alias("day"), "url", "referrer", *keep)
    return distinct_lines(hits) if dedup else hits


def bad_access_lines(lines: DataFrame) -> DataFrame:
    """The lines ``parse_access_log`` drops, once per ``(file, offset)``, with the reason.

    ``reason`` is ``fields`` for lines with under 7 fields (empty and blank lines included)
    and ``timestamp`` for lines whose stamp field is not a real date and time.
    """
    p = _parsed(lines).where((F.col("_n") < MIN_FIELDS) | F.col("ts").isNull())
    bad = p.select(
        "file",
        "offset",
        "line",
        F.when(F.col("_n") < MIN_FIELDS, F.lit("fields")).otherwise(F.lit("timestamp")).alias("reason"),
    )
    return distinct_lines(bad)


def classify_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse outcome: ``status`` is ``parsed``, ``fields`` or ``timestamp``."""
    p = _parsed(lines)
    return p.select(
        "file",
        "offset",
        "line",
        F.when(F.col("_n") < MIN_FIELDS, F.lit("fields"))
        .when(F.col("ts").isNull(), F.lit("timestamp"))
        .otherwise(F.lit("parsed"))
        .alias("status"),
    )
