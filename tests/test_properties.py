"""Generated strings: the Spark expressions must agree with plain-Python statements of each rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.functions.text import code_points, split_fields, strict_int, tokens

# Made-up alphabet mixing separators, signs, ASCII and other-script digits, letters and emoji.
ALPHABET = list(" ,\t\r\f\n+-.xXe0123456789") + ["٣", "７", " ", "é", "é", "\U0001F600", "ß"]
texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=14).map("".join), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict(s: str):
    if not re.fullmatch(r"[+-]?\d+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def _rows(spark, values, exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r for r in df.select("i", *exprs).orderBy("i").collect()]


@SETTINGS
@given(values=texts)
def test_split_matches_java_rule(spark, values):
    rows = _rows(spark, values, [split_fields("s", " ").alias("sp"), split_fields("s", ",").alias("sc")])
    for v, r in zip(values, rows):
        assert r.sp == java_split(v, " "), v
        assert r.sc == java_split(v, ","), v


@SETTINGS
@given(values=texts)
def test_strict_int_matches_rule(spark, values):
    rows = _rows(spark, values, [strict_int("s").alias("n")])
    for v, r in zip(values, rows):
        assert r.n == strict(v), v


@SETTINGS
@given(values=texts)
def test_tokens_and_code_points(spark, values):
    rows = _rows(spark, values, [tokens("s").alias("t"), code_points("s").alias("c")])
    for v, r in zip(values, rows):
        assert r.t == re.findall(r"[^ \t\n\r\f]+", v), v
        assert r.c == list(v), v


MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def python_stamp(field: str):
    import datetime as dt

    m = re.fullmatch(r"\[([0-9]{2})/([A-Za-z]{3,4})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})", field)
    if not m:
        return None
    name = m.group(2).lower()
    month = 9 if name == "sept" else (MONTH_NAMES.index(name) + 1 if name in MONTH_NAMES else None)
    if month is None:
        return None
    day, year, hour, minute, second = (int(m.group(i)) for i in (1, 3, 4, 5, 6))
    try:
        return dt.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None


# Made-up stamp fields: real and impossible dates, month names in any case, odd shapes.
stamps = st.builds(
    lambda d, mon, case, y, h, mi, s, shape: shape.format(
        d=f"{d:02d}", m=(mon.upper() if case == 0 else mon.title() if case == 1 else mon), y=y,
        h=f"{h:02d}", mi=f"{mi:02d}", s=f"{s:02d}",
    ),
    st.integers(0, 33),
    st.sampled_from(MONTH_NAMES + ["sept", "june", "xyz"]),
    st.integers(0, 2),
    st.sampled_from([2023, 2024, 1900, 2000]),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["[{d}/{m}/{y}:{h}:{mi}:{s}", "{d}/{m}/{y}:{h}:{mi}:{s}", "[{d}/{m}/{y}:{h}:{mi}", "[{d}/{m}/{y}:{h}:{mi}:{s}]"]),
)


@SETTINGS
@given(values=st.lists(stamps, min_size=1, max_size=80))
def test_stamp_parse_matches_calendar(spark, values):
    from tallyframe.functions.logstamp import parse_stamp
    from pyspark.sql import functions as F

    rows = _rows(spark, values, [parse_stamp(F.col("s")).alias("ts")])
    for v, r in zip(values, rows):
        assert r.ts == python_stamp(v), v
