"""Operators on small made-up inputs with known answers, including odd rows."""

import math

from pyspark.sql import functions as F

from tallyframe.functions.text import field_count, strict_int
from tallyframe.operators import quality, relational, text
from tallyframe.sources.vectors import random_vectors


def _ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value int")


def test_filter_sort_topk_distinct(spark):
    edge = _ints(spark, [12, 9, 12, 3, -5, 21])
    assert sorted(r.value for r in relational.filter_above(edge, "value", 3).collect()) == [9, 12, 12, 21]
    assert [r.value for r in relational.sort_values(edge, "value").collect()] == [-5, 3, 9, 12, 12, 21]
    assert [(r.rank, r.value) for r in relational.top_k_distinct(edge, "value", 3).collect()] == [(1, 21), (2, 12), (3, 9)]
    assert sorted(r.value for r in relational.distinct_rows(edge).collect()) == [-5, 3, 9, 12, 21]


def test_strict_int_rule(spark):
    # Made-up lines covering each accepted and rejected form.
    cases = {
        "7": 7, "+7": 7, "-0005": -5, "٣": 3, "１２": 12, "2147483647": 2147483647,
        "2147483648": None, " 7": None, "7.5": None, "1e3": None, "x": None, "": None, "--4": None, "0x1F": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", strict_int("s").alias("v")).collect()}
    assert got == cases


def test_field_counts_and_audit(spark):
    lines = ["a b c", "a b c  ", "a  b", "a b", "", "   ", "a b c d", " a b c"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.n for r in df.select(field_count("line", " ").alias("n")).collect()] == [3, 3, 3, 2, 1, 0, 4, 4]
    audit = text.field_count_audit(df).first()
    assert (audit.too_long, audit.too_short) == (2, 3)
    assert quality.drop_malformed(df, min_fields=3).count() == 5


def test_drop_malformed_int_fields(spark):
    df = spark.createDataFrame([("k,7",), ("k,",), ("k,,x",), ("k,7.5",), ("k,99999999999",), ("k",)], "line string")
    kept = [r.line for r in quality.drop_malformed(df, min_fields=2, sep=",", int_fields=[1]).collect()]
    assert kept == ["k,7"]


def test_chained_filter_sum(spark):
    rows = [("a", 99), ("a", 1), ("a", 100), ("ab", -4), ("ab", 10001), ("abc", 5), ("z", 10000), (" ab ", 7)]
    df = spark.createDataFrame(rows, "key string, amount int")
    got = {r.key: r.total for r in relational.chained_filter_sum(df, "key", "amount").collect()}
    assert got == {"a": 100, "ab": -4, " ab ": 7}


def test_group_list_sum_wide_total(spark):
    df = spark.createDataFrame([("Zhang3", 60, 1), ("Zhang3", 78, 2), ("Li4", 50, 3), ("Li4", 18, 4), ("X", 2147483647, 5), ("X", 1, 6)], "name string, score int, seq int")
    got = {r.name: (r.scores, r.total) for r in relational.group_list_sum(df, "name", "score", ["seq"]).collect()}
    assert got == {"Zhang3": ([60, 78], 138), "Li4": ([50, 18], 68), "X": ([2147483647, 1], 2147483648)}


def test_global_max_nan_and_empty(spark):
    df = spark.createDataFrame([(0, [0.25, 0.75]), (2, [-1.0, -0.5]), (4, [])], "start long, values array<float>")
    r = relational.global_max(df, "values").first()
    assert (r.max_value, r.max_number) == (0.75, 0.75)
    nan = spark.createDataFrame([(0, [0.5, float("nan")]), (2, [])], "start long, values array<float>")
    r = relational.global_max(nan, "values").first()
    assert math.isnan(r.max_value) and r.max_number == 0.5
    empty = spark.createDataFrame([(0, [])], "start long, values array<float>")
    r = relational.global_max(empty, "values").first()
    assert r.max_value is None and r.max_number is None


def test_text_counts(spark):
    x = spark.createDataFrame([("Ab ab  1b",), ("",), ("ab\té",)], "line string")
    assert {r.word: r.n for r in text.word_count(x).collect()} == {"Ab": 1, "ab": 2, "1b": 1, "é": 1}
    chars = {r.ch: r.n for r in text.char_count(x).collect()}
    assert chars == {"A": 1, "a": 2, "b": 4, "1": 1, "é": 1, " ": 3, "\t": 1}
    nd = {r.ch: r.n for r in text.char_count(x, drop_digits=True).collect()}
    assert "1" not in nd and nd["b"] == 4
    emoji = spark.createDataFrame([("a\U0001F600e\u0301",)], "line string")
    assert [r.ch for r in text.explode_chars(emoji).orderBy("pos").collect()] == ["a", "\U0001F600", "e", "\u0301"]


def test_random_vectors_layout(spark):
    rows = sorted(random_vectors(spark, n=10, chunks=3).collect())
    assert [r.start for r in rows] == [0, 3, 6]
    assert [len(r.values) for r in rows] == [3, 3, 4]
    assert all(0.0 <= v < 1.0 for r in rows for v in r.values)
    again = sorted(random_vectors(spark, n=10, chunks=3).repartition(5).collect())
    assert again == rows
    whole = random_vectors(spark, n=1000, chunks=7)
    assert whole.select(F.sum(F.size("values"))).first()[0] == 1000


def test_top_k_distinct_with_heavy_repeats(spark):
    # Made-up input: the largest value repeated far more than k times in every partition.
    values = [100] * 5000 + [7, 99, 98, 98, 1, None] * 50
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(6)
    got = [(r.rank, r.value) for r in relational.top_k_distinct(df, "value", 3).collect()]
    assert got == [(1, 100), (2, 99), (3, 98)]
    few = spark.createDataFrame([(5,), (5,)], "value int")
    assert [(r.rank, r.value) for r in relational.top_k_distinct(few, "value", 3).collect()] == [(1, 5)]


def test_read_text_files_and_tags(spark, tmp_path):
    from tallyframe.sources.lines import read_text_files, tag_by_file_name

    # Made-up files in two folders, read back through one glob.
    (tmp_path / "x").mkdir()
    (tmp_path / "y").mkdir()
    (tmp_path / "x" / "students-01.csv").write_text("1,zhang,2\n3,li,2\n")
    (tmp_path / "y" / "teachers.csv").write_text("2,zhao\n")
    lines = read_text_files(spark, str(tmp_path / "*" / "*.csv"))
    tagged = tag_by_file_name(lines, [("students", "student"), ("teachers", "teacher")])
    got = sorted((r.line, r.tag) for r in tagged.collect())
    assert got == [("1,zhang,2", "student"), ("2,zhao", "teacher"), ("3,li,2", "student")]
    assert all(r.file.endswith(".csv") for r in lines.collect())
