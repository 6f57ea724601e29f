"""Text operators: tokens, characters, digit removal, counts and the field-count audit.

Counting operators explode rows and aggregate with a map-side combine, so a frequent word or
character is summed inside each task before the shuffle and never sent row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import code_points, field_count, strip_cr, tokens, with_struct_columns

DIGIT_PATTERN = "\\p{Nd}"


def explode_words(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keep..., pos, word)``: one row per token occurrence, ``pos`` its 1-based index in the line."""
    return df.select(*keep, F.posexplode(tokens(F.col(col))).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    ).select(*keep, "pos", "word")


def explode_chars(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keep..., pos, ch)``: one row per code point after one trailing CR is removed."""
    return df.select(*keep, F.posexplode(code_points(strip_cr(F.col(col)))).alias("pos", "ch")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    ).select(*keep, "pos", "ch")


def drop_digit_chars(chars: DataFrame, col: str = "ch") -> DataFrame:
    """Character rows whose character is not a decimal digit of any script; positions keep their gaps."""
    return chars.where(~F.col(col).rlike(f"^{DIGIT_PATTERN}\\z"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every token, case-sensitive."""
    words = lines.select(F.explode(tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def chars_without(col: str, pattern: str) -> F.Column:
    """Code points of ``col`` after every match of ``pattern`` is removed."""
    return code_points(F.regexp_replace(F.col(col), pattern, ""))


def char_count(lines: DataFrame, col: str = "line", drop_digits: bool = False) -> DataFrame:
    """``(ch, n)``: occurrences of every code point other than CR and LF (and digits, if asked)."""
    pattern = "[\\r\\n" + (DIGIT_PATTERN if drop_digits else "") + "]"
    chars = lines.select(F.explode(chars_without(col, pattern)).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def distinct_chars(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(ch)``: every distinct code point other than CR and LF."""
    return lines.select(F.explode(chars_without(col, "[\\r\\n]")).alias("ch")).distinct()


def field_count_audit(lines: DataFrame, col: str = "line", expected: int = 3, sep: str = " ") -> DataFrame:
    """One row ``(too_long, too_short)``: lines with more, and with fewer, fields than ``expected``.

    Fields split on every ``sep`` with trailing empty fields dropped, after one trailing CR is
    removed; an empty line has one field and a line of separators none.
    """
    counted = with_struct_columns(lines, F.struct(field_count(strip_cr(F.col(col)), sep).alias("_n")), [])
    return counted.agg(
        F.count_if(F.col("_n") > expected).alias("too_long"),
        F.count_if(F.col("_n") < expected).alias("too_short"),
    )
