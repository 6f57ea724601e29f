"""Column expressions shared by the operators: line cleanup, splitting, integers and log stamps."""

from tallyframe.functions.text import (
    DIGIT_CHARS,
    DIGIT_VALUES,
    ascii_digits,
    code_points,
    field_count,
    split_fields,
    strict_int,
    strip_cr,
    tokens,
)
from tallyframe.functions.logstamp import MONTHS, parse_stamp, unquote

__all__ = [
    "DIGIT_CHARS",
    "DIGIT_VALUES",
    "MONTHS",
    "ascii_digits",
    "code_points",
    "field_count",
    "parse_stamp",
    "split_fields",
    "strict_int",
    "strip_cr",
    "tokens",
    "unquote",
]
