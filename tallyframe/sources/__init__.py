"""Sources: line tables, raw text files, nginx access logs, delimited lines and float vectors."""

from tallyframe.sources.access_log import bad_access_lines, classify_access_lines, parse_access_log
from tallyframe.sources.delimited import integer_lines, non_integer_lines, read_delimited
from tallyframe.sources.lines import (
    distinct_lines,
    read_line_table,
    read_text_files,
    spread,
    tag_by_file_name,
)
from tallyframe.sources.vectors import random_vectors

__all__ = [
    "bad_access_lines",
    "classify_access_lines",
    "distinct_lines",
    "integer_lines",
    "non_integer_lines",
    "parse_access_log",
    "random_vectors",
    "read_delimited",
    "read_line_table",
    "read_text_files",
    "spread",
    "tag_by_file_name",
]
