"""Sinks: delimited text lines and text folders split by a key's initial."""

from tallyframe.sinks.text import format_delimited, initial_bucket, write_by_initial, write_delimited

__all__ = ["format_delimited", "initial_bucket", "write_by_initial", "write_delimited"]
