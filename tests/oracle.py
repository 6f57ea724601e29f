"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LINE_TABLES = [
    "access_log", "text_lines", "number_lines", "score_lines", "amount_lines",
    "person_lines", "roster_lines", "lexicon", "float_chunks", "response_times", "documents",
]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LINE_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(df, sql: str, tables_dir: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
    )
