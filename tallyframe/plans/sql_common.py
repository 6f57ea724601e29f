"""SQL fragments shared by the SQL statements that check the jobs (DuckDB dialect)."""

from tallyframe.functions.logstamp import MONTHS
from tallyframe.functions.text import DIGIT_CHARS, DIGIT_VALUES


def month_case(expr: str) -> str:
    """SQL CASE mapping a month abbreviation (any case) to its number."""
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in MONTHS.items())
    return f"(CASE lower({expr}) {whens} END)"


def fields_sql(expr: str, sep: str) -> str:
    """SQL list of fields of ``expr`` split on ``sep`` with trailing empty fields dropped."""
    esc = sep.replace("'", "''")
    rx = {" ": " ", ",": ",", "\t": "\\t"}[sep]
    trimmed = f"regexp_replace({expr}, '(?:{rx})+$', '')"
    return (
        f"(CASE WHEN {expr} <> '' AND {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, '{esc}') END)"
    )


def strip_cr_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '\\r$', '')"


def strict_int_sql(expr: str) -> str:
    """SQL for the strict 32-bit integer rule: sign, Unicode decimal digits, nothing else."""
    return (
        f"(CASE WHEN regexp_matches({expr}, '^[+-]?\\p{{Nd}}+$') "
        f"THEN try_cast(translate({expr}, '{DIGIT_CHARS}', '{DIGIT_VALUES}') AS INTEGER) END)"
    )


def hits_sql(table: str = "access_log", dedup: bool = True) -> str:
    """SQL of the typed hits of an access-log line table."""
    src = f"(SELECT DISTINCT file, \"offset\", line FROM {table})" if dedup else table
    stamp = "f[4]"
    parts = f"string_split(substr({stamp}, 2), '/')"
    return f"""
    (WITH s AS (
        SELECT file, "offset", {fields_sql(strip_cr_sql('line'), ' ')} AS f FROM {src}
    ), p AS (
        SELECT file, "offset", f,
               regexp_matches({stamp}, '^\\[[0-9]{{2}}/[A-Za-z]{{3,4}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AS ok,
               TRY_CAST({parts}[1] AS INTEGER) AS dd,
               {month_case(f"{parts}[2]")} AS mm,
               TRY_CAST(substr({parts}[3], 1, 4) AS INTEGER) AS yy,
               TRY_CAST(substr({parts}[3], 6, 2) AS INTEGER) AS hh,
               TRY_CAST(substr({parts}[3], 9, 2) AS INTEGER) AS mi,
               TRY_CAST(substr({parts}[3], 12, 2) AS INTEGER) AS ss
        FROM s WHERE len(f) >= 7
    ), t AS (
        SELECT file, "offset", f,
               CASE WHEN ok AND mm IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
                    THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', yy, mm, dd, hh, mi, ss) AS TIMESTAMP)
               END AS ts
        FROM p
    )
    SELECT file, "offset", f[1] AS ip, ts, CAST(ts AS DATE) AS day, f[7] AS url,
           regexp_replace(regexp_replace(f[11], '^"', ''), '"$', '') AS referrer
    FROM t WHERE ts IS NOT NULL)
    """
