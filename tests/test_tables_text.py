import pytest

from tallyframe.plans import tables, text
from tests.oracle import same_rows

CASES = [
    ("person_parent", tables.person_parent, tables.PERSON_PARENT_SQL),
    ("person_grandparent", tables.person_grandparent, tables.PERSON_GRANDPARENT_SQL),
    ("person_ancestors", tables.person_ancestors, tables.PERSON_ANCESTORS_SQL),
    ("hierarchy_loops", tables.hierarchy_loops, tables.HIERARCHY_LOOPS_SQL),
    ("roster_tagged_lines", tables.roster_tagged_lines, tables.ROSTER_TAGGED_LINES_SQL),
    ("student_teacher", tables.student_teacher, tables.STUDENT_TEACHER_SQL),
    ("students_per_teacher", tables.students_per_teacher, tables.STUDENTS_PER_TEACHER_SQL),
    ("numbers_above_threshold", tables.numbers_above_threshold, tables.NUMBERS_ABOVE_THRESHOLD_SQL),
    ("numbers_sorted", tables.numbers_sorted, tables.NUMBERS_SORTED_SQL),
    ("top3_distinct_numbers", tables.top3_distinct_numbers, tables.TOP3_DISTINCT_NUMBERS_SQL),
    ("delimited_score_rows", tables.delimited_score_rows, tables.DELIMITED_SCORE_ROWS_SQL),
    ("score_list_and_total", tables.score_list_and_total, tables.SCORE_LIST_AND_TOTAL_SQL),
    ("chained_filter_sum", tables.chained_filter_sum, tables.CHAINED_FILTER_SUM_SQL),
    ("key_amount_totals", tables.key_amount_totals, tables.KEY_AMOUNT_TOTALS_SQL),
    ("float_chunks_global_max", tables.float_chunks_global_max, tables.FLOAT_CHUNKS_GLOBAL_MAX_SQL),
    ("distinct_lines", text.distinct_text_lines, text.DISTINCT_LINES_SQL),
    ("distinct_characters", text.distinct_characters, text.DISTINCT_CHARACTERS_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("word_count_by_initial", text.word_count_by_initial, text.WORD_COUNT_BY_INITIAL_SQL),
    ("word_lexicon_lookup", text.word_lexicon_lookup, text.WORD_LEXICON_LOOKUP_SQL),
    ("char_count", text.char_count, text.CHAR_COUNT_SQL),
    ("nondigit_char_count", text.nondigit_char_count, text.NONDIGIT_CHAR_COUNT_SQL),
    ("merged_nondigit_char_count", text.merged_nondigit_char_count, text.MERGED_NONDIGIT_CHAR_COUNT_SQL),
    ("field_count_audit", text.field_count_audit, text.FIELD_COUNT_AUDIT_SQL),
    ("word_tokens", text.word_tokens, text.WORD_TOKENS_SQL),
    ("char_tokens", text.char_tokens, text.CHAR_TOKENS_SQL),
    ("nondigit_chars", text.nondigit_chars, text.NONDIGIT_CHARS_SQL),
    ("text_sources_union", text.text_sources_union, text.TEXT_SOURCES_UNION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql):
    for tables_dir in (sf001, odd):
        same_rows(job(spark, tables_dir), sql, tables_dir)


def test_numbers_sorted_output_order(spark, sf001):
    values = [r.value for r in tables.numbers_sorted(spark, sf001).collect()]
    assert values == sorted(values) and len(values) > 100


def test_top3_rank_order(spark, sf001):
    rows = tables.top3_distinct_numbers(spark, sf001).collect()
    assert [r.rank for r in rows] == [1, 2, 3]
    assert rows[0].value > rows[1].value > rows[2].value


def test_word_count_by_initial_folders(spark, sf001):
    import glob
    import os

    from tallyframe.session import work_dir

    before = set(glob.glob(f"{work_dir(spark)}/word_count_by_initial-*"))
    rows = text.word_count_by_initial(spark, sf001).collect()
    (out,) = set(glob.glob(f"{work_dir(spark)}/word_count_by_initial-*")) - before
    folders = sorted(d for d in os.listdir(out) if d.startswith("bucket="))
    assert set(folders) <= {f"bucket={c}" for c in "abcdefghijklmnopqrstuvwxyz"} | {"bucket=other"}
    written = spark.read.text(out).collect()
    assert len(written) == len(rows)
    by_bucket = {(r.bucket, f"{r.word},{r.n}") for r in rows}
    assert {(r.bucket, r.value) for r in written} == by_bucket


def test_skipped_number_lines_are_logged(spark, sf001):
    import glob

    from tallyframe.session import work_dir

    before = set(glob.glob(f"{work_dir(spark)}/top3_distinct_numbers_skipped-*"))
    tables.top3_distinct_numbers(spark, sf001)
    (out,) = set(glob.glob(f"{work_dir(spark)}/top3_distinct_numbers_skipped-*")) - before
    logged = spark.read.option("lineSep", "\n").text(out).count()
    sql = f'SELECT count(*) FROM (SELECT DISTINCT file, "offset", line FROM number_lines) WHERE {tables.strict_int_sql(tables.strip_cr_sql("line"))} IS NULL'
    from tests.oracle import duckdb_rows

    assert logged == duckdb_rows(sql, sf001)[1][0][0] > 0
