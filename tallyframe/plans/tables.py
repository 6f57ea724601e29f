"""Jobs over delimited line tables: persons, rosters, numbers, scores, amounts and float vectors.

Each job reads its line table from a folder of tables; whole jobs also write their result as
text lines to a fresh folder. The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import graph, relational, roster
from tallyframe.plans.output import output_folder, written_report
from tallyframe.plans.sql_common import fields_sql, strict_int_sql, strip_cr_sql
from tallyframe.session import materialize, table_path
from tallyframe.sinks.text import write_delimited
from tallyframe.sources.delimited import field, integer_lines, non_integer_lines, read_delimited, with_fields
from tallyframe.sources.lines import distinct_lines, read_line_table, tag_by_file_name


# ---- persons -----------------------------------------------------------------------------

def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, name, parent_id)`` of person lines with at least two fields."""
    f = with_fields(read_line_table(spark, tables_dir, "person_lines"))
    return f.where(F.size("_f") >= 2).select(
        field(0).alias("id"), field(1).alias("name"), field(2).alias("parent_id")
    )


PERSONS_SQL = f"""
(SELECT f[1] AS id, f[2] AS name, f[3] AS parent_id FROM (
    SELECT {fields_sql(strip_cr_sql('line'), ',')} AS f
    FROM (SELECT DISTINCT file, "offset", line FROM person_lines)
) WHERE len(f) >= 2)
"""


def person_parent(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: each person with their parent's name, by a one-hop self-join; the names are written as text."""
    return written_report(graph.parent_pairs(persons(spark, tables_dir)), spark, "person_parent", out, ["child_name", "parent_name"])


PERSON_PARENT_SQL = f"""
SELECT c.id AS child_id, c.name AS child_name, c.parent_id AS parent_id, p.name AS parent_name
FROM {PERSONS_SQL} c JOIN {PERSONS_SQL} p ON c.parent_id = p.id
"""


def person_grandparent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person with each grandparent, following two parent links."""
    return graph.grandparent_pairs(persons(spark, tables_dir))


PERSON_GRANDPARENT_SQL = f"""
SELECT c.id AS child_id, c.name AS child_name, g.id AS grandparent_id, g.name AS grandparent_name
FROM {PERSONS_SQL} c JOIN {PERSONS_SQL} p ON c.parent_id = p.id JOIN {PERSONS_SQL} g ON p.parent_id = g.id
"""


def person_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every person, at the smallest number of links."""
    return graph.ancestors(persons(spark, tables_dir)).select(
        "id", "ancestor_id", F.col("depth").cast("int").alias("depth")
    )


PERSON_ANCESTORS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT c.id AS id, c.parent_id AS parent
    FROM {PERSONS_SQL} c WHERE c.parent_id IN (SELECT id FROM {PERSONS_SQL})
), walk(id, ancestor_id, depth) USING KEY (id, ancestor_id) AS (
    SELECT id, parent, 1 FROM links
    UNION
    SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.ancestor_id
    LEFT JOIN recurring.walk seen ON seen.id = w.id AND seen.ancestor_id = l.parent
    WHERE seen.id IS NULL
)
SELECT id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY id, ancestor_id
"""


def hierarchy_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose parent links lead back to themselves, with the shortest loop length."""
    return graph.loops(person_ancestors(spark, tables_dir))


HIERARCHY_LOOPS_SQL = f"""
SELECT id, depth AS loop_length FROM ({PERSON_ANCESTORS_SQL}) WHERE id = ancestor_id
"""


# ---- roster ------------------------------------------------------------------------------

ROSTER_RULES = [("students", "student"), ("teachers", "teacher")]


def roster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_by_file_name(distinct_lines(read_line_table(spark, tables_dir, "roster_lines")), ROSTER_RULES)


def roster_tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student and teacher files in one scan, every line tagged by its file name."""
    return roster_lines(spark, tables_dir)


ROSTER_TAGGED_LINES_SQL = """
SELECT file, "offset", line,
       CASE WHEN regexp_extract(file, '[^/]*$') LIKE 'students%' THEN 'student'
            WHEN regexp_extract(file, '[^/]*$') LIKE 'teachers%' THEN 'teacher' END AS tag
FROM (SELECT DISTINCT file, "offset", line FROM roster_lines)
"""


def students_and_teachers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    tagged = with_fields(roster_lines(spark, tables_dir))
    students = tagged.where((F.col("tag") == "student") & (F.size("_f") >= 3)).select(
        field(0).alias("student_id"), field(1).alias("student_name"), field(2).alias("teacher_id")
    )
    teachers = tagged.where((F.col("tag") == "teacher") & (F.size("_f") >= 2)).select(
        field(0).alias("teacher_id"), field(1).alias("teacher_name")
    )
    return students, teachers


def student_teacher(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: students joined to their teachers on teacher id as exact text; the names are written as text."""
    s, t = students_and_teachers(spark, tables_dir)
    joined = relational.join_tables(
        s, t, "teacher_id", "teacher_id", [s["student_id"], s["student_name"], s["teacher_id"], t["teacher_name"]]
    )
    return written_report(joined, spark, "student_teacher", out, ["student_name", "teacher_name"])


_ROSTER_FIELDS_SQL = f"""
(SELECT regexp_extract(file, '[^/]*$') AS fname, {fields_sql(strip_cr_sql('line'), ',')} AS f
 FROM (SELECT DISTINCT file, "offset", line FROM roster_lines))
"""
STUDENTS_SQL = f"""
(SELECT f[1] AS student_id, f[2] AS student_name, f[3] AS teacher_id
 FROM {_ROSTER_FIELDS_SQL} WHERE fname LIKE 'students%' AND len(f) >= 3)
"""
TEACHERS_SQL = f"""
(SELECT f[1] AS teacher_id, f[2] AS teacher_name
 FROM {_ROSTER_FIELDS_SQL} WHERE fname LIKE 'teachers%' AND len(f) >= 2)
"""

STUDENT_TEACHER_SQL = f"""
SELECT s.student_id, s.student_name, s.teacher_id, t.teacher_name
FROM {STUDENTS_SQL} s JOIN {TEACHERS_SQL} t ON s.teacher_id = t.teacher_id
"""


def students_per_teacher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per teacher id, teachers without students included with 0."""
    s, t = students_and_teachers(spark, tables_dir)
    counts = s.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("students"))
    ids = t.select("teacher_id").distinct()
    return ids.join(counts, "teacher_id", "left").select(
        "teacher_id", F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students")
    )


STUDENTS_PER_TEACHER_SQL = f"""
SELECT t.teacher_id, CAST(coalesce(c.n, 0) AS BIGINT) AS students
FROM (SELECT DISTINCT teacher_id FROM {TEACHERS_SQL}) t
LEFT JOIN (SELECT teacher_id, count(*) AS n FROM {STUDENTS_SQL} GROUP BY teacher_id) c USING (teacher_id)
"""


def roster_check(spark: SparkSession, tables_dir: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Whole job: every fault of the student and teacher files, ``(file, offset, fault, line)``, written as text.

    With ``strict``, a fault makes the job fail before it writes anything, naming file and offset.
    """
    folder = output_folder(spark, "roster_check", out)
    faults = materialize(roster.roster_faults(with_fields(roster_lines(spark, tables_dir))), "roster_faults")
    found = faults.limit(1).collect() if strict else []
    if found:
        raise ValueError(f"bad line in {found[0]['file']} at offset {found[0]['offset']}: {found[0]['fault']}")
    write_delimited(faults, folder)
    return faults


ROSTER_CHECK_SQL = f"""
WITH r AS (
    SELECT file, "offset", line, {fields_sql(strip_cr_sql('line'), ',')} AS f, regexp_extract(file, '[^/]*$') LIKE 'students%' AS student
    FROM (SELECT DISTINCT file, "offset", line FROM roster_lines) WHERE regexp_matches(file, '(^|/)(students|teachers)[^/]*$')
), k AS (SELECT *, len(f) >= CASE WHEN student THEN 3 ELSE 2 END AS enough FROM r)
SELECT file, "offset", 'fields' AS fault, line FROM k WHERE NOT enough
UNION ALL SELECT file, "offset", 'teacher', line FROM k WHERE enough AND student AND f[3] NOT IN (SELECT f[1] FROM k WHERE enough AND NOT student)
UNION ALL SELECT file, "offset", 'repeated', line FROM (SELECT *, count(*) OVER (PARTITION BY student, f[1]) AS n FROM k WHERE enough) WHERE n > 1
"""


# ---- numbers -----------------------------------------------------------------------------

def numbers(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return integer_lines(read_line_table(spark, tables_dir, "number_lines"), strict)


NUMBERS_SQL = f"""
(SELECT v AS value FROM (
    SELECT {strict_int_sql(strip_cr_sql('line'))} AS v FROM (SELECT DISTINCT file, "offset", line FROM number_lines)
) WHERE v IS NOT NULL)
"""


def numbers_above_threshold(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: integer lines strictly above 3, duplicates kept, written one per line."""
    return written_report(relational.filter_above(numbers(spark, tables_dir), "value", 3), spark, "numbers_above_threshold", out)


NUMBERS_ABOVE_THRESHOLD_SQL = f"SELECT value FROM {NUMBERS_SQL} WHERE value > 3"


def numbers_sorted(spark: SparkSession, tables_dir: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Whole job: all integer lines in ascending numeric order across the output, written as text.

    Other lines are skipped; with ``strict`` they make the job fail instead.
    """
    folder = output_folder(spark, "numbers_sorted", out)
    values = materialize(numbers(spark, tables_dir, strict), "numbers")
    write_delimited(relational.sort_values(values, "value"), folder)
    return relational.sort_values(values, "value")


NUMBERS_SORTED_SQL = f"SELECT value FROM {NUMBERS_SQL} ORDER BY value"


def top3_distinct_numbers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The three largest distinct integers, in rank order; lines that are not integers are
    skipped and logged to a text folder with their file and offset."""
    lines = read_line_table(spark, tables_dir, "number_lines")
    written_report(non_integer_lines(lines), spark, "top3_distinct_numbers_skipped", out)
    return relational.top_k_distinct(integer_lines(lines), "value", 3)


TOP3_DISTINCT_NUMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank, value
FROM (SELECT DISTINCT value FROM {NUMBERS_SQL}) ORDER BY value DESC LIMIT 3
"""


# ---- scores ------------------------------------------------------------------------------

def score_rows(spark: SparkSession, tables_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    lines = read_line_table(spark, tables_dir, "score_lines")
    return read_delimited(lines, ["name", "subject", "score"], int_fields=["score"], strict=strict)


def delimited_score_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed score rows; the rejected lines are written to a quarantine folder as text."""
    rows, rejected = score_rows(spark, tables_dir)
    written_report(rejected, spark, "score_quarantine", out)
    return rows


SCORE_ROWS_SQL = f"""
(SELECT file, "offset", f[1] AS name, f[2] AS subject, {strict_int_sql('f[3]')} AS score FROM (
    SELECT file, "offset", {fields_sql(strip_cr_sql('line'), ',')} AS f
    FROM (SELECT DISTINCT file, "offset", line FROM score_lines)
) WHERE len(f) >= 3 AND {strict_int_sql('f[3]')} IS NOT NULL)
"""
DELIMITED_SCORE_ROWS_SQL = f"SELECT * FROM {SCORE_ROWS_SQL}"


def score_list_and_total(spark: SparkSession, tables_dir: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Whole job: each name's scores in entry order and their total, written as text.

    Lines without a score are skipped; with ``strict`` they make the job fail instead.
    """
    rows, _ = score_rows(spark, tables_dir, strict)
    return written_report(relational.group_list_sum(rows, "name", "score", ["file", "offset"]), spark, "score_list_and_total", out)


SCORE_LIST_AND_TOTAL_SQL = f"""
SELECT name, list(score ORDER BY file, "offset") AS scores, CAST(sum(score) AS BIGINT) AS total
FROM {SCORE_ROWS_SQL} GROUP BY name
"""


def subject_rankings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: each student's average and rank in every subject, written as text."""
    rows = score_rows(spark, tables_dir)[0].withColumn("subject", F.lower("subject"))
    ranked = relational.rank_by_average(rows, "subject", "name", "score", "scores", "students")
    return written_report(ranked, spark, "subject_rankings", out)


SUBJECT_RANKINGS_SQL = f"""
WITH a AS (SELECT lower(subject) AS subject, name, count(*) AS scores, sum(score) AS total FROM {SCORE_ROWS_SQL} GROUP BY ALL)
SELECT subject, name, scores, total / scores AS average,
       1 + (SELECT count(*) FROM a b WHERE b.subject = a.subject AND b.total * a.scores > a.total * b.scores) AS rank,
       count(*) OVER (PARTITION BY subject) AS students
FROM a
"""


# ---- amounts -----------------------------------------------------------------------------

def amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = read_delimited(read_line_table(spark, tables_dir, "amount_lines"), ["key", "amount"], int_fields=["amount"])
    return rows


AMOUNT_ROWS_SQL = f"""
(SELECT f[1] AS key, {strict_int_sql('f[2]')} AS amount FROM (
    SELECT {fields_sql(strip_cr_sql('line'), ',')} AS f FROM (SELECT DISTINCT file, "offset", line FROM amount_lines)
) WHERE len(f) >= 2 AND {strict_int_sql('f[2]')} IS NOT NULL)
"""


def chained_filter_sum(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    cap: int = 10000,
    below: int = 100,
    key_len_below: int = 3,
) -> DataFrame:
    """Whole job: amounts at most ``cap``, then below ``below``, summed per key; keys whose
    trimmed length is under ``key_len_below`` kept, shown untrimmed; written as text."""
    sums = relational.chained_filter_sum(amount_rows(spark, tables_dir), "key", "amount", cap, below, key_len_below)
    return written_report(sums, spark, "chained_filter_sum", out)


CHAINED_FILTER_SUM_SQL = f"""
SELECT key, CAST(sum(amount) AS BIGINT) AS total FROM {AMOUNT_ROWS_SQL}
WHERE amount <= 10000 AND amount < 100 GROUP BY key
HAVING length(regexp_replace(key, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) < 3
"""


def key_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amounts and accepted lines per exact key."""
    return relational.sum_by_key(amount_rows(spark, tables_dir), ["key"], "amount")


KEY_AMOUNT_TOTALS_SQL = f"""
SELECT key, CAST(sum(amount) AS BIGINT) AS total, count(*) AS lines FROM {AMOUNT_ROWS_SQL} GROUP BY key
"""


# ---- float vectors -----------------------------------------------------------------------

def float_chunks_global_max(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: the largest element of all float chunks (NaN counts largest) and the largest
    number; the former is written as one text line."""
    chunks = spark.read.parquet(table_path(tables_dir, "float_chunks"))
    return written_report(relational.global_max(chunks, "values"), spark, "float_chunks_global_max", out, ["max_value"])


FLOAT_CHUNKS_GLOBAL_MAX_SQL = """
SELECT CAST(max(v) AS FLOAT) AS max_value, CAST(max(v) FILTER (WHERE NOT isnan(v)) AS FLOAT) AS max_number
FROM (SELECT unnest("values") AS v FROM float_chunks)
"""

