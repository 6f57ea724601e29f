"""Jobs over the text corpus: distinct lines, tokens, characters, counts and the field audit.

The corpus is the ``text_lines`` line table, with files under ``corpus/src_a/`` and
``corpus/src_b/``. The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_cr
from tallyframe.operators import relational
from tallyframe.operators import text as ops
from tallyframe.operators import keywords
from tallyframe.operators.word_index import read_word_index, write_word_index
from tallyframe.plans.sql_common import fields_sql, strip_cr_sql
from tallyframe.plans.output import output_folder, written_report
from tallyframe.session import materialize, table_path
from tallyframe.sinks.text import initial_bucket, write_by_initial
from tallyframe.sources.lines import distinct_lines, read_line_table

SOURCES = {"src_a": "corpus/src_a/", "src_b": "corpus/src_b/"}


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of the whole corpus."""
    return distinct_lines(read_line_table(spark, tables_dir, "text_lines"))


def source_lines(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Distinct lines of one source folder."""
    lines = read_line_table(spark, tables_dir, "text_lines")
    return distinct_lines(lines.where(F.col("file").contains(SOURCES[source])))


LINES_SQL = '(SELECT DISTINCT file, "offset", line FROM text_lines)'
TOKENS_SQL = f"""
(SELECT file, "offset", CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word FROM (
    SELECT file, "offset", list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS t
    FROM {LINES_SQL}))
"""
CHARS_SQL = f"""
(SELECT file, "offset", CAST(generate_subscripts(c, 1) AS INTEGER) AS pos, unnest(c) AS ch FROM (
    SELECT file, "offset", list_filter(string_split({strip_cr_sql('line')}, ''), lambda x: x <> '') AS c
    FROM {LINES_SQL}))
"""


def distinct_text_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: every distinct line text once (one trailing CR removed), written as text."""
    lines = read_line_table(spark, tables_dir, "text_lines")
    return written_report(lines.select(strip_cr(F.col("line")).alias("line")).distinct(), spark, "distinct_lines", out)


DISTINCT_LINES_SQL = f"SELECT DISTINCT {strip_cr_sql('line')} AS line FROM text_lines"


def distinct_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct code point of the corpus, except CR and LF."""
    return ops.distinct_chars(read_line_table(spark, tables_dir, "text_lines"))


DISTINCT_CHARACTERS_SQL = """
SELECT DISTINCT ch FROM (SELECT unnest(string_split(regexp_replace(line, '[\\r\\n]', '', 'g'), '')) AS ch FROM text_lines)
WHERE ch <> ''
"""


def word_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: occurrences of every token, case-sensitive, written as text."""
    return written_report(ops.word_count(corpus(spark, tables_dir)), spark, "word_count", out)


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {TOKENS_SQL} GROUP BY word"


def word_count_by_initial(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: word counts filed into one folder per initial, ``a`` to ``z`` and ``other``."""
    folder = output_folder(spark, "word_count_by_initial", out)
    counts = materialize(ops.word_count(corpus(spark, tables_dir)), "word_count_table")
    write_by_initial(counts, "word", folder)
    return counts.select(initial_bucket("word").alias("bucket"), "word", "n")


WORD_COUNT_BY_INITIAL_SQL = f"""
SELECT CASE WHEN regexp_matches(left(word, 1), '^[A-Za-z]$') THEN lower(left(word, 1)) ELSE 'other' END AS bucket,
       word, n
FROM ({WORD_COUNT_SQL})
"""


def word_lexicon_lookup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: word counts looked up in the lexicon side table, written as text."""
    counts = ops.word_count(corpus(spark, tables_dir))
    lexicon = spark.read.parquet(table_path(tables_dir, "lexicon")).select("word", "tag", "weight")
    joined = relational.look_up(counts, lexicon, "word")
    return written_report(joined.select("word", "n", "tag", "weight"), spark, "word_lexicon_lookup", out)


WORD_LEXICON_LOOKUP_SQL = f"""
SELECT c.word, c.n, l.tag, l.weight FROM ({WORD_COUNT_SQL}) c LEFT JOIN lexicon l ON c.word = l.word
"""


def char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every code point other than CR and LF."""
    return ops.char_count(corpus(spark, tables_dir))


CHAR_COUNT_SQL = f"""
SELECT ch, count(*) AS n FROM (
    SELECT unnest(string_split(regexp_replace(line, '[\\r\\n]', '', 'g'), '')) AS ch FROM {LINES_SQL}
) WHERE ch <> '' GROUP BY ch
"""


def nondigit_char_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: digits of any script removed from source ``src_a``, then characters counted."""
    return written_report(ops.char_count(source_lines(spark, tables_dir, "src_a"), drop_digits=True), spark, "nondigit_char_count", out)


def _nondigit_sql(where: str) -> str:
    return f"""
    SELECT ch, count(*) AS n FROM (
        SELECT unnest(string_split(regexp_replace(line, '[\\r\\n\\p{{Nd}}]', '', 'g'), '')) AS ch
        FROM {LINES_SQL} WHERE {where}
    ) WHERE ch <> '' GROUP BY ch
    """


NONDIGIT_CHAR_COUNT_SQL = _nondigit_sql("file LIKE '%corpus/src_a/%'")


def merged_nondigit_char_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: each source digit-stripped on its own, merged with duplicates, characters counted."""
    parts = []
    for source in ("src_a", "src_b"):
        lines = source_lines(spark, tables_dir, source)
        pattern = "[\\r\\n" + ops.DIGIT_PATTERN + "]"
        parts.append(lines.select(F.explode(ops.chars_without("line", pattern)).alias("ch")))
    merged = relational.union_all(*parts)
    return written_report(merged.groupBy("ch").agg(F.count(F.lit(1)).alias("n")), spark, "merged_nondigit_char_count", out)


MERGED_NONDIGIT_CHAR_COUNT_SQL = _nondigit_sql("file LIKE '%corpus/src_a/%' OR file LIKE '%corpus/src_b/%'")


def field_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with more, and with fewer, than 3 space-separated fields."""
    return ops.field_count_audit(corpus(spark, tables_dir), expected=3)


FIELD_COUNT_AUDIT_SQL = f"""
SELECT count(*) FILTER (WHERE n > 3) AS too_long, count(*) FILTER (WHERE n < 3) AS too_short
FROM (SELECT len({fields_sql(strip_cr_sql('line'), ' ')}) AS n FROM {LINES_SQL})
"""


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its line and 1-based position."""
    return ops.explode_words(corpus(spark, tables_dir), keep=("file", "offset"))


WORD_TOKENS_SQL = f"SELECT * FROM {TOKENS_SQL}"


def char_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code point of each line with its 1-based position."""
    return ops.explode_chars(corpus(spark, tables_dir), keep=("file", "offset"))


CHAR_TOKENS_SQL = f"SELECT * FROM {CHARS_SQL}"


def nondigit_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character rows that are not decimal digits; positions keep their gaps."""
    return ops.drop_digit_chars(char_tokens(spark, tables_dir))


NONDIGIT_CHARS_SQL = f"SELECT * FROM {CHARS_SQL} WHERE NOT regexp_matches(ch, '^\\p{{Nd}}$')"


def text_sources_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sources' distinct lines concatenated, duplicates kept, tagged with their source."""
    parts = [
        source_lines(spark, tables_dir, s).select(F.lit(s).alias("source"), "file", "offset", "line")
        for s in SOURCES
    ]
    return relational.union_all(*parts)


TEXT_SOURCES_UNION_SQL = f"""
SELECT CASE WHEN file LIKE '%corpus/src_a/%' THEN 'src_a' ELSE 'src_b' END AS source, file, "offset", line
FROM {LINES_SQL} WHERE file LIKE '%corpus/src_a/%' OR file LIKE '%corpus/src_b/%'
"""


def word_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: a search index of the corpus in the new folder ``out``; returns all its entries.

    ``operators.word_index.find_term`` looks a word up in it.
    """
    folder = output_folder(spark, "word_index", out)
    write_word_index(corpus(spark, tables_dir), folder)
    return read_word_index(spark, folder)


WORD_INDEX_SQL = f"""
SELECT term, file, "offset", count(*) AS n FROM (
    SELECT file, "offset", unnest(regexp_split_to_array(lower(line), '[^\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS term FROM {LINES_SQL}
) WHERE term <> '' GROUP BY ALL
"""


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best set each document apart from others in its language, for tagging and search."""
    return keywords.document_keywords(spark.read.parquet(table_path(tables_dir, "documents")))


DOCUMENT_KEYWORDS_SQL = """
WITH t AS (
  SELECT doc_id, lang, term, count(*) AS n FROM (
    SELECT doc_id, lang, unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{M}\\p{N}]+')) AS term FROM documents)
  WHERE term <> '' GROUP BY ALL
), s AS (
  SELECT t.doc_id, t.term, t.n, t.n * ln(l.docs / d.having_it) AS score
  FROM t JOIN (SELECT lang, term, count(*) AS having_it FROM t GROUP BY ALL) d ON t.term = d.term AND t.lang IS NOT DISTINCT FROM d.lang
  JOIN (SELECT lang, count(DISTINCT doc_id) AS docs FROM t GROUP BY ALL) l ON t.lang IS NOT DISTINCT FROM l.lang
  WHERE d.having_it < l.docs
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank, term, n, score
FROM s QUALIFY rank <= 10
"""
