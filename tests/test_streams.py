"""Streaming and incremental jobs: whole-table runs, batch splits, restarts and repeats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import streams, text, weblog
from tallyframe.sources.access_log import parse_access_log
from tallyframe.streaming import incremental, reports
from tests.oracle import same_rows

WHOLE = [
    ("stream_daily_unique_visitors", streams.stream_daily_unique_visitors, weblog.DAILY_UNIQUE_VISITORS_SQL),
    ("stream_daily_referrer_hits", streams.stream_daily_referrer_hits, weblog.DAILY_REFERRER_HITS_SQL),
    ("stream_daily_dwell", streams.stream_daily_dwell, weblog.DAILY_DWELL_SQL),
    ("stream_log_ingest_restart", streams.stream_log_ingest_restart, weblog.ACCESS_LOG_PARSE_SQL),
    ("stream_word_count", streams.stream_word_count, text.WORD_COUNT_SQL),
    ("stream_field_count_audit", streams.stream_field_count_audit, text.FIELD_COUNT_AUDIT_SQL),
    ("log_ingest_daily_table", streams.log_ingest_daily_table, weblog.ACCESS_LOG_PARSE_SQL),
    ("log_incremental_ingest", streams.log_incremental_ingest, weblog.ACCESS_LOG_PARSE_SQL),
    ("daily_uv_upsert", streams.daily_uv_upsert, weblog.DAILY_UNIQUE_VISITORS_SQL),
    ("word_count_incremental", streams.word_count_incremental, text.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", WHOLE, ids=[c[0] for c in WHOLE])
def test_whole_table(spark, odd, name, job, sql):
    same_rows(job(spark, odd), sql, odd)


def _split_by_file(spark, tables_dir, table, parts, shuffle_copies=True):
    """Write the table as several parquet files, each a group of source files, in random order."""
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    df = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))
    files = sorted(r.file for r in df.select("file").distinct().collect())
    for i in range(parts):
        group = files[i::parts]
        df.where(F.col("file").isin(group)).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return folder


def test_stream_batches_and_restart(spark, sf001):
    src = _split_by_file(spark, sf001, "access_log", 5)
    out = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # First run sees three arrivals, the restart picks up the rest from the checkpoint.
    parts = sorted(os.listdir(src))
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    for p in parts[:3]:
        os.symlink(f"{src}/{p}", f"{staged}/{p}")
    reports.stream_daily_dwell(spark, f"{staged}/*", f"{out}/dwell", max_files_per_trigger=1)
    reports.stream_daily_unique_visitors(spark, f"{staged}/*", f"{out}/uv", max_files_per_trigger=1)
    for p in parts[3:]:
        os.symlink(f"{src}/{p}", f"{staged}/{p}")
    dwell = reports.stream_daily_dwell(spark, f"{staged}/*", f"{out}/dwell", max_files_per_trigger=1)
    uv = reports.stream_daily_unique_visitors(spark, f"{staged}/*", f"{out}/uv", max_files_per_trigger=1)
    same_rows(dwell, weblog.DAILY_DWELL_SQL, sf001)
    same_rows(uv, weblog.DAILY_UNIQUE_VISITORS_SQL, sf001)


def test_incremental_batches(spark, sf001):
    src = _split_by_file(spark, sf001, "access_log", 4)
    target = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    uv_target = tempfile.mkdtemp(prefix="uv-", dir="/tmp")
    for p in sorted(os.listdir(src)):
        batch = spark.read.parquet(f"{src}/{p}")
        incremental.ingest_new_lines(spark, batch, target)
        incremental.upsert_daily_uv(spark, batch, uv_target)
        incremental.upsert_daily_uv(spark, batch, uv_target)
    same_rows(incremental.ingested_hits(spark, target), weblog.ACCESS_LOG_PARSE_SQL, sf001)
    same_rows(incremental.current_daily_uv(spark, uv_target), weblog.DAILY_UNIQUE_VISITORS_SQL, sf001)
    same_rows(incremental.ingested_quarantine(spark, target), weblog.LOG_BAD_LINES_SQL, sf001)


HIT = '{ip} - - [0{day}/Sep/2024:10:00:00 +0800] "GET /{url} HTTP/1.1" 200 5 "-" "x" "-"'
LINES = "file string, offset long, line string"


def test_growing_file_with_junk_first_and_a_stopped_run(spark, tmp_path):
    # Made-up lines of one file in three deliveries; the first holds nothing that parses.
    junk = [("f", 0, "junk"), ("f", 5, "")]
    more = [("f", 6, HIT.format(ip="a", day=1, url="x")), ("f", 90, HIT.format(ip="b", day=1, url="x"))]
    last = [more[0], ("f", 180, HIT.format(ip="c", day=2, url="x")), ("f", 270, HIT.format(ip="a", day=1, url="x"))]
    hits, uv, words = (str(tmp_path / n) for n in ("hits", "uv", "words"))
    for i, rows in enumerate((junk, more, last, last)):
        batch = spark.createDataFrame(rows, LINES)
        assert incremental.ingest_new_lines(spark, batch, hits) == (2, 2, 2, 0)[i]
        incremental.upsert_daily_uv(spark, batch, uv)
        incremental.add_word_counts(spark, batch, words)
        if i == 1:  # a run that stops between writing and committing
            log = incremental.RunLog(spark, hits)
            log.write(log.begin(), "hits", parse_access_log(spark.createDataFrame(last, LINES)), ["day"])
    assert sorted(r["offset"] for r in incremental.ingested_hits(spark, hits).collect()) == [6, 90, 180, 270]
    assert spark.read.parquet(f"{hits}/hits").count() == 4
    assert incremental.ingested_quarantine(spark, hits).count() == 2
    assert sorted((r["day"].day, r["uv"]) for r in incremental.current_daily_uv(spark, uv).collect()) == [(1, 2), (2, 1)]
    counts = {r["word"]: r["n"] for r in incremental.current_word_count(spark, words).collect()}
    assert (counts["a"], counts["b"], counts["junk"]) == (2, 1, 1)


def test_a_batch_reads_only_the_keys_of_its_files(spark, tmp_path):
    """The stored keys of other files and all earlier results are overwritten with junk for the test."""
    rows = [(f"f{i}", 0, HIT.format(ip="a", day=1, url="x")) for i in range(20)]
    for name, job in (("hits", incremental.ingest_new_lines), ("words", incremental.add_word_counts)):
        target = tmp_path / name
        assert job(spark, spark.createDataFrame(rows, LINES), str(target)) == 20
        batch = spark.createDataFrame([rows[7], ("f7", 90, rows[7][2])], LINES)
        group = batch.select(incremental._file_group()).first()[0]
        others = [p for p in target.glob("*/run_id=1/**/*.parquet") if f"file_group={group}" not in p.parts]
        assert len({p.parent for p in others if "file_group" in str(p)}) > 5
        for p in others:
            p.write_bytes(b"junk")
        assert job(spark, batch, str(target)) == 1


def test_word_totals_are_stored_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "RUNS_PER_TOTAL", 2)
    target = str(tmp_path)
    for i in range(5):
        incremental.add_word_counts(spark, spark.createDataFrame([("f", i, f"a w{i}")], LINES), target)
        counts = {r["word"]: r["n"] for r in incremental.current_word_count(spark, target).collect()}
        assert counts == {"a": i + 1} | {f"w{j}": 1 for j in range(i + 1)}
    for run in (1, 2, 3):  # Runs before the last totals, overwritten with junk for the test.
        for p in (tmp_path / "words" / f"run_id={run}").glob("*.parquet"):
            p.write_bytes(b"junk")
    assert incremental.current_word_count(spark, target).where("word = 'a'").first()["n"] == 5


def test_streams_survive_a_first_batch_of_junk(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([("f", 0, "junk")], LINES).write.parquet(source)
    assert reports.stream_log_ingest(spark, source, str(tmp_path / "log")).count() == 0
    assert reports.stream_daily_dwell(spark, source, str(tmp_path / "dwell")).count() == 0
    spark.createDataFrame([("f", 5, HIT.format(ip="a", day=1, url="x"))], LINES).write.mode("append").parquet(source)
    assert reports.stream_log_ingest(spark, source, str(tmp_path / "log")).count() == 1
    assert reports.stream_daily_dwell(spark, source, str(tmp_path / "dwell")).count() == 0
