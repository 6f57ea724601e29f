"""BPE ids, their round trip, and token counts, against the tokenizer libraries on whole texts."""

import hashlib
import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import bpe, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_bytes_match_the_library(odd_docs):
    encoding = bpe.load_encoding(Path(RANKS).read_bytes())
    for row in bpe.encode_documents(odd_docs.select("doc_id", "text"), RANKS).join(odd_docs.distinct(), "doc_id").collect():
        text = row["text"] or ""
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


@pytest.mark.parametrize("text", ["a b\n c " * 500, "a  b   \n\n  c　 d\x1c e" * 300, "x" * 5000, " " * 5000])
def test_parts_change_no_id(text):
    encoding = bpe.load_encoding(Path(RANKS).read_bytes())
    parts = list(bpe.safe_parts(text, 50))
    assert "".join(parts) == text
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_ids_of_a_batch_take_little_memory(spark):
    texts = pa.array([" ".join(f"{i * k} word" for k in range(400)) for i in range(200)])
    encode = bpe.encoder(spark, RANKS).func
    encode(texts[:1])
    tracemalloc.start()
    n = len(encode(texts).values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n > 200_000
    assert peak < 16 * n


def test_digest_columns(spark, sf001):
    got = {r["doc_id"]: r for r in bpe.token_id_digests(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    encoding = bpe.load_encoding(Path(RANKS).read_bytes())
    assert len(got) == len(docs)
    for d in docs:
        ids = encoding.encode_ordinary(d["text"] or "")
        row = got[d["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((d["text"] or "").encode()).hexdigest()


def test_counts_match_the_library(spark, sf001, odd_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    special = spark.createDataFrame([(100, "a <|endoftext|> b<|endoftext|>"), (101, "<|endoftext|>  c")], "doc_id long, text string")
    docs = special.unionByName(odd_docs.select("doc_id", "text")).unionByName(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text"))
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts}
    rows = token_counts.count_document_tokens(docs, TOKENIZER).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n_bytes"], r["n_tokens"]) == want[r["doc_id"]]
        assert r["over_limit"] == (r["n_tokens"] > 512)


@pytest.mark.parametrize("frequent", [0, 10])
def test_joined_counts_match_the_library(spark, odd_docs, monkeypatch, frequent):
    """Nearly all pre-tokens go through the join, and each is gathered several times."""
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "GATHERED_CHARS", 100)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [f"word{i} and word{i // 2}, then and then" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    want = sorted(len(tokenizer.encode(r["text"] or "")) for r in docs.collect())
    assert sorted(r["n_tokens"] for r in token_counts.count_document_tokens(docs, TOKENIZER).collect()) == want


def test_each_pre_token_is_counted_once(spark):
    docs = spark.createDataFrame([("a b b",), ("b",), ("x b",)], "text string").repartition(3)
    rows = token_counts.count_pieces(docs, TOKENIZER).collect()
    assert sorted((r["token"], r["n"]) for r in rows) == [(" b", 3), ("a", 1), ("b", 1), ("x", 1)]


def test_frequent_pre_tokens_need_no_ranking(spark):
    """Of equal frequencies, all rows are taken or none."""
    rows = spark.createDataFrame([(9,), (5,), (5,), (1,)], "n long")
    least = [token_counts.least_frequency(rows, most) for most in range(6)]
    assert least[1:] == [9, 9, 5, 1, 1] and least[0] > 9


def test_empty_tables(no_docs):
    assert bpe.encode_documents(no_docs, RANKS).count() == 0
    assert token_counts.count_document_tokens(no_docs, TOKENIZER).count() == 0
