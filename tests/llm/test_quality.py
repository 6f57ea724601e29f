"""Text measures against a brute-force version, and the vote model against known labels."""

import re
from collections import Counter

from tallyframe.llm import quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(spark, odd_docs, sf001):
    made = ["a b c d e f g h " * 2, "a b c d e f g h i a b c d e f g h x", "a " * 30, "l\nl\n \n \nl x\nl", "# $a|<b>\n%&*"]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(made)], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text")
    docs = docs.unionByName(extra).unionByName(odd_docs.select("doc_id", "text"))
    want = Counter((r["doc_id"], *brute_force(r["text"])) for r in docs.collect())
    got = quality.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == want


def test_verdicts_agree_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    verdicts = quality.quality_verdicts(spark, sf001).drop("quality").join(labels, "doc_id")
    rows = verdicts.where("NOT base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_votes_recover_rule_accuracies(spark):
    # Made-up votes: 80% good documents, rules a and b right 9 times in 10, c 7 times in 10.
    rows = []
    for good, n in ((1, 800), (0, 200)):
        for i in range(n):
            rows.append(tuple(good if (i * k) % 1000 % 10 < right else 1 - good for k, right in ((1, 9), (7, 9), (3, 7))))
    votes = spark.createDataFrame(rows, "a int, b int, c int")
    model = quality.fit_votes(votes, ["a", "b", "c"])
    assert 0.6 < model.good < 0.95
    assert model.on_good["a"] > model.on_good["c"] > 0.5


def test_odd_rows(odd_docs, no_docs):
    assert quality.judge_quality(odd_docs).where("quality BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality.judge_quality(no_docs).count() == 0
