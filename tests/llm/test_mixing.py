"""Targets against a plain water-filling, and the words that the mix takes."""

import re
from collections import Counter, defaultdict

from tallyframe.llm import mixing


def targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        left, w = total - sum(fixed.values()), sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / w > 3 * sizes[s]]
        if not over:
            return fixed | {s: left * weight[s] / w for s in free}
        fixed |= {s: 3 * sizes[s] for s in over}


def test_words_come_near_their_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    sizes, largest = Counter(), Counter()
    for d in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))
        sizes[d["source"]] += n
        largest[d["source"]] = max(largest[d["source"]], n)
    want, taken = targets(sizes), Counter()
    rows = mixing.source_mix(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert abs(r["target"] - want[r["source"]]) < 1e-6 * want[r["source"]] + 1e-6
        assert r["source_size"] == sizes[r["source"]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for s, t in want.items():
        assert abs(taken[s] - t) <= largest[s]


def test_reruns_agree_and_partitions_do_not_matter(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", mixing.word_count(mixing.F.col("text")).alias("size"))
    first = Counter(map(tuple, mixing.mix_sources(docs).collect()))
    assert Counter(map(tuple, mixing.mix_sources(docs.repartition(13)).collect())) == first


def test_copies_are_right_on_average(spark):
    # Source a needs 1.5 copies and b 0.5: 200 documents each, over 3 seeds.
    rows = [(i, "a", 10) for i in range(200)] + [(1000 + i, "b", 10 * (1 + i % 3)) for i in range(200)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long").cache()
    seen = defaultdict(Counter)
    for seed in range(3):
        for r in mixing.mix_sources(sizes, seed).collect():
            rate = r["target"] / r["source_size"]
            assert r["copies"] in (int(rate), int(rate) + 1)
            seen[r["source"]][r["copies"] - int(rate)] += 1
            last = rate
            seen[r["source"]]["rate"] = last - int(last)
    for c in seen.values():
        assert abs(c[1] / (c[0] + c[1]) - c["rate"]) < 0.08


def test_odd_rows(spark, odd_docs, no_docs):
    sized = odd_docs.select("doc_id", "source", mixing.word_count(odd_docs["text"]).alias("size"))
    rows = mixing.mix_sources(sized).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in sized.collect())
    assert all(r["copies"] == 0 for r in rows if r["size"] == 0)
    assert mixing.mix_sources(no_docs).count() == 0
    # One id and size for all rows: each is still decided by itself.
    same = spark.createDataFrame([(1, s, 5) for s in "aaab" * 100], "doc_id long, source string, size long")
    rows = mixing.mix_sources(same).collect()
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 5 for r in rows)
