"""Held-out accuracy of the toxicity network, its gradients, and its windows."""

import numpy as np

from tallyframe.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r["predicted"] and r["toxic"] for r in rows)
    assert hits >= 0.8 * sum(r["toxic"] for r in rows)
    assert hits >= 0.8 * sum(r["predicted"] for r in rows)


def test_gradients_match_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "GRAM_ROWS", 40)
    monkeypatch.setattr(toxicity, "WORD_ROWS", 20)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_net(1).items()}
    batch = toxicity.WordBatch(["a bb ccc dddd eeeee", "", "f g " * 16])
    targets = np.array([1.0, 0.0, 1.0])

    def loss():
        p = toxicity._sigmoid(toxicity.window_logits(net, batch).astype(np.float64))
        return -np.mean(targets * np.log(p) + (1 - targets) * np.log(1 - p))

    for name, g in toxicity.gradients(net, batch, targets).items():
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        before, step = net[name][at], 1e-2
        net[name][at] = before + step
        up = loss()
        net[name][at] = before - step
        down = loss()
        net[name][at] = before
        assert abs((up - down) / (2 * step) - g[at]) < 0.02 * abs(g[at]) + 1e-4, name


def test_windows_cover_every_word_and_overlap():
    for n in (0, 1, 31, 32, 33, 56, 57, 500):
        batch = toxicity.WordBatch(["x y", " ".join(f"w{i}" for i in range(n)), "z"])
        own = batch.windows[batch.first_window[1] : batch.first_window[2]]
        seen = [[batch.words[w] for w in row if w < len(batch.words)] for row in own]
        assert {w for row in seen for w in row} == {f"w{i}" for i in range(n)}
        assert all(set(a) & set(b) for a, b in zip(seen, seen[1:]))


def test_passages_of_half_a_window_are_read_whole():
    batch = toxicity.WordBatch([" ".join(f"w{i}" for i in range(300))])
    seen = [{batch.words[w] for w in row if w < len(batch.words)} for row in batch.windows]
    for start in range(300 - 16):
        assert any({f"w{i}" for i in range(start, start + 16)} <= words for words in seen), start


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (8, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_documents(odd_docs, labels)
    assert scored.where("toxicity BETWEEN 0 AND 1").count() == odd_docs.count()
    kept = toxicity.drop_toxic(odd_docs, labels.limit(0))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, labels).count() == 0


def test_long_texts_are_scored_in_small_parts():
    """Their words and windows would otherwise fill a task's memory, however few texts there are."""
    texts = ["", "a" * 6, "b" * 5, "", "c" * 30, "d", ""]
    assert list(toxicity.parts_by_size(texts, 10)) == [["", "a" * 6], ["b" * 5, ""], ["c" * 30], ["d", ""]]
    assert list(toxicity.parts_by_size([])) == []
