"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the embedding of its character sequences and of the whole word,
both hashed, so unseen and misspelt words still have a meaning. The network reads windows of
``WINDOW`` words, each overlapping the next by half, so a passage of up to half a window is always
read whole, and a text scores as its most toxic window.
Training is plain numpy on a bounded sample of labelled texts; scoring covers every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import free_name
from tallyframe.session import table_path

WINDOW, STRIDE = 32, 16
GRAM = 4
GRAM_ROWS, WORD_ROWS = 1 << 15, 1 << 13
GRAM_DIM, WORD_DIM, HIDDEN = 12, 4, 8
MULTIPLIER = 0x9E3779B97F4A7C15
THRESHOLD = 0.3
# A task holds the words and windows of texts with about so many characters at once.
CHARS_AT_ONCE = 1 << 21
# The driver holds the windows of this many texts at once while it trains.
TRAINING_TEXTS_AT_ONCE = 256
# The training sample: at most this many texts of each label, none longer than this.
TOXIC_SAMPLE, CLEAN_SAMPLE, SAMPLE_CHARS = 1500, 2500, 50_000
ROUNDS, EPOCHS, BATCH, RATE = 4, 2, 128, 0.01
# Windows per toxic and per clean text in the first round, before the network can choose.
FIRST_TOXIC, FIRST_CLEAN = 12, 3


def _table_row(hashes: np.ndarray, rows: int) -> np.ndarray:
    return (hashes * np.uint64(MULTIPLIER) >> np.uint64(40)).astype(np.int64) % rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class WordBatch:
    """Texts as windows of word numbers, and the hashed features of each distinct word."""

    def __init__(self, texts: list[str]):
        numbers: dict[str, int] = {}
        documents = [[numbers.setdefault(w, len(numbers)) for w in t.lower().split()] for t in texts]
        counts = np.array([len(d) for d in documents])
        per_text = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
        self.first_window = np.cumsum(per_text) - per_text
        words = np.fromiter((w for d in documents for w in d), np.int64, counts.sum())
        text_of = np.repeat(np.arange(len(texts)), per_text)
        start = (np.arange(len(text_of)) - self.first_window[text_of]) * STRIDE
        at = start[:, None] + np.arange(WINDOW)
        inside = at < counts[text_of][:, None]
        place = (np.cumsum(counts) - counts)[text_of][:, None] + at
        # Places behind a text's end hold the number after the last word, whose features are zero.
        self.windows = np.full(at.shape, len(numbers))
        self.windows[inside] = words[place[inside]]
        self.words = list(numbers)
        self._features()

    def _features(self) -> None:
        """Table rows of each word's character sequences, word after word, and of the whole word."""
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words)) + 2
        codes = np.frombuffer("".join([f"<{w}>" for w in self.words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = np.cumsum(lengths) - lengths
        powers = np.uint64(MULTIPLIER) ** (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
        whole = np.add.reduceat(codes * powers, starts) if len(codes) else codes
        self.word_rows = _table_row(whole, WORD_ROWS)
        mixed = codes[: max(0, len(codes) - GRAM + 1)]
        for k in range(1, GRAM):
            mixed = mixed * np.uint64(MULTIPLIER) + codes[k : k + len(mixed)]
        self.gram_count = np.maximum(lengths - GRAM + 1, 0)
        # Sequences that begin in a word's last places would run into the next word.
        first = np.repeat(starts - (np.cumsum(self.gram_count) - self.gram_count), self.gram_count)
        self.gram_rows = _table_row(mixed[first + np.arange(len(first))], GRAM_ROWS)
        self.scale = (1 / np.sqrt(np.maximum(self.gram_count, 1))).astype(np.float32)[:, None]

    def embed(self, net: dict[str, np.ndarray]) -> np.ndarray:
        """One vector per distinct word, and zeros for the place behind the last."""
        out = np.zeros((len(self.words) + 1, GRAM_DIM + WORD_DIM), np.float32)
        some = np.flatnonzero(self.gram_count)
        if len(some):
            starts = (np.cumsum(self.gram_count) - self.gram_count)[some]
            out[some, :GRAM_DIM] = np.add.reduceat(net["grams"][self.gram_rows], starts, axis=0) * self.scale[some]
        out[:-1, GRAM_DIM:] = net["words"][self.word_rows]
        return out


def new_net(seed: int = 0) -> dict[str, np.ndarray]:
    """Untrained weights; "f" and "b" are the forward and the backward reader."""
    random = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    net = {"grams": normal(GRAM_ROWS, GRAM_DIM, scale=0.1), "words": normal(WORD_ROWS, WORD_DIM, scale=0.1)}
    for d in "fb":
        net[f"in_{d}"] = normal(GRAM_DIM + WORD_DIM, 3 * HIDDEN, scale=0.4)
        net[f"state_{d}"] = normal(HIDDEN, 3 * HIDDEN, scale=0.3)
        net[f"bias_{d}"] = np.zeros(3 * HIDDEN, np.float32)
    net["attend"] = normal(2 * HIDDEN, scale=0.3)
    net["out"] = normal(2 * HIDDEN, scale=0.3)
    net["bias"] = np.array([-1.0], np.float32)
    return net


def _read(inputs: np.ndarray, inside: np.ndarray, state_weights: np.ndarray, steps: list | None) -> np.ndarray:
    """States (time, window, hidden) of one gated recurrent reader; ``steps`` gains what training needs."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((len(inputs), *h.shape), np.float32)
    for t, x in enumerate(inputs):
        s = h @ state_weights
        gates = _sigmoid(x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + reset * s[:, 2 * HIDDEN :])
        after = np.where(inside[t], new + keep * (h - new), h)
        if steps is not None:
            steps.append((h, s[:, 2 * HIDDEN :], keep, reset, new))
        states[t] = h = after
    return states


def reader_inputs(net: dict, vectors: np.ndarray) -> list[np.ndarray]:
    """What each word gives to the forward and to the backward reader."""
    return [vectors @ net[f"in_{d}"] + net[f"bias_{d}"] for d in "fb"]


def forward(net: dict, inputs: list[np.ndarray], windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """One logit per window."""
    by_time = windows.T
    inside = (by_time < len(inputs[0]) - 1)[:, :, None]
    steps: dict[str, list | None] = {d: None if trace is None else [] for d in "fb"}
    f = _read(inputs[0][by_time], inside, net["state_f"], steps["f"])
    b = _read(inputs[1][by_time[::-1]], inside[::-1], net["state_b"], steps["b"])[::-1]
    h = np.concatenate([f, b], axis=2)
    e = np.where(inside[:, :, 0], h @ net["attend"], -1e9)
    a = np.exp(e - e.max(axis=0)) * inside[:, :, 0]
    a /= np.maximum(a.sum(axis=0), 1e-9)
    pooled = (a[:, :, None] * h).sum(axis=0)
    if trace is not None:
        trace.update(inside=inside, h=h, a=a, pooled=pooled, steps=steps)
    return pooled @ net["out"] + net["bias"][0]


def gradients(net: dict, batch: WordBatch, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of a batch of texts with one window each."""
    t: dict = {}
    windows = batch.windows
    vectors = batch.embed(net)
    error = ((_sigmoid(forward(net, reader_inputs(net, vectors), windows, t)) - targets) / len(targets)).astype(np.float32)
    g = {"out": t["pooled"].T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_a = (t["h"] * d_pooled).sum(axis=2)
    d_e = t["a"] * (d_a - (t["a"] * d_a).sum(axis=0))
    g["attend"] = np.einsum("tbh,tb->h", t["h"], d_e)
    d_h = t["a"][:, :, None] * d_pooled + d_e[:, :, None] * net["attend"]
    words = vectors[windows.T]
    d_x = np.zeros_like(words)
    for d, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        order = slice(None, None, 1 if d == "f" else -1)
        d_states, x, inside, d_in = d_h[order, :, part], words[order], t["inside"][order], d_x[order]
        state, later = np.zeros_like(net[f"state_{d}"]), np.zeros(d_states.shape[1:], np.float32)
        weights, bias = np.zeros_like(net[f"in_{d}"]), np.zeros_like(net[f"bias_{d}"])
        for i in range(len(x) - 1, -1, -1):
            h, s, keep, reset, new = t["steps"][d][i]
            total = later + d_states[i]
            now = total * inside[i]
            d_new = now * (1 - keep) * (1 - new**2)
            d_keep = now * (h - new) * keep * (1 - keep)
            d_reset = d_new * s * reset * (1 - reset)
            d_s = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_input = np.concatenate([d_keep, d_reset, d_new], axis=1)
            later = total - now + now * keep + d_s @ net[f"state_{d}"].T
            state += h.T @ d_s
            weights += x[i].T @ d_input
            bias += d_input.sum(axis=0)
            d_in[i] += d_input @ net[f"in_{d}"].T
        g |= {f"state_{d}": state, f"in_{d}": weights, f"bias_{d}": bias}
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, windows.T, d_x)
    g["words"] = np.zeros_like(net["words"])
    np.add.at(g["words"], batch.word_rows, d_vectors[:-1, GRAM_DIM:])
    g["grams"] = np.zeros_like(net["grams"])
    per_gram = d_vectors[:-1, :GRAM_DIM] * batch.scale
    np.add.at(g["grams"], batch.gram_rows, np.repeat(per_gram, batch.gram_count, axis=0))
    return g


def window_logits(net: dict, batch: WordBatch, at_once: int = 1024) -> np.ndarray:
    """Logits of all windows of a batch."""
    inputs = reader_inputs(net, batch.embed(net))
    parts = [forward(net, inputs, batch.windows[i : i + at_once]) for i in range(0, len(batch.windows), at_once)]
    return np.concatenate(parts)


def choose_windows(texts: list[str], choose) -> tuple[list[str], list[int]]:
    """The words of some windows of each text, and the number of the text each comes from.

    ``choose(batch, i)``, for the texts from number ``i`` on, gives the preference for each
    window of the batch and how many to take of each text.
    """
    found, owners = [], []
    for i in range(0, len(texts), TRAINING_TEXTS_AT_ONCE):
        batch = WordBatch(texts[i : i + TRAINING_TEXTS_AT_ONCE])
        preference, most = choose(batch, i)
        ends = np.append(batch.first_window[1:], len(batch.windows))
        for k, (a, b) in enumerate(zip(batch.first_window, ends, strict=True)):
            for window in batch.windows[a + np.argsort(-preference[a:b])[: most[k]]]:
                found.append(" ".join(batch.words[w] for w in window if w < len(batch.words)))
                owners.append(i + k)
    return found, owners


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights fitted to labelled texts, with Adam.

    A text's label holds for its most toxic window. The first round learns from random windows,
    each later one from the window of every text that scores highest so far. Without texts, all
    texts score below the threshold.
    """
    net = new_net(seed)
    if not texts:
        net["out"][:] = 0
    random = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    step = 0
    first = np.where(toxic == 1, FIRST_TOXIC, FIRST_CLEAN)
    for turn in range(ROUNDS if texts else 0):
        if turn == 0:
            windows, owners = choose_windows(texts, lambda batch, i: (random.random(len(batch.windows)), first[i:]))
        else:
            windows, owners = choose_windows(texts, lambda batch, i: (window_logits(net, batch), np.ones(len(texts) - i, int)))
        order, targets = random.permutation(len(windows)), toxic[owners]
        parts = [order[i : i + BATCH] for i in range(0, len(windows), BATCH)]
        batches = [(WordBatch([windows[i] for i in part]), targets[part]) for part in parts]
        for k in np.concatenate([random.permutation(len(batches)) for _ in range(EPOCHS)]):
            step += 1
            for name, g in gradients(net, *batches[k]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
                net[name] -= (RATE / (1 - 0.9**step) * mean[name] / size).astype(np.float32)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Train on a sample of ``docs`` with ``labels`` (``doc_id``, ``toxic``).

    The sample holds at most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` texts, chosen by a hash of
    their id. Their shares differ from those of all labels, which the final bias corrects.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))
    ]
    sample = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sample.dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    toxic = rows["toxic"].to_numpy(np.float32)
    net = train(rows["text"].tolist(), toxic)
    if 0 < toxic.sum() < len(toxic):
        net["bias"] = net["bias"] + np.float32(np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum())))
    return net


def parts_by_size(texts: list[str], chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """``texts`` in order, in parts of about ``chars`` characters; a longer text is never cut."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def toxicity_scorer(spark: SparkSession, net: dict[str, np.ndarray]):
    """A column function from a text to its score, 0 to 1, that reads all its windows.

    The weights take 4 MB whatever the training data. A text without words scores by the bias.
    """
    weights = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for part in parts_by_size([t or "" for t in texts]):
                batch = WordBatch(part)
                logits = window_logits(weights.value, batch)
                scores.append(_sigmoid(np.maximum.reduceat(logits, batch.first_window).astype(np.float64)))
            yield pd.Series(np.concatenate(scores) if scores else np.empty(0))

    return score


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from; those whose id has a CRC-32 of 2 modulo 4 are held out."""
    return labels.where(~is_held_out())


def is_held_out():
    """Whether a row is held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, the score of each row's whole text.

    Null and empty texts have a score too. Repeated rows and null ids stay as they are; a
    column of ``docs`` named ``toxicity`` is replaced.
    """
    net = fit_toxicity(docs, training_labels(labels))
    return docs.withColumn("toxicity", toxicity_scorer(docs.sparkSession, net)("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score ``THRESHOLD`` or more; all columns stay.

    Null and empty texts are scored like others, and repeated rows stay or go together.
    """
    score = free_name(docs, "score")
    scored = docs.withColumn(score, toxicity_scorer(docs.sparkSession, fit_toxicity(docs, training_labels(labels)))("text"))
    return scored.where(F.col(score) < THRESHOLD).select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = score_documents(docs.select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
