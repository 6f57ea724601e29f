"""Quality rules combined by weak supervision.

Each rule votes that a document is good (1) or bad (0), or abstains (null). No labels are used:
expectation-maximisation over the votes of all documents estimates how often each rule votes
rightly on good and on bad documents, and a document's posterior probability of being good
replaces the demand that it pass every rule. Rules, counts and rounds are Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import materialize, table_path

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 8
MAX_ROUNDS = 50
TOLERANCE = 1e-4
# Where the estimates start, and what 10 documents' worth of evidence holds them to: 8 documents
# in 10 are good, a rule rarely votes bad on a good one and finds half of the bad ones.
PRIOR_GOOD, YES_ON_GOOD, YES_ON_BAD, PRIOR_WEIGHT = 0.8, 0.95, 0.5, 10.0


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that stand twice or more in the word array.

    Windows are compared by 64-bit hashes. Sorted by hash, equal windows are neighbours, so the
    work grows with n log n; texts without equal windows skip the sort.
    """
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, window)))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeats(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))
                | F.coalesce(F.when(i > 0, F.get(s, i - 1)["hash"] == x["hash"]), F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda x: x["at"]))

        def union_length(at: Column) -> Column:
            return F.aggregate(
                at,
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                lambda a, i: F.struct((i + window).alias("end"), (a["n"] + i + window - F.greatest(a["end"], i)).alias("n")),
                lambda a: a["n"],
            )

        return _let(_let(ordered, repeats), union_length)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each row's whole text; a null or empty text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    parts = F.explode(
        F.array(
            F.struct(
                F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
                F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE)).alias("lines"),
            )
        )
    )
    n = {
        "n_words": F.size("parts.words"),
        "word_chars": F.length(F.array_join("parts.words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("parts.lines") - F.size(F.array_distinct("parts.lines")),
        "n_repeat_words": repeated_window_words(F.col("parts.words")),
        "n_lines": F.size("parts.lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_distinct_words": F.size(F.array_distinct("parts.words")),
        "n_exclamations": F.regexp_count("text", F.lit("[!?]")),
        "n_signs": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\p{N}\s]")),
        "n_odd_ends": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\p{N}\s,.;:!?'\")\]]\s")),
    }
    return docs.select("doc_id", text.alias("text"), parts.alias("parts")).select(
        "doc_id", *(c.cast("long").alias(name) for name, c in n.items())
    )


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad``, and abstains between and below ``least`` words."""

    name: str
    value: Column
    good: float
    bad: float
    least: int = 1

    def vote(self) -> Column:
        return F.when(F.col("n_words") >= self.least, F.when(self.value <= self.good, 1).when(self.value >= self.bad, 0))


def rules() -> list[Rule]:
    """Rates that are low in prose and high in markup debris, lists, shouting and repetition."""

    def per(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return [
        Rule("symbols", per("n_symbols", "n_words"), 0.05, 0.2),
        Rule("signs", per("n_signs", "word_chars"), 0.07, 0.12),
        Rule("odd_word_ends", per("n_odd_ends", "n_words"), 0.05, 0.2),
        Rule("capitals", per("n_capitals", "word_chars"), 0.15, 0.4),
        Rule("exclamations", per("n_exclamations", "n_words"), 0.05, 0.3),
        Rule("repeated_lines", per("n_dup_lines", "n_lines"), 0.1, 0.3, 20),
        Rule("repeated_windows", per("n_repeat_words", "n_words"), 0.1, 0.3, 20),
        Rule("few_distinct_words", 1 - per("n_distinct_words", "n_words"), 0.7, 0.85, 20),
        Rule("odd_word_length", F.abs(per("word_chars", "n_words") - 6), 3.0, 6.0),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and per rule how often a vote on good and on bad ones is "good"."""

    good: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self) -> Column:
        """Probability that a row with these votes is good; the prior where all rules abstain."""
        score = F.lit(math.log(self.good / (1 - self.good)))
        for name, p in self.on_good.items():
            q = self.on_bad[name]
            score += F.when(F.col(name) == 1, math.log(p / q)).when(F.col(name) == 0, math.log((1 - p) / (1 - q))).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def fit_votes(votes: DataFrame, names: list[str]) -> VoteModel:
    """Expectation-maximisation over the counts of each combination of votes.

    There are at most 3 to the power of the number of rules combinations, however many
    documents vote. A rule that never votes keeps its prior accuracy.
    """
    patterns = materialize(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "votes")
    model = VoteModel(PRIOR_GOOD, dict.fromkeys(names, YES_ON_GOOD), dict.fromkeys(names, YES_ON_BAD))
    for _ in range(MAX_ROUNDS):
        good = F.col("n") * F.col("p")
        bad = F.col("n") - good
        sums = {"good": F.sum(good), "all": F.sum("n")}
        for name in names:
            for side, weight in (("good", good), ("bad", bad)):
                sums[f"{name} {side} yes"] = F.sum(F.when(F.col(name) == 1, weight))
                sums[f"{name} {side} cast"] = F.sum(F.when(F.col(name).isNotNull(), weight))
        row = patterns.withColumn("p", model.posterior()).agg(*(c.alias(k) for k, c in sums.items())).first()
        s = {k: row[k] or 0.0 for k in sums}

        def share(name: str, side: str, prior: float, s: dict = s) -> float:
            return (s[f"{name} {side} yes"] + prior * PRIOR_WEIGHT) / (s[f"{name} {side} cast"] + PRIOR_WEIGHT)

        before = model
        model = VoteModel(
            (s["good"] + PRIOR_GOOD * PRIOR_WEIGHT) / (s["all"] + PRIOR_WEIGHT),
            {n: share(n, "good", YES_ON_GOOD) for n in names},
            {n: share(n, "bad", YES_ON_BAD) for n in names},
        )
        if all(abs(a[n] - b[n]) < TOLERANCE for a, b in ((model.on_good, before.on_good), (model.on_bad, before.on_bad)) for n in names):
            break
    return model


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures, votes and ``quality``, the posterior probability of being good, of each row.

    A null or empty text has zero counts. Repeated rows and null ids stay as they are; an empty
    table gives an empty one, and columns of ``docs`` besides ``doc_id`` and ``text`` are not read.
    """
    voted = materialize(measure(docs).select("*", *(r.vote().alias(r.name) for r in rules())), "quality")
    model = fit_votes(voted, [r.name for r in rules()])
    return voted.withColumn("quality", model.posterior())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept.

    Under 20 words, or over 30% of the words in repeated windows, fail a document outright; the
    others are kept if they are more likely good than bad.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge_quality(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
