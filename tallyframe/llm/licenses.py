"""License scans by a positional index of rare words.

License notices are kept as templates: their words in order, and a key phrase that must stand in
the text. The words of that phrase that the fewest documents contain are its rare words, and an
index maps the rarest one to the template and its position there.

Of the license words in a document, only the rarest are looked up: those that are the rarest of a
phrase whose words the document has all. Each of their places suggests where a template would
start, the other rare words must stand at their distances from it, and the phrase is then checked
word by word. A lookup reads one bucket of the index, so its cost does not depend on how many
templates there are. Everything runs in Spark's own expressions, in one pass after the one that
counts the words, and without a shuffle of texts.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import bind
from tallyframe.session import table_path

# A word is a run of ASCII letters, ASCII digits and characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 3


@dataclass(frozen=True)
class Template:
    """A notice, its label and the phrase of it that must stand in a text; None: all of it."""

    label: str
    notice: str
    phrase: str | None = None


# Phrases that are reported wherever they stand.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Notices that name one license, as its publisher words them.
NOTICES = (
    Template("afl-3.0", "licensed under the academic free license version 3 0", "academic free license version 3 0"),
    Template("agpl", "gnu affero general public license"),
    Template("apache-1.1", "this product includes software developed by the apache software foundation", "developed by the apache software foundation"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("artistic-2.0", "the artistic license 2 0", "artistic license 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Template("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products", "contributors may be used to endorse or promote"),
    Template("bsl-1.0", "boost software license version 1 0", "boost software license"),
    Template("cc-by-4.0", "creative commons attribution 4 0 international license", "commons attribution 4 0 international"),
    Template("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international license", "attribution noncommercial 4 0 international"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-nc-sa-4.0", "creative commons attribution noncommercial sharealike 4 0 international license", "noncommercial sharealike 4 0 international"),
    Template("cc-by-nc-sa-4.0", "licensed under cc by nc sa 4 0", "cc by nc sa 4 0"),
    Template("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international license", "attribution sharealike 4 0 international"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc0-1.0", "cc0 1 0 universal"),
    Template("cddl", "common development and distribution license"),
    Template("epl-1.0", "eclipse public license v1 0"),
    Template("epl-2.0", "eclipse public license 2 0"),
    Template("eupl", "european union public licence"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("isc", "for any purpose with or without fee is hereby granted provided that", "without fee is hereby granted provided"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("ms-pl", "microsoft public license"),
    Template("ncsa", "university of illinois ncsa open source license", "ncsa open source license"),
    Template("ofl-1.1", "licensed under the sil open font license version 1 1", "sil open font license"),
    Template("postgresql", "for any purpose without fee and without a written agreement is hereby granted", "without a written agreement is hereby granted"),
    Template("psf-2.0", "python software foundation license version 2", "python software foundation license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("upl-1.0", "universal permissive license"),
    Template("zlib", "in no event will the authors be held liable for any damages", "will the authors be held liable"),
)

# Identifiers of the SPDX license list; those of the GNU licenses also come with a suffix.
SPDX_IDS = (
    "0BSD AFL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0 "
    "CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 ISC MIT MIT-0 MPL-1.1 "
    "MPL-2.0 MS-PL NCSA OFL-1.1 PostgreSQL PSF-2.0 Unlicense UPL-1.0 WTFPL Zlib"
).split()
SPDX_GNU_IDS = "AGPL-3.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0".split()
SPDX = tuple(
    Template(name.lower(), f"spdx license identifier {name}")
    for name in SPDX_IDS + [i + suffix for i in SPDX_GNU_IDS for suffix in ("", "-only", "-or-later")]
)


def split_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text.

    ``lower`` also maps the Kelvin sign to an ASCII k, so that sign is replaced first by
    another letter beyond ASCII.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def word_arrays(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``; the generator keeps the split from being repeated per use."""
    return docs.select("doc_id", F.explode(F.array(split_words(F.col("text")))).alias("words"))


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of ``vocabulary`` stands. One small row per word is collected."""
    known = F.array(*map(F.lit, vocabulary))
    rows = words.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in rows}


def _words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def _find(part: list[str], words: list[str]) -> int:
    """Where ``part`` first stands in ``words``."""
    return next(i for i in range(len(words)) if words[i : i + len(part)] == part)


@dataclass(frozen=True)
class TemplateIndex:
    """Templates in buckets by the checksum of their rarest word, as one constant column."""

    buckets: Column
    n_buckets: int
    vocabulary: Column

    def starting_from(self, word: Column) -> Column:
        """The templates whose rarest word is ``word``."""
        bucket = F.get(self.buckets, (F.crc32(word) % self.n_buckets).cast("int"))
        return F.filter(bucket, lambda t: t["rare"][0]["word"] == word)


INDEX_SCHEMA = """array<array<struct<label: string, base: boolean, rare: array<struct<word: string, at: int>>,
    phrase: array<string>, phrase_at: int, notice: array<string>, longer: array<array<string>>>>>"""


def phrase_vocabulary(templates: tuple[Template, ...]) -> list[str]:
    """The words of all key phrases."""
    return sorted({w for t in templates for w in _words(t.phrase or t.notice)})


def template_index(templates: tuple[Template, ...], frequencies: dict[str, int]) -> TemplateIndex:
    """An index of ``templates`` by the word of each key phrase that the fewest documents have."""
    n_buckets = 4 * len(templates)
    buckets = [[] for _ in range(n_buckets)]
    notices = [_words(t.notice) for t in templates if t not in PHRASES]
    for t in templates:
        notice, phrase = _words(t.notice), _words(t.phrase or t.notice)
        offset = _find(phrase, notice)
        places = range(offset, offset + len(phrase))
        rare = sorted(places, key=lambda i: (frequencies[notice[i]], notice[i], i))[:RARE_WORDS]
        longer = [n[len(notice) :] for n in notices if len(n) > len(notice) and n[: len(notice)] == notice]
        entry = {
            "label": t.label,
            "base": t in PHRASES,
            "rare": [{"word": notice[i], "at": i} for i in rare],
            "phrase": phrase,
            "phrase_at": offset,
            "notice": notice,
            "longer": [] if t in PHRASES else longer,
        }
        buckets[zlib.crc32(notice[rare[0]].encode()) % n_buckets].append(entry)
    vocabulary = F.array(*map(F.lit, phrase_vocabulary(templates)))
    return TemplateIndex(F.from_json(F.lit(json.dumps(buckets)), INDEX_SCHEMA), n_buckets, vocabulary)


def _word_at(words: Column, position: Column) -> Column:
    """The word at a position, or null outside the text."""
    return F.when(position >= 0, F.get(words, position))


def _stands_at(words: Column, position: Column, phrase: Column) -> Column:
    """Whether the text has ``phrase`` at a position."""
    return (position >= 0) & (F.slice(words, F.greatest(position, F.lit(0)) + 1, F.size(phrase)) == phrase)


def rarest_words(words: Column, index: TemplateIndex) -> Column:
    """The words to look up: each is the rarest of a key phrase whose words the text has all."""

    def of_known(known: Column) -> Column:
        def is_complete(t: Column) -> Column:
            return F.size(F.array_except(t["phrase"], known)) == 0

        return F.filter(known, lambda w: F.exists(index.starting_from(w), is_complete))

    return bind(F.array_intersect(words, index.vocabulary), of_known)


def find_templates(words: Column, rarest: Column, index: TemplateIndex) -> Column:
    """Places of templates in a word array: label, base, start and the share of words that agree."""
    hits = F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: F.array_contains(rarest, h["word"]),
    )

    def candidates(hit: Column) -> Column:
        return F.transform(
            index.starting_from(hit["word"]),
            lambda t: F.struct((hit["at"] - t["rare"][0]["at"]).alias("start"), t.alias("template")),
        )

    def stands(c: Column) -> Column:
        start, t = c["start"], c["template"]
        rare = F.forall(t["rare"], lambda r: F.coalesce(_word_at(words, start + r["at"]) == r["word"], F.lit(False)))
        goes_on = F.exists(t["longer"], lambda rest: _stands_at(words, start + F.size(t["notice"]), rest))
        return rare & _stands_at(words, start + t["phrase_at"], t["phrase"]) & ~goes_on

    def place(c: Column) -> Column:
        agree = F.filter(c["template"]["notice"], lambda w, i: _word_at(words, c["start"] + i) == w)
        return F.struct(
            c["template"]["label"].alias("label"),
            c["template"]["base"].alias("base"),
            c["start"].alias("start"),
            (F.size(agree) / F.size(c["template"]["notice"])).alias("share"),
        )

    places = F.transform(F.filter(F.flatten(F.transform(hits, candidates)), stands), place)
    return F.when(F.size(rarest) > 0, places).otherwise(F.filter(places, lambda _: F.lit(False)))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + SPDX) -> DataFrame:
    """Every place of a template in each row's whole text.

    Returns ``doc_id``, ``n_words`` and ``places``, an array of (label, base, start, share): the
    label, whether it is a plain phrase, the word at which the template starts, and the share of
    its words that agree. Where one notice is the beginning of another, only the longer one that
    stands there is reported. A null or empty text has no words and no places. Repeated rows and
    null ids stay as they are, and other columns of ``docs`` are not read.
    """
    words = word_arrays(docs)
    index = template_index(templates, document_frequencies(words, phrase_vocabulary(templates)))
    looked_up = words.withColumn("rarest", F.explode(F.array(rarest_words(F.col("words"), index))))
    return looked_up.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.explode(F.array(find_templates(F.col("words"), F.col("rarest"), index))).alias("places"),
    )


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document: where they stand, labels and best match."""
    found = scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))

    def summary(base: Column) -> Column:
        starts = F.transform(base, lambda p: p["start"].cast("long"))
        return F.struct(
            F.size(base).cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            _labels(base).alias("base_labels"),
        )

    base = bind(F.filter("places", lambda p: p["base"]), summary)
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        "base.*",
        _labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


# The phrases' places, stated with one array search per phrase.
LICENSE_PHRASES_SQL = r"""
WITH w AS (
  SELECT doc_id, list_filter(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), lambda x: x <> '') AS w
  FROM documents
), p AS (
  SELECT doc_id, len(w) AS n_words,
    list_filter(range(len(w)), lambda i: w[i+1] = 'cc' AND w[i+2] = 'by') AS cc,
    list_filter(range(len(w)), lambda i: w[i+1] = 'general' AND w[i+2] = 'public' AND w[i+3] = 'license') AS gpl,
    list_filter(range(len(w)), lambda i: w[i+1] = 'all' AND w[i+2] = 'rights' AND w[i+3] = 'reserved') AS res
  FROM w
)
SELECT doc_id, n_words, len(cc) + len(gpl) + len(res) AS n_base,
  list_min(cc || gpl || res) AS first_word, list_max(cc || gpl || res) AS last_word,
  concat_ws(',', CASE WHEN len(cc) > 0 THEN 'cc-by' END, CASE WHEN len(gpl) > 0 THEN 'gpl' END,
    CASE WHEN len(res) > 0 THEN 'reserved' END) AS base_labels
FROM p
"""
