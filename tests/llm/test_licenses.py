"""License scans against SQL, and against hand-worked texts."""

import random

import duckdb

from tallyframe.llm import licenses


def test_phrases_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    want = sorted(con.execute(licenses.LICENSE_PHRASES_SQL).fetchall())
    got = licenses.license_labels(spark, sf001)
    assert sorted(tuple(r)[:6] for r in got.collect()) == want
    assert got.where("n_base > 0").count() > 0


def _places(spark, *texts, templates=licenses.PHRASES + licenses.NOTICES + licenses.SPDX):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [sorted((p["label"], p["start"]) for p in r["places"]) for r in licenses.scan_licenses(docs, templates).orderBy("doc_id").collect()]


def test_every_place_and_only_whole_phrases(spark):
    got = _places(
        spark,
        "CC-BY. cc\nby 4; ccby cc bý by cc",
        "All rightsé reserved. all rights reserved all rights reserved",
        "public license general public",
        "K All Rights, reserved",
        "reserved by license",
    )
    assert got == [[("cc-by", 0), ("cc-by", 2)], [("reserved", 3), ("reserved", 6)], [], [("reserved", 1)], []]


def test_notices_need_their_phrase_at_its_place(spark):
    got = _places(
        spark,
        "x Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 3.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Apache License, Version 2.0",
    )
    assert got == [[("apache-2.0", 1)], [], [("gpl", 7), ("gpl-3.0", 3)], [("apache-2.0", -3)]]


def test_identifiers_and_common_notices(spark):
    got = _places(
        spark,
        "// SPDX-License-Identifier: MIT\nint main() {}",
        "# SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: MIT-0 and SPDX-License-Identifier: CC-BY-SA-4.0",
        "Distributed under the Boost Software License, Version 1.0.",
        "GNU Affero General Public License",
        "an identifier of the MIT or the ISC",
    )
    assert got == [
        [("mit", 0)],
        [("gpl-2.0-or-later", 0)],
        [("gpl-2.0", 0)],
        [("cc-by", 9), ("cc-by-sa-4.0", 6), ("cc-by-sa-4.0", 7), ("mit-0", 0)],
        [("bsl-1.0", 3)],
        [("agpl", 0), ("gpl", 2)],
        [],
    ]


def test_scan_equals_a_search_for_every_template(spark):
    """Notices strung together in changing order, some with a word missing, found as a plain search finds them."""
    rng = random.Random(5)
    templates = licenses.PHRASES + licenses.NOTICES
    texts = []
    for _ in range(60):
        words = [w for t in rng.choices(templates, k=4) for w in t.notice.split()]
        del words[rng.randrange(len(words))]
        texts.append(words)

    def search(words):
        places = []
        for t in templates:
            notice, phrase = t.notice.split(), (t.phrase or t.notice).split()
            at = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
            places += [(t.label, i - at) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        return sorted(places)

    assert _places(spark, *map(" ".join, texts), templates=templates) == list(map(search, texts))


def test_only_the_rarest_words_of_complete_phrases_are_looked_up(spark):
    templates = licenses.PHRASES + licenses.NOTICES + licenses.SPDX
    frequencies = dict.fromkeys(licenses.phrase_vocabulary(templates), 9) | {"mit": 2, "apache": 1}
    index = licenses.template_index(templates, frequencies)
    docs = spark.createDataFrame([("the mit license of apache",), ("license version 2 0",)], "text string")
    rows = docs.select(licenses.rarest_words(licenses.split_words(docs.text), index).alias("rarest")).collect()
    assert [r["rarest"] for r in rows] == [["mit"], []]


def test_odd_rows(odd_docs, no_docs):
    rows = licenses.scan_licenses(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["n_words"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    assert licenses.scan_licenses(no_docs).count() == 0
