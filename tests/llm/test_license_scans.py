"""Licence scans against a plain search, and licence expressions."""

import re

import pytest

from cellnet.llm.license_scans import NAMES, document_licenses, expression_at, license_findings


def plain_places(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label)
        for i in range(len(words))
        for phrase, label in NAMES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), places


TEXTS = [
    "Released under the MIT License.",
    "mit, LICENSE mit-license mit license mit",
    "GNU General\nPublic License; general public licenses; Ümit License",
    "Apache License apache license",
    "permit license",
    "日本語 mit license İ",
    "",
    None,
    "word " * 100_000 + "the Apache License",
]


def test_names_equal_a_plain_search(spark, tmp_path):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS + TEXTS[:1])]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        n_words, places = plain_places(text)
        r = got[doc_id]
        assert (r.n_words, r.n_base) == (n_words, len(places))
        assert r.first_word == min((p for p, _ in places), default=None)
        assert r.last_word == max((p for p, _ in places), default=None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("MIT", ("mit", ["mit"], 0)),
        ("MIT or GPL-2.0-only", ("mit or gpl-2.0-only", ["gpl", "mit"], 0)),
        ("MIT and GPL-2.0-only", ("mit and gpl-2.0-only", ["gpl", "mit"], 2)),
        ("GPL-3.0+ WITH GCC-exception-3.1", ("gpl-3.0+ with gcc-exception-3.1", ["gpl"], 1)),
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", ("mit or gpl-2.0 and cc-by-nc-4.0", ["cc-by-nc", "gpl", "mit"], 0)),
        ("(MIT OR GPL-2.0) AND LGPL-2.1", ("(mit or gpl-2.0) and lgpl-2.1", ["gpl", "lgpl", "mit"], 1)),
        ("Apache-2.0\nand more", ("apache-2.0", ["apache"], 0)),
        ("Own-1.0 and MIT", ("own-1.0 and mit", ["mit", "own-1.0"], None)),
        ("MIT or (GPL-2.0", ("mit", ["mit"], 0)),
        ("MIT. Further text", ("mit", ["mit"], 0)),
        ("and MIT", None),
        ("", None),
    ],
)
def test_expressions(text, expected):
    assert expression_at(text.lower().encode(), 0) == expected


def test_tags_and_notices(spark):
    text = "// SPDX-License-Identifier: BSD-3-Clause OR MPL-2.0\n Licensed under CC BY-NC 4.0. SPDX license identifier"
    found = spark.createDataFrame([(text,)], "text string").select(license_findings("text").alias("s")).first().s
    assert [(f.label, f.word, f.n_words) for f in found.found] == [("cc-by-nc", 12, 3)]
    assert [(e.expression, e.demands) for e in found.expressions] == [("bsd-3-clause or mpl-2.0", 0)]
