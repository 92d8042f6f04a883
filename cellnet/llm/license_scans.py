"""Licence names, notices and identifier tags in texts.

One automaton reads the words of a text once and reports every phrase that it
knows: names of licences, sentences of their notices, and the words of an
identifier tag such as ``SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``. The expression after a tag is evaluated by operator
precedence: ``and`` demands both sides, ``or`` leaves the choice, ``with`` adds
an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cellnet.llm.documents import read_table, whole_text

#: Names of licences that are looked for, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further names, and sentences of licence notices, in words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
}

#: What reuse of a work under a licence demands, from little to much.
PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED = 0, 1, 2, 3
TERMS = {
    "mit": PERMISSIVE,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "isc": PERMISSIVE,
    "cc0": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "gpl": COPYLEFT,
    "agpl": COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "cc-by-nc": RESTRICTED,
    "cc-by-nc-sa": RESTRICTED,
    "cc-by-nd": RESTRICTED,
    "cc-by-nc-nd": RESTRICTED,
}

TAG = "spdx license identifier"
NAME_KIND, NOTICE_KIND, TAG_KIND = "name", "notice", "tag"
#: How sure a finding of each kind is.
CERTAINTY = {NAME_KIND: 0.6, NOTICE_KIND: 0.8, TAG_KIND: 1.0}

#: Everything but ASCII digits, small letters and bytes of other characters separates words.
SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
OPERATORS = {"or": 1, "and": 2, "with": 3}
EXPRESSION_PART = re.compile(rb"[ \t]*([()]|[a-z0-9.+-]*[a-z0-9+])")

FINDINGS = (
    "n_words long, found array<struct<word: long, n_words: int, kind: string, label: string>>, "
    "expressions array<struct<expression: string, labels: array<string>, demands: int>>"
)


def family(identifier: str) -> str:
    """Label of a licence identifier: its longest known beginning, else the identifier itself."""
    parts = identifier.rstrip("+").split("-")
    for size in range(len(parts), 0, -1):
        if (label := "-".join(parts[:size])) in TERMS:
            return label
    return identifier


def expression_at(text: bytes, at: int) -> tuple[str, list[str], int | None] | None:
    """The licence expression that starts at ``at``: (as written, labels, demands).

    It ends where no further part fits. ``or`` takes the lesser demands of its
    sides, ``and`` the greater; an exception lowers those of a copyleft licence
    by one. Demands are None if a licence that matters is unknown. Returns None
    if there is no whole expression.
    """
    values: list[tuple[frozenset, float]] = []
    waiting: list[str] = []
    parts: list[str] = []
    complete = 0  # parts up to the end of the last whole expression
    result = None

    def apply() -> None:
        operator = waiting.pop()
        (right, right_demands), (left, left_demands) = values.pop(), values.pop()
        if operator == "with":
            eased = left_demands - 1 if left_demands in (WEAK_COPYLEFT, COPYLEFT) else left_demands
            values.append((left, eased))
        else:
            values.append((left | right, (min if operator == "or" else max)(left_demands, right_demands)))

    operand_next = True
    while match := EXPRESSION_PART.match(text, at):
        part = match[1].decode("latin-1")
        if operand_next:
            if part == "(":
                waiting.append(part)
            elif part == ")" or part in OPERATORS:
                break
            else:
                if waiting and waiting[-1] == "with":
                    values.append((frozenset(), PERMISSIVE))
                else:
                    label = family(part)
                    values.append((frozenset([label]), TERMS.get(label, float("inf"))))
                operand_next = False
        elif part in OPERATORS:
            while waiting and waiting[-1] != "(" and OPERATORS[waiting[-1]] >= OPERATORS[part]:
                apply()
            waiting.append(part)
            operand_next = True
        elif part == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
        parts.append(part)
        at = match.end()
        if not operand_next and "(" not in waiting:
            while waiting and OPERATORS[waiting[-1]] == 3:
                apply()
            result, complete = settled(values, waiting), len(parts)
    if result is None:
        return None
    labels, demands = result
    written = " ".join(parts[:complete]).replace("( ", "(").replace(" )", ")")
    return written, sorted(labels), None if demands == float("inf") else int(demands)


def settled(values: list, waiting: list[str]) -> tuple[frozenset, float]:
    """Value of an expression as if it ended here; the operators still wait.

    Those that wait bind ever more closely, so the last one applies first.
    """
    labels, demands = values[-1]
    for (left, left_demands), operator in zip(reversed(values[:-1]), reversed(waiting)):
        labels, demands = left | labels, (min if operator == "or" else max)(left_demands, demands)
    return labels, demands


class LicenseScanner:
    """Finds names, notices and tags; ``names`` and ``notices`` map phrases to labels."""

    def __init__(self, names: Mapping[str, str], notices: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        known: dict[str, list] = {TAG: [(TAG_KIND, "", len(TAG.split()))]}
        for kind, phrases in ((NAME_KIND, names), (NOTICE_KIND, notices)):
            for phrase, label in phrases.items():
                known.setdefault(phrase, []).append((kind, label, len(phrase.split())))
        for phrase, meanings in known.items():
            self.automaton.add_word(f" {phrase} ", meanings)
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple], list[tuple]]:
        lower = text.encode("utf-8", "replace").lower()
        words = lower.translate(SEPARATORS).split()
        # One character per byte, whatever the script, and one space between words.
        spaced = f" {b' '.join(words).decode('latin-1')} "
        found, expressions, notices = [], [], {}
        word = counted = 0
        for end, meanings in self.automaton.iter(spaced):
            word += spaced.count(" ", counted, end)
            counted = end  # words before the phrase's closing space
            for kind, label, length in meanings:
                start = word - length
                if kind == NAME_KIND:
                    found.append((start, length, kind, label))
                elif kind == NOTICE_KIND:  # of notices with the same start, the longest counts
                    notices[start] = (start, length, kind, label)
                else:
                    expressions.append(start)
        found += notices.values()
        read = []
        if expressions:
            starts = [m.end() for m in re.finditer(rb"spdx[^0-9a-z\x80-\xff]+license[^0-9a-z\x80-\xff]+identifier\s*:", lower)]
            read = [e for at in starts if (e := expression_at(lower, at))]
        return len(words), sorted(found), read


def license_findings(
    text: Column, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES
) -> Column:
    """What a text says about licences: a struct of

    * ``n_words``: its words, after lower-casing A-Z;
    * ``found``: every place of a name or notice: first word (from 0), length in
      words, kind ('name' or 'notice') and label, in order;
    * ``expressions``: what follows identifier tags, with its labels and what it
      demands (0 permissive, 1 weak copyleft, 2 copyleft, 3 restricted; null unknown).

    Null and empty texts have no words and no findings. Texts are read whole.
    """
    names, notices = dict(names), dict(notices)

    @pandas_udf(FINDINGS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(names, notices)
        for texts in batches:
            rows = [scanner.scan(t or "") for t in texts]
            yield pd.DataFrame(
                {
                    "n_words": pd.Series([r[0] for r in rows], dtype="int64"),
                    "found": pd.Series(
                        [[dict(zip(("word", "n_words", "kind", "label"), f)) for f in r[1]] for r in rows], dtype=object
                    ),
                    "expressions": pd.Series(
                        [[dict(zip(("expression", "labels", "demands"), e)) for e in r[2]] for r in rows], dtype=object
                    ),
                }
            )

    return scan(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the stored documents name, one row per document.

    n_base, first_word and last_word tell how often and where a licence is
    named; base_labels holds the labels of those names and labels those of
    notices and identifier tags too. ``score`` is the certainty of the surest
    finding, 0 without one. ``demands`` is the most that any tag asks for.
    """
    documents = read_table(spark, tables_dir, "documents")
    rows = documents.select("doc_id", license_findings(whole_text()).alias("s")).select("doc_id", "s.*")
    rows = rows.withColumn("base", F.filter("found", lambda f: f.kind == NAME_KIND))
    labels = F.concat("found.label", F.flatten("expressions.labels"))
    certainty = [
        F.when(F.array_contains("found.kind", NAME_KIND), CERTAINTY[NAME_KIND]),
        F.when(F.array_contains("found.kind", NOTICE_KIND), CERTAINTY[NOTICE_KIND]),
        F.when(F.size("expressions") > 0, CERTAINTY[TAG_KIND]),
    ]
    return rows.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.greatest(F.lit(0.0), *certainty).alias("score"),
        F.col("expressions.expression").alias("expressions"),
        F.array_max("expressions.demands").alias("demands"),
    )
