"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor would: each phrase is the shortest
run of words not met as a phrase before. Texts that compress well together
share phrases, so the overlap of phrase sets measures likeness. A fingerprint
keeps the smallest hashes of the set, from which that overlap is estimated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: Hashes that a fingerprint keeps; each is eight hexadecimal digits.
HASHES = 64
#: Longer words are read character by character, as are scripts without spaces.
LONGEST_WORD = 24


def phrases(text: str) -> set[str]:
    """The dictionary that a Lempel-Ziv parse of the text's words builds."""
    words = text.split()
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [part for w in words for part in (w if len(w) > LONGEST_WORD else (w,))]
    known: set[str] = set()
    phrase = ""
    for word in words:
        phrase += " " + word
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def smallest_hashes(known: set[str]) -> str:
    """The smallest distinct hashes of a set of phrases, ascending, as hexadecimal digits."""
    codes = np.fromiter(
        (zlib.crc32(p.encode("utf-8", "replace")) for p in known), dtype=np.uint32, count=len(known)
    )
    # Spread the check sums evenly; the steps can be undone, so none coincide.
    codes ^= codes >> np.uint32(16)
    codes *= np.uint32(0x45D9F3B)
    codes ^= codes >> np.uint32(16)
    codes *= np.uint32(0x45D9F3B)
    codes ^= codes >> np.uint32(16)
    return np.unique(codes)[:HASHES].astype(">u4").tobytes().hex()


def hash_overlap(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprinted texts have in common (1 if both have none)."""
    left = {a[i : i + 8] for i in range(0, len(a), 8)}
    right = {b[i : i + 8] for i in range(0, len(b), 8)}
    union = sorted(left | right)[:HASHES]
    return sum(h in left and h in right for h in union) / len(union) if union else 1.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of ``text``; equal texts have equal ones. Null and blank texts have ""."""

    @pandas_udf("string")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([smallest_hashes(phrases(t or "")) for t in texts], dtype=object)

    return fingerprints(text)


def likeness(first: Column, second: Column) -> Column:
    """Likeness of two fingerprints, from 0 to 1; a null one counts as that of an empty text."""

    @pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([hash_overlap(x or "", y or "") for x, y in zip(a, b)], dtype="float64")

    return compare(first, second)


def compared_fingerprints(text: Column, *others: Column) -> Column:
    """Fingerprint of ``text``, and of each other text with its likeness to it.

    A struct of ``fingerprint`` and ``others``, an array of ``fingerprint`` and
    ``likeness``. Null counts as empty. One worker does it all, and texts that
    the row before had too are not parsed again.
    """

    @pandas_udf("fingerprint string, others array<struct<fingerprint: string, likeness: double>>")
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        before: dict[str, str] = {}
        for columns in batches:
            prints, likenesses = [], []
            for row in zip(*columns):
                now = {}
                for t in row:
                    t = t or ""
                    if t not in now:
                        now[t] = before[t] if t in before else smallest_hashes(phrases(t))
                before = now
                first, *rest = [now[t or ""] for t in row]
                prints.append(first)
                likenesses.append([{"fingerprint": o, "likeness": hash_overlap(first, o)} for o in rest])
            yield pd.DataFrame({"fingerprint": prints, "others": pd.Series(likenesses, dtype=object)})

    return compare(text, *others)
