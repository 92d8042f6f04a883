"""Token alignment against a plain comparison of byte ranges."""

import hashlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from cellnet.llm import token_alignment as ta
from cellnet.llm.documents import tokenizer_file

TEXTS = [
    "Plain words, aligned.",
    "Unbelievably long compoundwords  and\n\n gaps\t",
    "<|endoftext|> and </s> are text here",
    "日本語 😀 é naïve",
    "a ▁ b",  # one side spells this sign as a space
    "",
    None,
    " ",
    "\x00a",
    "Plain words, aligned.",
    "again and again " * 20_000,
]


def plain_alignment(text, vocabulary, aligner):
    """(a ids, b ids, their ends) by the tokenizers' own libraries."""
    if not text:
        return None
    ids = vocabulary.encode(" " + text, add_special_tokens=False).ids, aligner.b.processor.encode(text)
    spelled = [[e.spelling[i] for i in side] for e, side in zip((aligner.a, aligner.b), ids)]
    if any(b"".join(s) != b" " + text.encode() for s in spelled):
        return None
    return *ids, *(np.cumsum([len(s) for s in side]).tolist() for side in spelled)


def test_equals_a_comparison_of_ranges(spark, tmp_path):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligner = ta.Aligner(*(open(f, "rb").read() for f in files))
    vocabulary = Tokenizer.from_file(files[0])
    vocabulary.encode_special_tokens = True
    aligned = [plain_alignment(t, vocabulary, aligner) for t in TEXTS]
    links = [[(a, b) for a, x in zip(r[0], r[2]) for b in [dict(zip(r[3], r[1])).get(x)] if b is not None] if r and len(r[0]) < 100 else None for r in aligned]
    long = aligned[-1]
    by_end = dict(zip(long[3], long[1]))
    links[-1] = [(a, by_end[x]) for a, x in zip(long[0], long[2]) if x in by_end]
    counts = Counter(pair for r in links if r for pair in r)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in ta.document_alignments(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, (r, pairs) in enumerate(zip(aligned, links)):
        if r is None:
            assert tuple(got[i])[1:8] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, a_ends, b_ends = r
        groups, sides = [], [list(zip(a, a_ends)), list(zip(b, b_ends))]
        for cut in sorted(set(a_ends) & set(b_ends)):
            taken = []
            for side in sides:
                size = next(k for k, (_, end) in enumerate(side, 1) if end == cut)
                taken.append(",".join(str(x) for x, _ in side[:size]))
                del side[:size]
            groups.append("|".join(taken))
        expected = (
            len(a),
            len(b),
            len(groups),
            len(pairs),
            sum(counts[p] == most[p[1]] for p in pairs),
            sum(counts[p] for p in pairs),
            hashlib.sha256(";".join(groups).encode()).hexdigest(),
        )
        assert tuple(got[i])[1:8] == expected, TEXTS[i][:40]


def test_products_link_overlapping_and_grouped_tokens():
    # Made-up tokens over ten bytes, by their ends.
    a = ta.TokenLists(np.arange(4), np.array([2, 5, 6, 10]))
    b = ta.TokenLists(np.arange(3), np.array([3, 6, 10]))
    found = ta.Alignment(a, b)
    assert [tuple(map(int, x)) for x in zip(*found.overlaps())] == [(0, 0, 2), (1, 0, 1), (1, 1, 2), (2, 1, 1), (3, 2, 4)]
    grouped = [tuple(map(int, x)) for x in zip(*found.shared_groups())]
    assert grouped == [(i, j) for i in range(3) for j in range(2)] + [(3, 2)]
    assert found.shared_group_links().tolist() == [2, 2, 2, 1]
