"""Hard negatives against a plain search over all pairs."""

import numpy as np

from cellnet.llm.hard_negatives import BlockIndex, embedding_negatives, hard_negatives


def plain_search(rows, is_anchor, positives=5, negatives=3):
    """All scores of all pairs, sorted. ``rows`` are (id, label, vector)."""
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(a[2], b[2]))
    out = []
    for a in filter(is_anchor, rows):
        ranked = sorted(((-score(a, r), r[0], r[1]) for r in rows if r[0] != a[0]))
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:positives]:
            fitting = [r for r in ranked if r[2] != a[1] and -50 * p <= -100 * r[0] <= -95 * p][:negatives]
            out += [(a[0], positive, k, n, -p, -s) for k, (s, n, _) in enumerate(fitting, 1)]
    return sorted(out)


def made_up_rows(count, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 60, (4, width))
    labels = rng.integers(0, 5, count)
    vectors = np.rint(centres[rng.integers(0, 4, count)] + rng.normal(0, 40, (count, width))).astype(int)
    vectors[count // 2 :: 9] = vectors[0]  # ties
    return [(int(i), int(l), v.tolist()) for i, l, v in zip(range(count), labels, vectors)]


def test_equals_a_search_over_all_pairs(spark):
    rows = made_up_rows(400, 12, 1) + [(1000, 1, [0] * 12), (1010, 2, [-5] * 12), (1020, 3, [1, 2])]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<long>").repartition(3)
    got = hard_negatives(frame, "id % 10 = 0", anchors_at_a_time=16).collect()
    assert sorted(map(tuple, got)) == plain_search(rows, lambda r: r[0] % 10 == 0)
    assert len(got) > 100


def test_index_finds_every_row_above_the_threshold():
    rng = np.random.default_rng(2)
    rows, anchors = np.rint(rng.normal(0, 50, (300, 40))), np.rint(rng.normal(0, 50, (7, 40)))
    thresholds = np.full(7, 15_000.0)
    reach = (thresholds / np.sqrt((anchors**2).sum(axis=1))).min()
    index = BlockIndex(rows, reach)
    assert 0 < (index.lists == 0).mean()  # some dimensions are left out
    a, r, s = index.search(anchors, thresholds)
    expected = {(i, j, v) for (i, j), v in np.ndenumerate(anchors @ rows.T) if v >= 15_000}
    assert set(zip(a.tolist(), r.tolist(), s.tolist())) == expected


def test_odd_rows(spark):
    schema = "vec_id long, label int, embedding array<float>, id string"
    good = [(0, 1, [1.0, 0.0], "x"), (1, 1, [0.9, 0.0], "x"), (2, 2, [0.7, 0.0], "x")]
    odd = [
        (3, None, [0.7, 0.0], "no label"),
        (4, 2, None, None),
        (5, 2, [0.7, None], None),
        (6, 2, [float("nan"), 0.0], None),
        (7, 2, [float("inf"), 0.0], None),
        (None, 2, [0.7, 0.0], None),
        (2, 2, [0.7, 0.0], "a repeated row"),
    ]
    got = embedding_negatives(spark.createDataFrame(good + odd, schema)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 230, 256 * 179)]
    assert embedding_negatives(spark.createDataFrame([], schema)).count() == 0
