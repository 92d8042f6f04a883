"""Groups of similar documents against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from cellnet.llm.components import connected_components
from cellnet.llm.set_joins import drop_similar, similar_groups


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(rows):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0]
    for _ in rows:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    common = [f"c{i}" for i in range(12)]
    rows = []
    for start in range(12):
        text = common + [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 20, 90]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 5)}"
            rows.append((len(rows) * 3 + 1, " ".join(copy[rng.choice([0, 0, 2]) :])))
    rows += [(1000, "a b"), (1001, "A  b"), (1002, "a"), (1003, ""), (1004, None), (1005, " ")]
    found = similar_groups(spark.createDataFrame(rows, "id long, text string").repartition(3))
    assert {r.id: (r.n_shingles, r.component) for r in found.collect()} == groups_by_all_pairs(rows)


def test_one_document_of_each_group_stays(spark, documents):
    kept = drop_similar(documents.withColumn("size", F.lit("kept")))
    assert kept.columns == ["doc_id", "text", "size"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 8, 9, 10]
    unnamed = documents.withColumn("doc_id", F.lit(None).cast("long"))
    assert drop_similar(unnamed).count() == 7
    assert drop_similar(documents.limit(0)).count() == 0


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}
