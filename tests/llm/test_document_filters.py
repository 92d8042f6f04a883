"""Contamination, recurring lines, languages, quality and fingerprints on small made-up tables."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellnet.llm import containment, language_id, line_templates, phrase_fingerprints, quality, set_joins


def test_items_inside_documents(spark):
    item = [f"item{i}" for i in range(30)]
    partly = item[:27] + ["a", "b"]
    filler = [f"filler{i}" for i in range(3000)]
    documents = [
        (1, " ".join(filler + item + filler)), (2, " ".join(partly)), (3, " ".join(item[:15])),
        (4, "So SHORT, yes"), (5, ""), (6, None), (6, " ".join(item)),
    ]
    items = [(1, " ".join(item).upper() + "!"), (2, "so short"), (3, ""), (4, None)]
    found = containment.contained_items(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (6, 1), (4, 2)}
    empty = spark.createDataFrame(items, "item_id long, text string").limit(0)
    assert containment.contained_items(spark.createDataFrame(documents, "doc_id long, text string"), empty).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    rows = [(i, f"page {i} of the printed edition\nown line number {'abcdef'[i]} stays here\nshort") for i in range(5)]
    copy = "a line that only copies of one text have\nand a second line of the same text"
    rows += [(10 + i, copy) for i in range(6)] + [(20, ""), (21, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_dropped", F.lit("old"))
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(table).collect()}
    assert found[2].text == "own line number c stays here\nshort" and found[2].n_dropped == 1
    assert all(found[10 + i].text == copy for i in range(6))
    assert found[20].text == found[21].text == ""


def test_lines_of_unrelated_documents_go_despite_copies_and_repeats(spark):
    def own(i, n):
        return [" ".join(f"w{chr(97 + i)}{chr(97 + j)}{chr(97 + k)}" for k in range(12)) for j in range(n)]

    repeated = "this line stands three times in each text"
    outvoted = "this line stands in many copies of one text"
    header = [f"common heading {c} above all texts of the site" for c in "abcdefghij"]
    texts = [[repeated, *own(i, 3), repeated, repeated] for i in range(4)]
    texts += [[outvoted, *own(i, 4)] for i in range(4, 8)] + [[outvoted, *own(7, 4)]] * 30
    texts += [header + own(i, 5) for i in range(8, 20)]
    edited = [own(20, 6) for _ in range(12)]
    for i, lines in enumerate(edited):
        lines[i % 6] += f" changed{'abcdefghijkl'[i]}"
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts + edited)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_templates.drop_recurring_lines(table).collect()}
    common = {repeated, outvoted, *header}
    assert found == {i: [x for x in text.split("\n") if x not in common] for i, text in rows}


def test_languages_of_held_out_texts(spark):
    words = {"xx": "lorem ipsum dolor sit amet", "yy": "quick brown foxes jump over"}
    rows = [(i, lang, " ".join(np.random.default_rng(i).permutation(words[lang].split() * 4))) for i, lang in enumerate(["xx", "yy"] * 10)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    samples = language_id.language_samples(table.where("doc_id < 14"))
    asked = table.where("doc_id >= 14").union(spark.createDataFrame([(0, "und", "12 !"), (1, "und", None)], table.schema))
    answers = asked.select("lang", language_id.language(F.col("text"), samples).alias("found"))
    assert all(r.lang == r.found.lang_pred and 0 <= r.found.score <= 1 for r in answers.collect())
    strict = asked.select(language_id.language(F.col("text"), samples, narrow_margin=1.0).alias("found"))
    assert {r.found.lang_pred for r in strict.collect()} == {"und"}
    assert language_id.language_samples(table.limit(0)) == {}


def test_quality_of_held_out_texts(spark):
    good = "Plain words follow each other, as they do. A sentence {} ends here."
    bad = "BUY!! NOW!! {}!! NOW NOW NOW $$$ ### | |"
    rows = [(i, (good if i % 2 else bad).format(f"w{i}"), i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 30").select("doc_id", "quality"))
    scores = table.where("doc_id >= 30").select("quality", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.quality == 1) for r in scores)
    unlabelled = quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality").limit(0))
    assert table.select(quality.quality_score(F.col("text"), unlabelled).alias("s")).agg(F.max("s")).first()[0] == 0


def test_fingerprints_of_copies_and_others(spark, documents):
    prints = {r.doc_id: r.f for r in documents.select("doc_id", phrase_fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[1] == prints[2] and prints[7] == prints[8] == prints[9] == ""
    overlap = phrase_fingerprints.hash_overlap
    assert overlap(prints[1], prints[2]) == overlap("", "") == 1
    assert overlap(prints[1], prints[3]) > 0.6 > overlap(prints[1], prints[4]) > overlap(prints[1], prints[5]) == 0


def test_compared_fingerprints_equal_single_ones(documents):
    texts = documents.withColumn("other", F.lag("text").over(Window.orderBy("doc_id")))
    one, other = (phrase_fingerprints.fingerprint(F.col(c)) for c in ("text", "other"))
    both = phrase_fingerprints.compared_fingerprints(F.col("text"), F.col("other"), F.col("text")).alias("c")
    for r in texts.select(both, one.alias("one"), other.alias("other")).collect():
        assert r.c.fingerprint == r.one == r.c.others[1].fingerprint
        assert (r.c.others[0].fingerprint, r.c.others[1].likeness) == (r.other, 1.0)
        assert r.c.others[0].likeness == phrase_fingerprints.hash_overlap(r.one, r.other)


def own_words(name, count):
    """Made-up words that no other name gets."""
    digits = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"{name}x{i}".translate(digits) for i in range(count))


def test_fields_sentences_and_short_lines(spark):
    letters = [a + b for a in "abcdefgh" for b in "klmnopqr"][:60]
    passage = ". ".join(own_words(f"common{i}", 15) for i in range(4)) + "."
    planted = [
        lambda n: f"Posted by {n} in News today",
        lambda n: f"This story was written by {n} for our readers and checked by {n[::-1]} before it went to print",
        lambda n: "Accept all cookies",
    ]
    rows = [(k * 100 + i, f"{own_words(f'{k}a{i}', 40)}\n{line(n)}\nlast {n}") for k, line in enumerate(planted) for i, n in enumerate(letters)]
    inside = [(1000 + i, f"{own_words(f'b{i}', 30)}. {passage} {own_words(f'c{i}', 30)}.") for i in range(5)]
    two = [(2000 + i, f"{own_words(f'd{i}', 30)}\nonly two texts have this line") for i in range(2)]
    table = spark.createDataFrame(rows + inside + two, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table).collect()}
    assert {i: found[i] for i, _ in rows} == {i: "\n".join(text.split("\n")[::2]) for i, text in rows}
    assert {i: found[i] for i, _ in inside} == {i: text.replace(passage + " ", "") for i, text in inside}
    assert {i: found[i] for i, _ in two} == {i: text.split("\n")[0] for i, text in two}


def test_columns_with_clashing_names_stay(spark):
    names = ["id", "doc", "row_id", "dropped_id", "dropped_places", "part", "a.b"]
    rows = [(i % 3, f"{own_words(f'e{i}', 20)}\na line that is in all of the texts", *range(i, i + 7)) for i in range(4)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    cleaned = line_templates.drop_recurring_lines(table)
    assert cleaned.columns == [*table.columns, "n_dropped"]
    assert sorted((r[0], r[1], *r[2:9]) for r in cleaned.collect()) == sorted((r[0], r[1].split("\n")[0], *r[2:]) for r in rows)
    kept = set_joins.drop_similar(table.union(table.limit(1)))
    assert kept.columns == table.columns and sorted(map(tuple, kept.collect())) == sorted(rows)
    assert line_templates.drop_recurring_lines(table.limit(0)).count() == 0
