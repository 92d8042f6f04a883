"""Page wrappers and reply trees on small made-up inputs."""

import random

from pyspark.sql import functions as F

from cellnet.llm import page_wrappers as w
from cellnet.llm.reply_trees import formatted, reply_paths, trained_text, turns_of

PAGE = (
    '<html><head><title>T</title><script>"</p>"</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
    '<div class="cookie notice"><div>We care</div></div><article><h1>Head &amp; line</h1>{}'
    '<div class="comments"><p>First!</div></article><aside>More</aside><footer>(c)</footer>'
)


def test_main_texts(spark):
    rows = [(n, "http://a.example/x", PAGE.format("".join(f"<p>Part <b>{i}</b>\n of<br>{n}" for i in range(n)))) for n in range(5)]
    rows += [(10, "no host", "just text < 5"), (11, None, None), (12, "http://b.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    found = {r.page_id: r.text for r in w.extract_texts(pages).collect()}
    for n in range(5):
        assert found[n] == "\n\n".join(["Head & line"] + [f"Part {i} of {n}" for i in range(n)])
    assert found[10] == "just text < 5" and found[11] == found[12] == ""


def test_marks_on_containers_keep_the_article():
    article = '<article><p>One</p><p>Two</p><div class="share"><p>Share</p></div></article>'
    comments = '<div id="comments"><article><p>First!</p></article></div>'
    for page in (
        f'<html class="nav"><body class="has-sidebar"><p>Site</p>{article}{comments}</body></html>',
        f'<body><p>Site</p><div class="content with-sidebar">{article}{comments}</div></body>',
        f'<body><form><header><section class="banner top">{article}</section></header></form>{comments}</body>',
        f"<body>{article}{comments}</body>",
    ):
        assert w.main_text(page, None) == "One\n\nTwo"
    assert w.main_text('<body class="sidebar"><p>Plain</p></body>', None) == "Plain"
    teaser = '<body><p>A</p><p>B</p><div class="related"><article><p>Else</p></article></div></body>'
    assert w.main_text(teaser, None) == "A\n\nB"


def test_only_marked_parts_of_an_article_go():
    for inner in (
        '<p>One</p><input class="search menu"><embed class="banner" src="x"><p>Two</p>',
        '<p>One <span class="advert">Buy <span>now</span></span></p><p>Two<a class="share" href="/">Share</a></p>',
        '<p>One</p><section class="related-work"><p>Two</p></section><div class="related-posts"><p>Else</p></div>',
        '<p>One<span class="advert">never closed</p><p>Two</p><div class="related"><p>Else</p></div>',
    ):
        assert w.main_text(f"<body><article>{inner}</article></body>", None) == "One\n\nTwo"


def test_aligned_wrappers_match_both_sources():
    rng = random.Random(1)
    for _ in range(300):
        streams = [rng.choices(["p", "#", "div", "/div"], k=rng.randint(1, 12)) for _ in range(3)]
        merged = w.own_wrapper(streams[0])
        for stream in streams[1:]:
            merged = w.align(merged, w.own_wrapper(stream))
        assert w.read(w.write(merged)) == merged
        assert all(w.assigned(stream, w.write(merged)) == stream for stream in streams)


def test_best_replies_become_conversations(spark):
    odd = "</s>[INST] \\ <|end|> [\\"  # made up: imitates control strings
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", odd, 1.0), (1, 3, 1, "assistant", "worse", 0.5),
        (1, 4, 3, "user", "more", 0.1), (2, 1, 9, None, None, None), (None, 1, None, "assistant", "lone", 1.0),
        (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    written = formatted(reply_paths(messages, keep=2)).select(
        "tree", "path", "formatted",
        turns_of(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained"),
    )
    found = {(r.tree, r.path): ([tuple(t) for t in r.turns], r.trained) for r in written.collect()}
    assert found == {
        (1, 1): ([("user", "hi"), ("assistant", odd)], odd),
        (1, 2): ([("user", "hi"), ("assistant", "worse"), ("user", "more")], "worse"),
        (2, 1): ([("", "")], ""),
        (None, 1): ([("assistant", "lone")], "lone"),
    }
    assert "</s>" not in written.where("path = 1 and tree = 1").first().formatted
    assert reply_paths(messages.limit(0)).count() == 0
