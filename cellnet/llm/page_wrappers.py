"""Main text of web pages, found with wrappers inferred from each host's pages.

A page is a stream of block tags and text slots. A wrapper is a regular
expression without alternatives over such streams. Each page starts as its own
wrapper, in which neighbouring repetitions become repeated groups. The wrappers
of a host are aligned one after another: what matches stays, what does not
becomes optional. Slots are typed by the elements around them: texts of an
article, of menus, notices and the like, and others; only slots of one type
align. Matching a page against its host's wrapper assigns each text to a slot.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cellnet.llm.documents import read_table, stored, whole_text

#: Text slots: any, as read; and typed as in an article, outside one, and in menus and the like.
TEXT, ARTICLE_TEXT, OTHER_TEXT, ASIDE_TEXT = "#", "#article", "#other", "#aside"
#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that may end without an end tag; they last until the next block.
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6 hr".split())
#: Elements without content, which have no end tag.
VOID = frozenset("area base basefont col embed frame input link meta param source track".split())
#: Elements that never hold article text.
ASIDE = frozenset(
    "head title nav footer aside form button select dialog menu iframe object svg template".split()
)
#: Words in a class, id or role that mark an element as no part of the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|comments?|respond|sidebar"
    r"|nav|navbar|navigation|menu|footer|masthead|cookies?|consent|notices?|alert|newsletter|subscribe"
    r"|social|share|sharing|related(?:[_-](?:posts?|articles?|links?|stories|content))?|breadcrumbs?|pagination|popup|modal|disqus)(?:$|[\s_-])(?<!related-)(?<!related_)",
    re.IGNORECASE,
)
ARTICLE = frozenset(["article", "main"])
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Wrappers with more characters in all than this are joined, not broadcast.
BROADCAST_CHARACTERS = 32_000_000
#: Groups into which the shapes of one host are dealt for a first alignment.
DEALS = 16


def names_in(attributes: str) -> str:
    """The class, id and role of a tag, given its attributes."""
    return " ".join("".join(found) for found in NAMES.findall(attributes))


def blocks(page: str) -> tuple[list[str], list[str]]:
    """The page's stream of block tags and text slots, and the texts of the slots.

    Marked elements inside a line, such as an advert in a span, are left out
    up to their end or that of the block.
    """
    labels: list[str] = []
    texts: list[str] = []
    pending, at = [], 0
    marked, depth = "", 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        if text:
            labels.append(TEXT)
            texts.append(text)
        pending.clear()

    for match in MARKUP.finditer(page):
        if not marked:
            pending.append(page[at : match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if name == "br":
            pending.append(" ")
        if not name:
            continue
        if name in INLINE:
            if marked:
                depth += (name == marked) * (-1 if match[2] else 1)
                marked = marked if depth else ""
            elif match[4] and not match[2] and name not in ("br", "img", "wbr") and ASIDE_WORDS.search(names_in(match[4])):
                marked, depth = name, 1
            continue
        close()
        marked = ""
        if name in VOID:
            continue
        if match[2]:
            if name not in OPEN_ENDED:
                labels.append("/" + name)
        else:
            named = names_in(match[4]) if match[4] else ""
            labels.append(name + "!" if named and ASIDE_WORDS.search(named) else name)
    if not marked:
        pending.append(page[at:])
    close()
    return typed(labels), texts


class Group(NamedTuple):
    """A run of labels in a wrapper, which may repeat or be absent."""

    labels: tuple[str, ...]
    repeated: bool = False
    optional: bool = False


Wrapper = list[Group]
REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)


def own_wrapper(labels: list[str]) -> Wrapper:
    """A page's stream with neighbouring repetitions folded into repeated groups."""
    names = sorted(set(labels))
    sign = {name: chr(0x100 + i) for i, name in enumerate(names)}
    stream = "".join(map(sign.__getitem__, labels))
    wrapper, at = [], 0
    for match in REPEAT.finditer(stream):
        wrapper += [Group((label,)) for label in labels[at : match.start()]]
        wrapper.append(Group(tuple(labels[match.start() : match.end(1)]), repeated=True))
        at = match.end()
    return joined_repeats(wrapper + [Group((label,)) for label in labels[at:]])


def joined_repeats(wrapper: Iterable[Group]) -> Wrapper:
    """Join neighbouring groups with the same labels, and single copies beside a repetition."""
    out: Wrapper = []
    for group in wrapper:
        if out and out[-1].labels == group.labels:
            out[-1] = Group(group.labels, True, out[-1].optional and group.optional)
            continue
        out.append(group)
        size = len(group.labels)
        if group.repeated and size > 1 and len(out) > size:
            before = out[-1 - size : -1]
            if tuple(g.labels for g in before) == tuple((x,) for x in group.labels) and not any(
                g.repeated or g.optional for g in before
            ):
                out[-1 - size :] = [group]
    return out


def align(first: Wrapper, second: Wrapper) -> Wrapper:
    """A wrapper that matches what either of two wrappers matches."""
    merged: Wrapper = []
    matcher = SequenceMatcher(None, [g.labels for g in first], [g.labels for g in second], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [
                Group(x.labels, x.repeated or y.repeated, x.optional or y.optional)
                for x, y in zip(first[a:b], second[c:d])
            ]
        else:
            merged += [g._replace(optional=True) for g in first[a:b] + second[c:d]]
    return joined_repeats(merged)


def write(wrapper: Wrapper) -> str:
    """The wrapper as text: groups with the suffix of their kind, as in regular expressions."""
    suffix = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
    return " ".join(f"({','.join(g.labels)}){suffix[g.repeated, g.optional]}" for g in wrapper)


def read(text: str) -> Wrapper:
    groups = (part.rpartition(")") for part in text.split(" ") if part)
    return [Group(tuple(g[1:].split(",")), s in ("+", "*"), s in ("?", "*")) for g, _, s in groups]


def hidden_article(labels: list[str]) -> tuple[int, list[int]]:
    """Text slots of the largest article inside elements marked as none, and the places of these elements."""
    slots, best = 0, (0, [])
    opened: list[tuple[str, int, int]] = []
    for place, label in enumerate([*labels, "/"]):
        name = label.rstrip("!")
        if label == TEXT:
            slots += 1
        elif name[0] != "/":
            if name not in OPEN_ENDED:
                opened.append((name, place, slots))
        elif name == "/" or any(name[1:] == x for x, _, _ in opened):
            while opened:
                ended, _, before = opened.pop()
                if ended in ARTICLE and slots - before > best[0] and not any(x in ASIDE - {"form"} for x, _, _ in opened):
                    marked = [at for x, at, _ in opened if labels[at] != x or x in ("form", "header")]
                    best = (slots - before, marked) if marked else best
                if ended == name[1:]:
                    break
    return best


def typed(labels: list[str]) -> list[str]:
    """The stream with its text slots typed by the elements that are open around them.

    Marks on the whole page, or on elements around its largest article, say
    what else these hold; they don't make the article a menu or notice.
    """
    labels = [label.rstrip("!") if label in ("html!", "body!") else label for label in labels]
    out = typed_as_marked(labels)
    while True:
        size, around = hidden_article(labels)
        if size <= out.count(ARTICLE_TEXT) or size < out.count(OTHER_TEXT):
            return out
        for place in around:
            labels[place] = "div"
        out = typed_as_marked(labels)


def typed_as_marked(labels: list[str]) -> list[str]:
    """The stream with its text slots typed, where every mark counts."""
    out, aside, depth, skipped, article = [], "", 0, False, 0
    for label in labels:
        name = label.rstrip("!")
        if label == TEXT:
            label = ASIDE_TEXT if aside or skipped else ARTICLE_TEXT if article else OTHER_TEXT
        elif aside:
            depth += (name == aside) - (name == "/" + aside)
            aside = aside if depth else ""
        elif name in OPEN_ENDED:
            skipped = label != name
        else:
            skipped = False
            if name in ARTICLE:
                article += 1
            elif name[0] == "/" and name[1:] in ARTICLE:
                article = max(0, article - 1)
            elif label != name or name in ASIDE or name == "header" and not article:
                aside, depth = name, 1
        out.append(label)
    return out


@lru_cache(maxsize=256)
def matcher_of(wrapper: str) -> tuple[re.Pattern, dict[str, str], Wrapper]:
    """A pattern with one group for each of the wrapper's, the signs of its labels, and its groups."""
    groups = read(wrapper)
    names = sorted({label for g in groups for label in g.labels})
    sign = {name: chr(0x100 + i) for i, name in enumerate(names)}
    times = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
    parts = (f"((?:{''.join(sign[x] for x in g.labels)}){times[g.repeated, g.optional]})" for g in groups)
    return re.compile("".join(parts), re.DOTALL), sign, groups


def assigned(labels: list[str], wrapper: str) -> list[str] | None:
    """The wrapper's label for each of the stream's, or None if the wrapper does not match."""
    pattern, sign, groups = matcher_of(wrapper)
    match = pattern.fullmatch("".join(sign.get(label, " ") for label in labels))
    if not match:
        return None
    lengths = (match.end(i) - match.start(i) for i in range(1, len(groups) + 1))
    return [label for g, length in zip(groups, lengths) for label in g.labels * (length // len(g.labels))]


def main_text(page: str | None, wrapper: str | None) -> str:
    """Article text of a page; blocks are separated by an empty line.

    A page that its wrapper does not match is read with its own stream. Where
    a page has article slots, only their texts count; else all but those of
    menus and the like.
    """
    labels, texts = blocks(page or "")
    slots = wrapper and assigned(labels, wrapper) or labels
    slots = [label for label in slots if label.startswith(TEXT)]
    wanted = ARTICLE_TEXT if ARTICLE_TEXT in slots else OTHER_TEXT
    return "\n\n".join(text for text, slot in zip(texts, slots) if slot == wanted)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host, from all pages with columns host and html."""

    @pandas_udf("string")
    def shape(batch: pd.Series) -> pd.Series:
        return pd.Series([write(own_wrapper(blocks(p or "")[0])) for p in batch], dtype=object)

    def merge(keys: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: Wrapper | None = None
        for batch in batches:
            for text in sorted(batch["wrapper"]):
                merged = read(text) if merged is None else align(merged, read(text))
        yield pd.DataFrame({"host": [keys[0]], "wrapper": [write(merged or [])]})

    shapes = pages.select("host", shape(F.col("html")).alias("wrapper")).distinct()
    schema = "host string, wrapper string"
    dealt = shapes.groupBy("host", F.pmod(F.hash("wrapper"), F.lit(DEALS)).alias("deal"))
    return dealt.applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)


def extract_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to pages with columns url and html.

    Null and empty pages give an empty text; pages without a readable host
    share one wrapper. Columns named text or host are replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    hosted = pages.drop("text", "wrapper").withColumn("host", host)
    wrappers = stored(host_wrappers(hosted), "wrappers")
    characters = wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0
    if characters <= BROADCAST_CHARACTERS:
        wrappers = F.broadcast(wrappers)

    @pandas_udf("string")
    def text(page: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, w) for p, w in zip(page, wrapper)], dtype=object)

    return (
        hosted.join(wrappers, "host", "left")
        .withColumn("text", text(F.col("html"), F.col("wrapper")))
        .drop("host", "wrapper")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", whole_text("html").alias("html"))
    return extract_texts(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
