"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks: text that no block element divides. Each
block is described by its ancestors' tags, classes and ids and by its text.
The field labels the blocks of a page together, main text or not, by Viterbi
decoding. It is trained on labelled pages; `made_up_pages` gives a set.

Nulls: null or empty html has no block, and so an empty text. Repeated rows
give the same text. An empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.tables import pages

#: What a tag holds before its end. A tag that is cut off by the next one is text.
INSIDE = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea)\b{INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({INSIDE})>|<[!?][^<>]*+>|[^<]+|<", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PARTS = re.compile(r"[a-z]+")
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open paragraph, list item or the like of the same kind.
CLOSED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

PAGES, PASSES, RATE = 600, 16, 0.2


class OpenTags:
    """The open elements of a page, the traits of its block elements in page
    order, and how many elements of each tag are open."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, list[str]]] = []
        self.traits: dict[str, int] = {}
        self.count: Counter[str] = Counter()

    def open(self, tag: str, traits: list[str]) -> None:
        self.tags.append((tag, traits))
        self.count[tag] += 1
        for trait in traits if tag not in INLINE else ():
            self.traits[trait] = self.traits.get(trait, 0) + 1

    def close(self, at: int) -> None:
        """Closes the element at this depth and all within it."""
        while len(self.tags) > at:
            tag, traits = self.tags.pop()
            self.count[tag] -= 1
            for trait in traits if tag not in INLINE else ():
                self.traits[trait] -= 1
                if not self.traits[trait]:
                    del self.traits[trait]

    def end(self, tag: str) -> None:
        """An end tag. One of an inline element does not reach beyond its block."""
        for at in range(len(self.tags) - 1, -1, -1) if self.count[tag] else ():
            if self.tags[at][0] == tag:
                self.close(at)
                break
            if tag in INLINE and self.tags[at][0] not in INLINE:
                break

    def make_room(self, tag: str) -> None:
        """Closes what a new block element ends: an open paragraph, or the item before."""
        ended = CLOSED_BY_NEXT.get(tag, "").split()
        for at in range(len(self.tags) - 1, -1, -1) if any(self.count[x] for x in ("p", *ended)) else ():
            name = self.tags[at][0]
            if name == "p" or name in ended:
                self.close(at)
                break
            if name not in INLINE and not ended or name in ("ul", "ol", "dl", "table", "select"):
                break


def blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, traits of its ancestors, share of its characters in links) of
    each leaf block that has text, in page order."""
    out, opened = [], OpenTags()
    text: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            out.append((joined, tuple(opened.traits), linked / max(1, sum(map(len, text)))))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        whole, tag = token[0], (token[3] or "").lower()
        if not tag:
            if whole[0] != "<" or whole == "<":
                text.append(whole)
                linked += len(whole) * (opened.count["a"] > 0)
            continue
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            end_block()
        if token[2]:
            opened.end(tag)
            continue
        if tag not in INLINE:
            opened.make_room(tag)
        if tag not in VOID:
            traits = [f"<{tag}>"]
            for found in NAMED.finditer(token[4] or ""):
                traits += [f".{part}" for part in PARTS.findall((found[1] or found[2] or found[3] or "").lower())]
            opened.open(tag, traits)
    end_block()
    return out


def features(block: tuple[str, tuple[str, ...], float]) -> list[str]:
    """Traits of the ancestors, and coarse traits of the text."""
    text, traits, linked = block
    inside = [x for x in traits if x not in ("<html>", "<body>")]
    return [*traits, f"outermost {inside[0] if inside else ''}", f"size {min(5, len(text).bit_length() // 2)}", f"links {round(2 * linked)}", f"ends {text[-1] in '.!?:'}", "bias"]


class Field:
    """Weights of the main-text label per feature, and of label pairs."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = np.zeros((2, 2))

    def scores(self, page: list[list[str]]) -> np.ndarray:
        return np.array([sum(self.weights.get(x, 0.0) for x in names) for names in page])

    def learn(self, page: list[list[str]], labels: list[int], rate: float) -> None:
        """One step up the likelihood of a page's labels."""
        node = np.stack([np.zeros(len(page)), self.scores(page)], axis=1)
        ahead, back = node.copy(), np.zeros_like(node)
        for i in range(1, len(page)):
            ahead[i] += np.logaddexp(ahead[i - 1, 0] + self.pairs[0], ahead[i - 1, 1] + self.pairs[1])
        for i in range(len(page) - 2, -1, -1):
            onward = self.pairs + node[i + 1] + back[i + 1]
            back[i] = np.logaddexp(onward[:, 0], onward[:, 1])
        total = np.logaddexp(*ahead[-1])
        main = np.exp(ahead[:, 1] + back[:, 1] - total)
        for names, label, share in zip(page, labels, main):
            for name in names:
                self.weights[name] = self.weights.get(name, 0.0) + rate * (label - float(share))
        slope = np.zeros((2, 2))
        for i in range(1, len(page)):
            slope -= np.exp(ahead[i - 1][:, None] + self.pairs + node[i] + back[i] - total)
            slope[labels[i - 1], labels[i]] += 1
        self.pairs += rate * slope

    def decode(self, page: list[list[str]]) -> list[int]:
        """The likeliest labels of a page's blocks together."""
        (stay, to_main), (to_rest, keep) = self.pairs.tolist()
        rest, main, came = 0.0, 0.0, []
        for i, score in enumerate(self.scores(page).tolist()):
            if i:
                into_rest, into_main = main + to_rest > rest + stay, main + keep > rest + to_main
                came.append((into_rest, into_main))
                rest, main = max(main + to_rest, rest + stay), max(main + keep, rest + to_main)
            main += score
        labels = [int(main > rest)]
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        return labels[::-1] if page else []


def made_up_pages(count: int = PAGES, seed: int = 5) -> Iterator[tuple[str, set[str]]]:
    """Invented pages with the texts of their main blocks. Layouts, names and
    texts vary; the same kinds of text stand in and around the article."""
    rng = random.Random(seed)
    number = 0

    def text(most: int) -> str:
        nonlocal number
        number += 1
        end = rng.choice([".", ".", "", "!", "?", "%%%", ","])
        return f"w{number} " + " ".join(rng.choice(["la", "story", "of", "ein", "42", "&amp;", "said", "###", "que"]) for _ in range(rng.randint(0, most))) + end

    element = lambda tag, names, inside: f"<{tag}{f' {rng.choice(['class', 'id'])}="{rng.choice(names)}"' if names else ''}>{inside}</{tag}>"
    around = [
        ("nav", ["", "menu", "nav main-nav", "breadcrumb"]), ("div", ["menu", "navbar", "navigation", "breadcrumbs", "nav"]),
        ("header", ["", "site-header", "top"]), ("div", ["header", "masthead", "banner"]), ("footer", ["", "site-footer"]), ("div", ["footer", "copyright"]),
        ("aside", ["", "sidebar", "related"]), ("div", ["sidebar", "widget", "related-posts", "share social", "newsletter"]),
        ("div", ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad"]), ("div", ["notice", "cookie-notice", "cookie consent", "alert", "popup modal"]),
        ("form", ["", "search", "login", "subscribe"]), ("section", ["comments", "comment-list", "reader-comments", "replies"]), ("div", ["comments", "comment", "disqus", "discussion"]),
    ]
    for _ in range(count):
        main: set[str] = set()

        def body() -> str:
            tag = rng.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div"])
            inside = text(rng.choice([0, 3, 12, 60]))
            main.add(inside.split()[0])
            return {"li": f"<ul><li>{inside}</li></ul>", "td": f"<table><tr><td>{inside}</td></tr></table>"}.get(tag, f"<{tag}>{inside}</{tag}>")

        def beside() -> str:
            tag, names = rng.choice(around)
            items = [text(rng.choice([0, 1, 4, 12, 40])) for _ in range(rng.randint(1, 5))]
            kind = rng.choice(["li", "p", "div", "", "h3"])
            link = lambda x: f'<a href="/x">{x}</a>' if rng.random() < 0.5 else x
            inside = "".join(f"<{kind}>{link(x)}</{kind}>" if kind else f"{link(x)} " for x in items)
            return element(tag, [n for n in names if n], inside) if rng.random() < 0.8 or "" not in names else f"<{tag}>{inside}</{tag}>"

        title = text(6)
        main.add(title.split()[0])
        parts = [f"<h1>{title}</h1>", *(body() for _ in range(rng.randint(1, 12)))]
        if rng.random() < 0.3:
            parts.insert(rng.randint(1, len(parts)), beside())
        tag, names = rng.choice([("article", []), ("article", []), ("article", ["post", "entry"]), ("main", []), ("div", ["content", "article", "post-body", "entry-content", "main story"])])
        before, after = ("".join(beside() for _ in range(rng.randint(0, 4))) for _ in range(2))
        yield f"<html><head><title>{text(6)}</title></head><body>{before}{element(tag, names, ''.join(parts))}{after}</body></html>", main


def train(labelled: Iterable[tuple[str, set[str]]] | None = None) -> Field:
    """The field of labelled pages: html, and the first words of the blocks of
    main text. They must fit one machine."""
    rows = []
    for html, main in made_up_pages() if labelled is None else labelled:
        found = blocks(html)
        rows.append(([features(b) for b in found], [int(b[0].split()[0] in main) for b in found]))
    field = Field()
    for number in range(PASSES):
        for page, labels in rows:
            if page:
                field.learn(page, labels, RATE / (1 + number / 2))
    return field


def main_text(field: Field, html: str | None) -> str:
    """The blocks of main text, joined by line feeds."""
    found = blocks(html or "")
    return "\n".join(b[0] for b, label in zip(found, field.decode([features(b) for b in found]) if found else []) if label)


def extract(found: DataFrame, field: Field, html: str = "html", into: str = "text") -> DataFrame:
    """`found` with the main text of each page."""
    held = found.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("string")
    def extracted(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in values:
            yield pa.array([main_text(held.value, x) for x in batch.to_pylist()], pa.string())

    return found.withColumn(into, extracted(F.col(html).cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    texts = extract(pages(spark, data_dir).select("page_id", "url", "html"), train())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
