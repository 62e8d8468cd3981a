"""Main text of web pages, by a linear-chain conditional random field over their leaf blocks.

A page is read into leaf blocks, the runs of text between block-level tags. Each
block has features of its ancestors (tags, and words of their class and id) and of
its text (length, share of links, punctuation). The field scores keeping or
dropping every block together with the change from block to block, is trained on
labelled pages, and is decoded by the Viterbi algorithm.

Labelled pages come from two places: pages whose authors mark the main text with an
``article`` or ``main`` element, and page layouts listed here. In half of the marked
pages those two tags are hidden from the features, so the field also learns from the
rest.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 300  # marked pages used for training, at most
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol option p pre search section select summary table"
    " tbody td textarea tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN_TAGS = frozenset("script style template title noscript textarea select iframe object svg head".split())
HEAD_TAGS = frozenset("base head link meta noscript script style template title".split())  # any other tag ends an open head
CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
MARKS = ("in:article", "in:main")
UNFINISHED_TAG = re.compile("<[A-Za-z/!?]")
NAME_PART = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """Collects (text, ancestor features, characters inside links) of each leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.blocks: list[tuple[str, frozenset[str], int]] = []
        self.text: list[str] = []
        self.linked = self.links = self.unseen = 0
        self.in_head = False

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.open[-1][1], self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.in_head and tag not in HEAD_TAGS:
            self.close("head")
        self.in_head |= tag == "head"
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag in CLOSED_BY_NEXT or tag[0] == "h" or tag in ("div", "ul", "ol", "table", "section", "article"):
                closed = CLOSED_BY_NEXT.get(tag, ("p",))
                if self.open[-1][0] in closed:
                    self.close(self.open[-1][0])
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        features = self.open[-1][1]
        if tag in BLOCK_TAGS:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop")).lower()
            features = features | {f"in:{tag}"} | {f"name:{part}" for part in NAME_PART.findall(names)}
        self.open.append((tag, features))
        self.unseen += tag in UNSEEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in BLOCK_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if any(tag == name for name, _ in self.open):
            self.close(tag)

    def close(self, tag: str | None = None) -> None:
        """Close open elements up to ``tag``; without one, finish the page."""
        if tag is None:
            super().close()
            self.end_block()
            return
        while True:
            name, _ = self.open.pop()
            self.unseen -= name in UNSEEN_TAGS
            self.links -= name == "a"
            self.in_head &= name != "head"
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.in_head and self.open[-1][0] == "head" and data.strip():
            self.close("head")
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str | None) -> list[tuple[str, frozenset[str], int]]:
    """Text with single spaces, ancestor features and linked characters of each block, in page order."""
    parser, html = _Blocks(), html or ""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and UNFINISHED_TAG.match(html, last):
        html = html[:last]
    parser.feed(html)
    parser.close()
    return parser.blocks


def block_features(block: tuple[str, frozenset[str], int]) -> Iterator[str]:
    text, ancestors, linked = block
    yield "any"
    yield from ancestors
    yield f"length:{min(len(text).bit_length(), 10)}"
    yield f"links:{round(4 * min(linked / len(text), 1))}"
    yield "ends a sentence" if text[-1] in ".!?:\"'”»" else "ends openly"


class MainTextField:
    """Weights of (feature, label) and (label, next label); label 1 keeps a block."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 250, rate: float = 0.2, ridge: float = 1e-4) -> None:
        pages = sorted((p for p in pages if p[1]), key=lambda p: -len(p[1]))
        names = sorted({f for features, _ in pages for block in features for f in block})
        self.index = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros((len(names), 2))
        self.change = np.zeros((2, 2))
        if not pages:
            return
        # Step by step: the i-th blocks of all pages that have so many, longest pages first.
        steps = [[(p, i) for p in range(len(pages)) if i < len(pages[p][1])] for i in range(len(pages[0][1]))]
        blocks = [block for step in steps for block in step]
        labels = np.array([pages[p][1][i] for p, i in blocks])
        codes = [self.codes(pages[p][0][i]) for p, i in blocks]
        rows, columns = np.repeat(np.arange(len(codes)), [len(c) for c in codes]), np.concatenate(codes)
        bounds = np.cumsum([0, *map(len, steps)])
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.change, 1e-8)]
        for _ in range(rounds):
            scores = np.column_stack([np.bincount(rows, self.weights[columns, k], len(blocks)) for k in (0, 1)])
            expected, change = self._expected(scores, bounds)
            missed = np.eye(2)[labels] - expected
            slope = np.column_stack([np.bincount(columns, missed[rows, k], len(names)) for k in (0, 1)])
            for i in range(1, len(steps)):
                n = len(steps[i])
                seen = 2 * labels[bounds[i - 1] : bounds[i - 1] + n] + labels[bounds[i] : bounds[i + 1]]
                change += np.bincount(seen, minlength=4).reshape(2, 2)
            slopes = (slope - ridge * len(pages) * self.weights, change - ridge * len(pages) * self.change)
            for weights, slope, square in zip((self.weights, self.change), slopes, squares, strict=True):
                square += slope**2
                weights += rate * slope / np.sqrt(square)

    def _expected(self, scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label of each block, and minus the expected number of each change (forward-backward)."""
        forward, backward, change = scores.copy(), np.zeros_like(scores), np.zeros((2, 2))
        spans = [(int(a), int(b), int(c)) for a, b, c in zip(bounds, bounds[1:], bounds[2:])]
        for a, b, c in spans:
            forward[b:c] += np.logaddexp.reduce(forward[a : a + c - b, :, None] + self.change, axis=1)
        for a, b, c in reversed(spans):
            backward[a : a + c - b] = np.logaddexp.reduce(self.change + (scores[b:c] + backward[b:c])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward + backward, axis=1)
        for a, b, c in spans:
            both = forward[a : a + c - b, :, None] + self.change + (scores[b:c] + backward[b:c])[:, None, :]
            change -= np.exp(both - total[b:c, None, None]).sum(axis=0)
        return np.exp(forward + backward - total[:, None]), change

    def codes(self, features: Iterable[str]) -> list[int]:
        return [self.index[f] for f in features if f in self.index]

    def keep(self, features: list[list[str]]) -> list[bool]:
        """Most likely labels of a page's blocks, by the Viterbi algorithm."""
        if not features or not self.index:
            return [False] * len(features)
        weights = self.weights.tolist()
        (stay_out, enter), (leave, stay_in) = self.change.tolist()
        out = kept = 0.0
        origin = []
        for i, block in enumerate(features):
            codes = self.codes(block)
            if i:
                origin.append((leave + kept > stay_out + out, stay_in + kept >= enter + out))
                out, kept = max(stay_out + out, leave + kept), max(enter + out, stay_in + kept)
            out += sum(weights[c][0] for c in codes)
            kept += sum(weights[c][1] for c in codes)
        labels = [kept >= out]
        for came in reversed(origin):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def extract(self, html: str | None) -> str:
        """Kept blocks joined by line ends; empty for a null page or one without main text."""
        blocks = leaf_blocks(html)
        kept = self.keep([list(block_features(b)) for b in blocks])
        return "\n".join(text for (text, _, _), keep in zip(blocks, kept, strict=True) if keep)


# Layouts of labelled pages: each line is an element path and how many texts it holds. "+" marks main text.
LAYOUTS = """
div.header/a:1 nav/li/a:5 +div.content/h1:1 +div.content/p:6 div.sidebar/li/a:4 div.comments/p:3 footer/p:1
header/p:1 div.cookie-notice/p:1 +div.post-body/h2:1 +div.post-body/p:5 aside/p:2 form.newsletter/p:1 div.footer/p:1
ul.menu/li/a:6 div.advert/p:1 +main/h1:1 +main/p:4 +main/ul/li:3 section.comments/div.comment/p:4 footer/a:2
nav/a:4 +article/h1:1 +article/p:4 article/aside/p:1 +article/p:3 article/div.share/a:3 article/section.comments/p:3 footer/p:1
div.banner/p:1 div.breadcrumb/a:3 +div.entry/h1:1 +div.entry/p:7 div.related/li/a:4 div.comment-list/li/p:5 div.copyright/p:1
div.top/a:2 +article/h1:1 +article/p:3 article/div.ad/p:1 +article/blockquote/p:1 +article/p:2 article/form/p:1 div.promo/p:1 footer/p:2
header/h1:1 header/p:1 nav/ul/li/a:5 div.notice/p:1 +section.story/h2:1 +section.story/p:5 div.subscribe/p:1 div#comments/p:4 footer/p:1
div/a:5 +div/h1:1 +div/p:6 div/a:4
ul/li/a:5 +div:5 ul/li/a:3 div/a:2
+h1:1 +p:7 a:3
+div:1
+div:2
+div/div:3
+div/p:1
+div/h2:1 +div:4 div/a:2
table/tr/td/a:6 +table/tr/td/h1:1 +table/tr/td/p:4 +table/tr/td:2 table/tr/td/a:3
""".strip()


def _laid_out_pages(texts: list[str]) -> Iterator[tuple[list[tuple[str, frozenset[str], int]], list[int]]]:
    """Pages of the layouts above, filled with given texts of all lengths."""
    pick = random.Random(1)
    for layout in LAYOUTS.splitlines() * 6:
        blocks, labels = [], []
        around = pick.choice([{"in:html"}, set()])  # authors may leave the outermost tag out
        for part in layout.split():
            path, number = part.lstrip("+").split(":")
            features = set(around)
            for element in path.split("/"):
                tag, *names = re.split("[.#]", element)
                features |= {f"in:{tag}"} & {f"in:{t}" for t in BLOCK_TAGS} | {f"name:{n}" for name in names for n in NAME_PART.findall(name)}
            for _ in range(int(number)):
                text = pick.choice(texts)
                text = text[: pick.choice([20, 60])] if path.endswith("a") or path[-2:] in ("h1", "h2") else text
                blocks.append((text, frozenset(features), len(text) if path.endswith("a") else 0))
                labels.append(int(part.startswith("+")))
        yield blocks, labels


def fit(pages: DataFrame, html: str = "html", training_pages: int = TRAINING_PAGES) -> MainTextField:
    """Train on the layouts above and on marked pages, ``training_pages`` different ones at most, picked by a hash of their text."""
    marked = pages.where(F.lower(html).rlike("<(article|main)[ >]")).select(F.col(html).alias("html"), F.xxhash64(html).alias("pick"))
    picks = [r["pick"] for r in marked.select("pick").distinct().orderBy("pick").limit(training_pages).collect()]
    picked = marked.where(F.col("pick").isin(picks)).groupBy("pick").agg(F.min("html").alias("html"))
    rows = picked.orderBy("pick").select("html").collect()
    labelled, texts = [], []
    for row in rows:
        blocks = leaf_blocks(row[0])
        inside = [int(any(m in ancestors for m in MARKS) and not {"in:nav", "in:aside", "in:footer", "in:form"} & ancestors) for _, ancestors, _ in blocks]
        labelled.append((blocks, inside))
        texts += [text for (text, _, _), label in zip(blocks, inside, strict=True) if label]
    labelled += _laid_out_pages(texts or ["A short line.", "A longer line of text, as a paragraph would have it, that goes on for a while."])
    examples = []
    for i, (blocks, labels) in enumerate(labelled):
        hidden = MARKS if i % 2 else ()
        examples.append(([[f for f in block_features(b) if f not in hidden] for b in blocks], labels))
    return MainTextField(examples)


def main_text(pages: DataFrame, field: MainTextField, html: str = "html") -> Column:
    """Column with the main text of each whole page."""
    shared = pages.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.extract(page) for page in batch], dtype=object)

    return extract(pages[html])
