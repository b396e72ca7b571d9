"""Main-text extraction from web pages by boosted trees over the nodes of the document tree.

Every block element is described by its text, links, attributes, depth and siblings.
Boosted trees give the odds that it belongs to the article.  The decoder then picks the
best set of elements in which nothing is kept inside a dropped element.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.boosted_trees import BoostedTrees
from hierloom.llm.html_training import labelled_pages
from hierloom.llm.storage import packed, unpacked

# A quote opens an attribute's value only straight after the equals sign.  What stays open at the end of the page ends there.
ATTRIBUTE_LIST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTE_LIST})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
ATTRIBUTES = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that hold no markup: all up to their end tag is raw text.
RAW = frozenset("script style iframe textarea title".split())
HIDDEN = frozenset("noscript template object svg canvas select button head".split())
HEAD_CONTENT = frozenset("html head base link meta noscript template".split())
# Start tags that end an open svg.
ENDS_SVG = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li menu meta ol p pre ruby s small span strong "
    "strike sub sup table tt u ul var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# Start tags that end an open element of the first kind, unless one of the second lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
TAG_KINDS = {
    1: frozenset("article main section".split()),
    2: frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption dd dt td th".split()),
    3: frozenset("ul ol li dl table tr tbody".split()),
    4: frozenset("nav header footer aside form menu dialog fieldset".split()),
}
# Words in class, id, role and aria-label that tell what an element is for.
WORD_KINDS = {
    "article": "article content entry post story main body text page prose".split(),
    "navigation": "nav menu breadcrumb breadcrumbs pagination pager navbar toc links skip header masthead footer foot colophon bottom top".split(),
    "advert": "ad ads advert adverts advertisement banner promo promoted sponsor sponsored outbrain taboola affiliate".split(),
    "aside": "sidebar aside widget related recommended popular trending share social tags author bio meta".split(),
    "notice": "cookie cookies consent notice alert gdpr modal popup newsletter subscribe signup login search form".split(),
    "comments": "comment comments reply replies respond discussion disqus thread".split(),
}
WORD_INDEX = {word: i for i, words in enumerate(WORD_KINDS.values()) for word in words}
FEATURES = 12 + 2 * len(WORD_KINDS)


class Page:
    """The block elements of a page, parents before children, and its text in page order."""

    def __init__(self, html: str):
        self.parents, self.tags, self.words = [-1], ["#page"], [0]
        self.texts: list[tuple[int, list[tuple[str, bool]]]] = []
        self._parse(html)

    def _parse(self, html: str) -> None:
        stack, node, links, fresh, at = [("#page", 0)], 0, 0, True, 0
        hidden: list[str] = []  # the open hidden element and those open in it
        size = len(html)
        while at < size:
            found = MARKUP.search(html, at)
            start = found.start() if found else size
            if hidden == ["head"] and html[at:start].strip():
                hidden = []
            if start > at and not hidden:
                if fresh:
                    self.texts.append((node, []))
                    fresh = False
                self.texts[-1][1].append((html[at:start], links > 0))
            if not found:
                break
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if tag in RAW and not found[1] and not ("svg" in hidden and found[3].endswith("/")):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else size
                continue
            if hidden and self._stays_hidden(hidden, stack, tag, bool(found[1]), found[3].endswith("/")):
                continue
            if tag in HIDDEN and not found[1]:
                if tag != "svg" or not found[3].endswith("/"):
                    hidden = [tag]
                continue
            if tag in INLINE:
                if tag == "a":
                    links = 0 if found[1] else 1
                continue
            fresh = True
            if tag in VOID:
                continue
            if found[1]:
                if any(name == tag for name, _ in stack[1:]):
                    while stack.pop()[0] != tag:
                        pass
                    links = 0
            else:
                self._close_implied(stack, tag)
                self.parents.append(stack[-1][1])
                self.tags.append(tag)
                self.words.append(_purposes(found[3]))
                stack.append((tag, len(self.tags) - 1))
            node = stack[-1][1]

    @staticmethod
    def _stays_hidden(hidden: list[str], stack: list[tuple[str, int]], tag: str, ends: bool, empty: bool) -> bool:
        """Apply a tag to the open hidden elements; False if it lies outside them, which closes them all."""
        if ends:
            if tag in hidden:
                while hidden.pop() != tag:
                    pass
                return True
            if any(name == tag for name, _ in stack[1:]):
                hidden.clear()  # the end of an element around them
            return bool(hidden)
        if "svg" in hidden:
            if tag in ENDS_SVG and not {"foreignobject", "desc"} & set(hidden):
                del hidden[hidden.index("svg") :]
            elif empty:
                return True
        if hidden and hidden[0] == "head" and (tag == "body" or len(hidden) == 1 and tag not in HEAD_CONTENT):
            hidden.clear()
        if hidden and tag not in VOID and tag not in ("html", "head"):
            hidden.append(tag)
        return bool(hidden)

    @staticmethod
    def _close_implied(stack: list[tuple[str, int]], tag: str) -> None:
        ends, bounds = CLOSES.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            name = stack[i][0]
            if name == "p" or name in ends:
                del stack[i:]
                return
            if name in bounds or not ends:
                return

    def features(self) -> np.ndarray:
        """One row per element: its own and inherited purposes, size, links, density, depth, siblings."""
        n = len(self.tags)
        parents = np.array(self.parents)
        sums = np.zeros((n, 5))  # characters, characters in links, sentence ends, pieces of text, elements
        sums[:, 4] = 1
        for node, pieces in self.texts:
            for text, linked in pieces:
                length = len(text) - text.count(" ")
                sums[node] += (length, length * linked, text.count(". ") + text.count(".\n") + text.endswith("."), length > 0, 0)
        depth, inherited = np.zeros(n), np.array(self.words)
        for i in range(1, n):
            depth[i] = depth[parents[i]] + 1
            inherited[i] |= inherited[parents[i]]
        own = sums[:, 0].copy()
        for i in range(n - 1, 0, -1):
            sums[parents[i]] += sums[i]
        siblings = np.bincount(parents[1:], minlength=n)
        kinds = np.array([next((k for k, tags in TAG_KINDS.items() if tag in tags), 0) for tag in self.tags])
        up = np.maximum(parents, 0)
        x = np.zeros((n, FEATURES), dtype=np.float32)
        x[:, 0] = np.log1p(sums[:, 0])
        x[:, 1] = sums[:, 0] / max(1, sums[0, 0])
        x[:, 2] = sums[:, 0] / np.maximum(1, sums[up, 0])
        x[:, 3] = sums[:, 1] / np.maximum(1, sums[:, 0])
        x[:, 4] = sums[:, 2] / np.maximum(1, sums[:, 3])
        x[:, 5] = np.log1p(sums[:, 0] / sums[:, 4])
        x[:, 6] = depth
        x[:, 7] = siblings[up]
        x[:, 8] = siblings
        x[:, 9] = kinds
        x[:, 10] = kinds[up]
        x[:, 11] = own / np.maximum(1, sums[:, 0])
        words = np.array(self.words)
        for k in range(len(WORD_KINDS)):
            x[:, 12 + 2 * k] = words >> k & 1
            x[:, 13 + 2 * k] = inherited >> k & 1
        self.sizes = sums[:, 0]
        return x

    def kept(self, odds: np.ndarray) -> np.ndarray:
        """The best choice of elements, by log odds and amount of text, without a kept one in a dropped one."""
        gains = odds * self.sizes
        for i in range(len(gains) - 1, 0, -1):
            gains[self.parents[i]] += max(0.0, gains[i])
        keep = np.ones(len(gains), dtype=bool)
        for i in range(1, len(gains)):
            keep[i] = keep[self.parents[i]] and gains[i] > 0
        return keep

    def text(self, keep: np.ndarray) -> str:
        """The text of kept elements: each block with single spaces, blocks joined by a space."""
        blocks = (" ".join(unescape("".join(text for text, _ in pieces)).split()) for node, pieces in self.texts if keep[node])
        return " ".join(filter(None, blocks))


def _purposes(attributes: str) -> int:
    """Bits of the WORD_KINDS that an element's attributes name."""
    found = 0
    if attributes and "=" in attributes:
        for values in ATTRIBUTES.findall(attributes):
            for word in TOKENS.findall("".join(values)):
                kind = WORD_INDEX.get(word.lower())
                if kind is not None:
                    found |= 1 << kind
    return found


def fit_extractor(pages: int = 400, seed: int = 0) -> BoostedTrees:
    """Boosted trees trained on ``pages`` generated pages whose article is known."""
    rows, labels = [], []
    for html in labelled_pages(pages, seed):
        page = Page(html)
        x = page.features()
        # The generator ends every word of an article with a mark; an element with such text is kept.
        marked = np.zeros(len(x), dtype=bool)
        for node, pieces in page.texts:
            marked[node] |= any("†" in text for text, _ in pieces)
        for i in range(len(x) - 1, 0, -1):
            marked[page.parents[i]] |= marked[i]
        filled = page.sizes > 0
        rows.append(x[filled])
        labels.append(marked[filled])
    return BoostedTrees.fit(np.vstack(rows), np.concatenate(labels))


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """``pages`` with text, the main text of the whole html, and n_chars, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments of readers are left out.  Character references are decoded, white space
    within a block becomes one space, and blocks are joined by one space in page order.
    A NULL or empty html gives an empty text.
    """
    trees = trees or fit_extractor()

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        texts: list[str] = []
        for start in range(0, len(htmls), 64):
            parsed = [Page(html or "") for html in htmls.iloc[start : start + 64]]
            x = [page.features() for page in parsed]
            odds = np.split(trees.log_odds(np.vstack(x)), np.cumsum([len(rows) for rows in x])[:-1])
            texts += [page.text(page.kept(o)) for page, o in zip(parsed, odds)]
        return pd.Series(texts, dtype=object)

    rows = packed(pages).withColumn("text", extract("row.html"))
    return unpacked(rows, pages.columns, text=F.col("text"), n_chars=F.char_length("text").cast("long"))
