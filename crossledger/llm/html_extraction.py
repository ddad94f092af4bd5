"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node that is either content or not. Its own look (kind of
tag, names in its attributes, links, length, punctuation) speaks for one or the other, and so do
its parent and its children. Messages sent up and down the tree (sum-product) combine all this
into each node's exact marginal. The potentials are counted on pages whose markup labels the
article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.common import whole

#: Pages that the potentials are counted on, at most.
MAX_PAGES = 5000

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their text is never shown. If one isn't closed, only code hides the rest of the page.
CODE = frozenset("script style".split())
HIDDEN = frozenset("script style template noscript title svg iframe object select button textarea".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SAME_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Words in tags, classes, ids and roles that name what isn't the article.
AROUND = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo recommended related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Odds of content for an element with such a word as a whole name. As a part of a name it is a look like others.
NAMED_ODDS = 1e-4
#: Words that name the article.
ARTICLE = frozenset("article main articlebody story".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")
_OPEN_END = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Page:
    """The block elements of a page in document order, and its text in pieces that name their element."""

    def __init__(self, html: str):
        self.parents, self.tags, self.around, self.article = [-1], ["html"], [0], [False]
        self.own: list[list[str]] = [[]]
        self.links = [0]
        self.pieces: list[tuple[int, list[str]]] = []
        unclosed: set[str] = set()
        stack, at, linked, end = [0], 0, False, len(_OPEN_END.sub("", html[-5000:])) + max(0, len(html) - 5000)
        # Tags end before this place, so the search never runs on to the end of the page for nothing.
        tags_end = html.rfind(">", 0, end) + 1
        opened: Counter[str] = Counter()  # open elements by name, as the stack may be deep

        def shut_from(depth: int) -> None:
            opened.subtract(self.tags[i] for i in stack[depth:])
            del stack[depth:]

        while at < tags_end:
            tag = _TAG.search(html, at, tags_end)
            if not tag:
                break
            self._text(stack[-1], html[at : tag.start()], linked)
            at, mark, name = tag.end(), tag[1], (tag[2] or "").lower()
            if not name:
                if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                    at = end
                continue
            if name == "a":
                linked = not mark
            if mark == "/":
                if opened[name] > 0:
                    shut_from(next(d for d in range(len(stack) - 1, 0, -1) if self.tags[stack[d]] == name))
                    linked = False
                continue
            if name in HIDDEN:
                if name in unclosed or tag[3].endswith("/"):
                    continue
                close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at, end)
                if close or name in CODE:
                    at = close.end() if close else end
                else:
                    unclosed.add(name)
                continue
            if name in VOID:
                self._text(stack[-1], "\n", linked)
                continue
            names, words = {name}, {name}
            if tag[3]:
                found = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(tag[3])).lower()
                names.update(found.split())
                words.update(_LETTERS.findall(found))
            around = 2 if names & AROUND else 1 if words & AROUND else 0
            if name in INLINE and not around:
                continue
            shut = SAME_CLOSES.get(name, ("p",) if name in CLOSES_P else ())
            if shut and self.tags[stack[-1]] in shut:
                shut_from(len(stack) - 1)
                if name == "tr" and self.tags[stack[-1]] == "tr":
                    shut_from(len(stack) - 1)
            self.parents.append(stack[-1])
            self.tags.append(name)
            self.around.append(around)
            self.article.append(bool((names if around else words) & ARTICLE) and around < 2)
            self.own.append([])
            self.links.append(0)
            stack.append(len(self.tags) - 1)
            opened[name] += 1
        self._text(stack[-1], html[at:end].split("<!--")[0], linked)

    def _text(self, node: int, text: str, linked: bool) -> None:
        if text:
            if not self.pieces or self.pieces[-1][0] != node:
                self.pieces.append((node, []))
            self.pieces[-1][1].append(text)
            self.own[node].append(text)
            if linked:
                self.links[node] += len(text)

    def looks(self) -> list[tuple[str, ...]]:
        """What each element shows of itself, as named values."""
        found = []
        for i, tag in enumerate(self.tags):
            text = "".join(self.own[i]).strip()
            words = len(text.split())
            kind = "heading" if tag in HEADINGS else tag if tag in ("p", "li", "td", "pre", "blockquote") else "other"
            found.append(
                (
                    f"around {self.around[i]}",
                    f"kind {kind}",
                    f"links {min(2, 3 * self.links[i] // max(1, len(text)))}",
                    f"words {0 if not words else 1 if words < 6 else 2 if words < 20 else 3}",
                    f"sentence {text[-1:] in tuple('.!?') if words else None}",
                )
            )
        return found

    def labels(self) -> list[bool] | None:
        """Content or not for every element, as the markup says; None if it names no article."""
        if not any(self.article):
            return None
        found: list[bool] = []
        for i, parent in enumerate(self.parents):
            found.append(self.around[i] < 2 and (self.article[i] or (parent >= 0 and found[parent])))
        return found

    def text(self, content: list[bool]) -> str:
        """The text of the chosen elements in page order, blocks joined by a space."""
        blocks = (" ".join(unescape("".join(parts)).split()) for node, parts in self.pieces if content[node])
        return " ".join(b for b in blocks if b)


def _bounded(odds: float) -> float:
    return min(1e100, max(1e-100, odds))


class Potentials:
    """Odds of content for every look, and the chances of a child's state given its parent's.

    An element whose whole name says that it surrounds the article has low odds, but much text
    in it can outweigh them.
    """

    def __init__(self, counts: dict[str, tuple[float, float]]):
        # A few assumed elements let collections without labels start, and keep every chance above zero.
        assumed = {"links 2": (3, 1), "words 3": (1, 9), "sentence True": (1, 5), "parent 0": (5, 1), "parent 1": (1, 9)}
        total = [sum(counts.get(f"around {v}", (0, 0))[k] for v in (0, 1, 2)) + 10 for k in (0, 1)]
        seen = {
            look: [counts.get(look, (0, 0))[k] + assumed.get(look, (0, 0))[k] for k in (0, 1)] for look in {*counts, *assumed}
        }
        self.odds = {look: ((b + 0.5) / total[1]) / ((a + 0.5) / total[0]) for look, (a, b) in seen.items()}
        # step[parent][child]; no parent decides alone.
        rows = [seen["parent 0"], seen["parent 1"]]
        self.step = [[min(0.98, max(0.02, n / sum(row))) for n in row] for row in rows]

        # What surrounds the article by name rarely holds a part of it.
        self.under_named = (0.98, 0.02)

    def own_odds(self, page: Page) -> list[float]:
        """Odds of content by an element's own looks. They depend on each other, so together they count ten to one at most."""
        found = []
        for looks, around, article in zip(page.looks(), page.around, page.article, strict=True):
            odds = 1.0
            for look in looks:
                odds *= 1.0 if look == "around 2" else self.odds.get(look, 1.0)
            found.append(min(10.0, max(0.1, odds)) * (1e9 if article else NAMED_ODDS if around == 2 else 1))
        return found

    def marginals(self, page: Page) -> list[float]:
        """The chance of each element to be content, by messages up and then down the tree."""
        t10, t11 = self.step[1]
        belief, up = self.own_odds(page), [1.0] * len(page.tags)
        for i in range(len(belief) - 1, 0, -1):
            parent = page.parents[i]
            t00, t01 = self.under_named if page.around[parent] == 2 else self.step[0]
            up[i] = (t10 + t11 * belief[i]) / (t00 + t01 * belief[i])
            belief[parent] = _bounded(belief[parent] * up[i])
        for i in range(1, len(belief)):
            parent = page.parents[i]
            t00, t01 = self.under_named if page.around[parent] == 2 else self.step[0]
            rest = _bounded(belief[parent] / up[i])
            belief[i] = _bounded(belief[i] * (t01 + t11 * rest) / (t00 + t10 * rest))
        return [b / (1 + b) for b in belief]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for html in batch.column(0):
            page = Page(html.as_py())
            labels = page.labels()
            if labels:
                for i, looks in enumerate(page.looks()):
                    seen.update((look, labels[i]) for look in looks)
                    if i and page.around[i] < 2:
                        seen[f"parent {int(labels[page.parents[i]])}", labels[i]] += 1
    rows = [(look, n * (not label), n * label) for (look, label), n in seen.items()]
    kinds = (pa.string(), pa.int64(), pa.int64())
    columns = [pa.array([int(r[i]) if i else r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    yield pa.RecordBatch.from_arrays(columns, ["look", "around", "content"])


def train_extraction(pages: DataFrame, html: str = "html", max_pages: int = MAX_PAGES) -> Potentials:
    """Potentials from about ``max_pages`` evenly drawn pages; those whose markup names no article don't count."""
    share = min(1.0, max_pages / max(1, pages.count()))
    drawn = pages.select(whole(html).alias("html")).where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    counted = drawn.mapInArrow(_count, "look string, around long, content long").groupBy("look").sum("around", "content")
    return Potentials({look: (a, b) for look, a, b in counted.collect()})  # a few dozen looks


def extract_text(pages: DataFrame, html: str = "html", into: str = "text", model: Potentials | None = None) -> DataFrame:
    """``pages`` with the main text of each page in column ``into``.

    NULL, empty and article-less pages give an empty text. White space in a block becomes one
    space, and blocks are joined by one. Repeated pages are read alike. Markup that is cut off or
    badly nested is read as browsers do in the common cases.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_extraction(pages, html))

    def main_text(source: str) -> str:
        page = Page(source)
        return page.text([chance > 0.5 for chance in shared.value.marginals(page)])

    @F.pandas_udf("string")
    def texts(sources: pd.Series) -> pd.Series:
        return sources.map(main_text)

    return pages.withColumn(into, texts(whole(html)))
