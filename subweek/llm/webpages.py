"""Extracts the main text of web pages with boosted trees over their elements.

Each element of a page is described by its text and link density, the words
in its tag and attributes, its depth and its siblings.  Trees learn from pages
that mark their article which elements lead to main text.  An element is kept
only if everything around it is kept: of all such choices, the one with the
highest total score wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subweek.llm.boosting import Trees, boost

#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template title select textarea iframe svg object audio video canvas annotation annotation-xml".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of formulas.
MATH = frozenset(
    "math annotation annotation-xml maction maligngroup malignmark menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
    "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements that stand inside a line of text.
INLINE = MATH | frozenset(
    "a abbr acronym b bdi bdo big blink br cite code data del dfn em font i img ins kbd label map mark meter nobr output picture progress q rb rp rt rtc ruby "
    "s samp slot small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that begin and end a block of text.  No other splits the text around it, whatever its name.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html legend li listing main menu nav ol optgroup option p plaintext pre search section summary table caption colgroup tbody td tfoot th thead "
    "tr ul xmp".split()
)
#: Blocks that hold a line of text rather than other blocks.
LINES = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of the same kind, or one listed with it, ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Forms and buttons with fewer characters for each field only label their fields.
LABEL_CHARS = 60
#: The sign of these and of all in them; no tag or attribute word has a space.
LABELS = "field labels"
#: Words in tags and attributes that speak for main text, and those that speak against it.
MAIN = frozenset("article main content post entry story body text prose".split())
ASIDE = frozenset(
    "nav navigation menu menubar header masthead banner footer bottom sidebar aside complementary widget rail ad ads adv advert advertisement "
    "sponsor sponsored promo promotion cookie cookies consent notice alert gdpr popup modal overlay comment comments reply replies respond discussion "
    "disqus related recommended share sharing social newsletter subscribe signup login search breadcrumb breadcrumbs pagination pager toolbar "
    "copyright legal disclaimer".split()
) | {LABELS}
#: Tags and attribute words that only tell which pages mark their article.
SIGNS = MAIN | ASIDE


class Element:
    __slots__ = ("tag", "parent", "signs", "depth", "pieces", "links", "tags", "own", "fields")

    def __init__(self, tag: str, parent: int, signs: frozenset, depth: int):
        self.tag, self.parent, self.signs, self.depth = tag, parent, signs, depth
        self.own = self.links = 0
        self.tags = 1
        self.fields = int(tag == "button")


class Page(HTMLParser):
    """The block elements of a page in order, and its text with the element each piece stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, frozenset(), 0)]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.silent: list[str] = []
        self.in_link = 0
        self.block = 0
        self.text: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()
        self.mark_labels()

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            return
        if tag in ("input", "select", "textarea") and ("type", "hidden") not in attrs:
            self.elements[self.open[-1][1]].fields += 1
        if tag in SILENT:
            self.silent.append(tag)
            return
        if tag in INLINE:
            if tag == "br":
                self.text.append((self.block, self.open[-1][1], " "))
            self.in_link += tag == "a"
            return
        block = tag in BLOCKS
        self.block += block
        # All that a head may hold is silent or void, so it needs no end: pages may leave that out.
        if tag in VOID or tag == "head" or tag in ("html", "body") and len(self.open) > 2:
            return
        while block and len(self.open) > 1 and (self.open[-1][0] in ENDS.get(tag, ()) or self.open[-1][0] in LINES):
            self.open.pop()
        at = self.open[-1][1]
        if not block and tag != "button" and self.elements[at].tag in LINES:
            # An unknown element inside a line of text belongs to that line.
            self.open.append((tag, at))
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        signs = SIGNS.intersection([tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())])
        self.elements.append(Element(tag, at, signs, self.elements[at].depth + 1))
        self.open.append((tag, len(self.elements) - 1))

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        self.block += tag in BLOCKS
        if tag == "form":
            # What was opened in a form and is still open goes on after it.
            last = max((k for k, (t, _) in enumerate(self.open) if t == tag), default=None)
            if last is not None:
                del self.open[last]
            return
        if any(t == tag for t, _ in self.open[1:]):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if self.silent:
            return
        at = self.open[-1][1]
        self.text.append((self.block, at, data))
        size = len(data) - data.count(" ") if not data.isspace() else 0
        self.elements[at].own += size
        self.elements[at].links += size if self.in_link else 0

    def mark_labels(self):
        """Gives forms and buttons that only label their fields, and all in them, a sign against main text."""
        chars, fields = [e.own for e in self.elements], [e.fields for e in self.elements]
        for k in range(len(self.elements) - 1, 0, -1):
            chars[self.elements[k].parent] += chars[k]
            fields[self.elements[k].parent] += fields[k]
        for k, e in enumerate(self.elements[1:], 1):
            if e.tag in ("form", "button") and chars[k] < LABEL_CHARS * fields[k] or LABELS in self.elements[e.parent].signs:
                e.signs |= {LABELS}

    def blocks(self, kept: np.ndarray) -> str:
        """The text of the kept elements, white space folded, blocks apart by an empty line."""
        out: list[tuple[int, list[str]]] = []
        for block, at, data in self.text:
            if kept[at]:
                if not out or out[-1][0] != block:
                    out.append((block, []))
                out[-1][1].append(data)
        lines = (" ".join("".join(parts).split()) for _, parts in out)
        return "\n\n".join(line for line in lines if line)


KINDS = {"p": 0, "h1": 1, "h2": 1, "h3": 1, "h4": 1, "ul": 2, "ol": 2, "li": 3, "table": 4, "td": 5, "blockquote": 6, "pre": 6}


def describe(elements: list[Element], signs: bool = True) -> np.ndarray:
    """A row of features for each element; without ``signs`` as if no tag or attribute named its purpose."""
    n = len(elements)
    parent = np.array([e.parent for e in elements])
    chars, links, tags = (np.array([getattr(e, k) for e in elements], float) for k in ("own", "links", "tags"))
    own = chars.copy()
    main, aside = (np.array([bool(signs and e.signs & those) for e in elements], float) for those in (MAIN, ASIDE))
    in_main, in_aside = main.copy(), aside.copy()
    place, children = np.zeros(n), np.zeros(n)
    for k in range(1, n):
        up = parent[k]
        in_main[k] = max(in_main[k], in_main[up])
        in_aside[k] = max(in_aside[k], in_aside[up])
        place[k] = children[up]
        children[up] += 1
    for k in range(n - 1, 0, -1):
        up = parent[k]
        chars[up] += chars[k]
        links[up] += links[k]
        tags[up] += tags[k]
    beside = np.where(parent >= 0, chars[parent], chars)
    siblings = np.where(parent >= 0, children[parent], 1)
    kind = np.zeros((n, 8))
    kind[np.arange(n), [KINDS.get(e.tag, 7) for e in elements]] = 1
    numbers = [
        main, aside, in_main, in_aside,
        np.log1p(chars), np.log1p(own), chars / tags, links / np.maximum(chars, 1), chars / max(chars[0], 1), chars / np.maximum(beside, 1),
        np.log1p(beside / np.maximum(siblings, 1)), siblings, place / np.maximum(siblings, 1), children,
        np.array([e.depth for e in elements], float), np.arange(n) / n,
    ]
    return np.concatenate([np.stack(numbers, 1), kind], 1)


def decode(elements: list[Element], score: np.ndarray) -> np.ndarray:
    """The best choice of elements in which every kept one stands inside kept ones."""
    gain = score.copy()
    for k in range(len(elements) - 1, 0, -1):
        if gain[k] > 0:
            gain[elements[k].parent] += gain[k]
    kept = gain > 0
    for k in range(1, len(elements)):
        kept[k] &= kept[elements[k].parent]
    return kept


def marked(elements: list[Element]) -> np.ndarray | None:
    """Which elements lead to the text of the page's marked article, or ``None`` if it marks none."""
    inside = np.array([e.tag in ("article", "main") for e in elements])
    if not inside.any():
        return None
    for k in range(1, len(elements)):
        inside[k] = (inside[k] or inside[elements[k].parent]) and not elements[k].signs & ASIDE
    leads = inside.copy()
    for k in range(len(elements) - 1, 0, -1):
        leads[elements[k].parent] |= leads[k]
    return leads


def train(pages: DataFrame, key: str = "page_id", html: str = "html", most_pages: int = 400, most_chars: int = 200_000) -> Trees | None:
    """Trees from at most ``most_pages`` pages that mark their article, chosen by a hash of their key.

    Every page counts three times: as it is, without the words that name an
    element's purpose, and with all but these words shuffled.  So the trees
    go by the words where there are any, and by the rest in plain markup.
    The sample has no page of more than ``most_chars`` characters.  Without
    marked pages there is nothing to learn: the result is ``None``.
    """
    able = pages.where(F.col(html).rlike("(?i)<(article|main)\\b") & (F.length(html) <= most_chars))
    names = able.select(F.xxhash64(F.col(key).cast("string")).alias("order")).orderBy("order").limit(most_pages)
    last = names.agg(F.max("order")).first()[0]
    if last is None:
        return None
    sample = able.where(F.xxhash64(F.col(key).cast("string")) <= last).select(html).limit(most_pages).collect()
    x, y, chance = [], [], np.random.default_rng(10)
    for (text,) in sample:
        elements = Page(text).elements
        leads = marked(elements)
        if leads is not None:
            shuffled = describe(elements)
            shuffled[:, 4:] = chance.permutation(shuffled[:, 4:])
            x += [describe(elements), describe(elements, signs=False), shuffled]
            y += [leads] * 3
    return boost(np.concatenate(x), np.concatenate(y).astype(float)) if x else None


def main_texts(pages: list[str | None], trees: Trees | None) -> list[str]:
    """The main text of each page; the trees judge the elements of all pages at once."""
    read = [Page(html or "") for html in pages]
    if trees is None:
        return [page.blocks(np.array([not e.signs & ASIDE for e in page.elements])) for page in read]
    scores = trees.logits(np.concatenate([describe(page.elements) for page in read]))
    ends = np.cumsum([len(page.elements) for page in read])
    return [page.blocks(decode(page.elements, own)) for page, own in zip(read, np.split(scores, ends))]


def extract(pages: DataFrame, trees: Trees | None, html: str = "html", report: str = "main_text") -> DataFrame:
    """The pages with a column ``report``: the main text, blocks apart by an empty line.

    Null and empty pages and pages without main text give an empty string.
    Without trees every element is kept whose tag and attributes don't speak
    against it.  Repeated rows get equal texts, and every other column is
    kept (one already named ``report`` is replaced).
    """
    pages = pages.drop(report)
    sent, at = pages.sparkSession.sparkContext.broadcast(trees), pages.columns.index(html)
    kind = pages.sparkSession.range(0).select(F.lit(None).cast("string").alias(report)).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = pa.array(main_texts(part.column(at).to_pylist(), sent.value), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*batch.schema.names, report])

    return pages.mapInArrow(read, StructType([*pages.schema.fields, *kind]))
