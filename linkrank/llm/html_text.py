"""Main text of web pages by boosted trees over the nodes of the document tree.

Every block element is described by its text, links, attributes, depth and
neighbours, and boosted trees give the odds that it belongs to the article.
The choices are made for the whole tree at once: an element follows the one
around it, unless the odds of all that it holds speak against that by enough.
So a paragraph is not kept out of a menu, nor lost from an article, by itself.

The trees learn from pages that say what they hold: elements such as `article`
or `nav`, and class names such as `content` or `sidebar`. From these pages every
other word in a class, id or role gets odds of its own, so names that a site made
up count too. Examples are also shown with the signs hidden, and with the words
hidden as well, so that text and links alone can decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.boosting import BoostedTrees, fit_boosted_trees
from linkrank.llm.shingles import use_small_batches
from linkrank.sources.tables import read_table

# Elements that take part in a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math menclose mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button datalist audio video canvas annotation annotation-xml".split())
# Elements and words in class, id and role that tell what an element holds.
ARTICLE_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav header footer aside form dialog menu".split())
ARTICLE_WORDS = frozenset("article content entry post story main body text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer footer form header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related reply replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

FEATURES = (
    "sign", "sign_above", "depth", "text", "own_text", "link_share", "density", "marks", "children", "siblings", "place", "sibling_text", "heading",
    "outside", "words",
)
WORD_SLOTS = 4096


class Element:
    """A block element, or an inline one that says it is no article, with what its
    subtree holds. `words` are the slots of its attribute words, or of the nearest
    element around it that has any."""

    __slots__ = ("chars", "children", "hidden", "links", "marks", "nested", "own", "parent", "sign", "tag", "tags", "words")

    def __init__(self, tag: str, parent: Element | None, sign: int, hidden: bool, words: set[str] = frozenset()):
        self.tag, self.parent, self.sign, self.hidden = tag, parent, sign, hidden
        self.words: list[int] = sorted({crc32(w.encode()) % WORD_SLOTS for w in words}) or (parent.words if parent else [])
        self.children: list[Element] = []
        self.chars = self.own = self.links = self.marks = self.nested = 0
        self.tags = 1


def _attribute_words(attributes: list[tuple[str, str | None]]) -> set[str]:
    return {w for name, value in attributes if name in ("class", "id", "role") and value for w in re.findall(r"[^\W\d_]+", value.lower())}


def _sign(tag: str, words: set[str]) -> int:
    """1 for an article, -1 for what surrounds it, 0 if nothing is said."""
    if tag in OTHER_TAGS or words & OTHER_WORDS:
        return -1
    return int(tag in ARTICLE_TAGS or bool(words & ARTICLE_WORDS))


class _Page(HTMLParser):
    """Reads a page into elements and `lines`. A line is all text between two
    borders of blocks, as pieces (element, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", None, 0, False)
        self.elements = [self.root]
        self.lines: list[list[tuple[Element, str]]] = []
        self.run: list[tuple[Element, str]] = []
        self.link = 0

    def end_run(self) -> None:
        if self.at.hidden:
            return
        for element, text in self.run:
            element.own += len(" ".join(text.split()))
            element.marks += len(re.findall(r"[.,;:!?]", text))
        if any(text.strip() for _, text in self.run):
            self.lines.append(self.run)
        self.run = []

    def up(self) -> None:
        self.at = self.at.parent or self.root

    def enter(self, tag: str, sign: int, words: set[str]) -> None:
        element = Element(tag, self.at, sign, self.at.hidden or tag in HIDDEN, words)
        self.at.children.append(element)
        self.elements.append(element)
        self.at = element

    def block(self) -> Element:
        """The innermost open block."""
        at = self.at
        while at.tag in INLINE:
            at = at.parent
        return at

    def handle_starttag(self, tag: str, attributes: list) -> None:
        words = _attribute_words(attributes)
        sign = _sign(tag, words)
        if tag in INLINE:
            self.at.tags += 1
            if tag == "a":
                self.link = 1
            elif tag == "br":
                self.run.append((self.at, " "))
            if sign < 0 and tag not in VOID:
                self.enter(tag, sign, words)
            elif tag == self.at.tag:
                self.at.nested += 1
            return
        # What is hidden doesn't interrupt the line around it.
        if tag not in HIDDEN:
            self.end_run()
            self.link = 0
        if tag in VOID:
            return
        if tag not in HIDDEN and self.block().tag == "p" or tag == "body" and self.at.tag == "head":
            self.at = self.block()
            self.up()
        while self.block().tag in CLOSED_BY.get(tag, ()):
            self.at = self.block()
            self.up()
        self.enter(tag, sign, words)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link = 0 if tag == "a" else self.link
            if tag == self.at.tag and self.at.nested:
                self.at.nested -= 1
            elif tag == self.at.tag:
                self.up()
            return
        above = self.at
        while above.parent and above.tag != tag:
            above = above.parent
        if above.parent:
            self.end_run()
            self.at = above.parent

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.run.append((self.at, data))
            self.at.links += self.link * len(data)


def read_page(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_run()
    for element in reversed(page.elements):
        element.chars += element.own
        if element.parent:
            for name in ("chars", "links", "marks", "tags"):
                setattr(element.parent, name, getattr(element.parent, name) + getattr(element, name))
    return page


@dataclass
class PageModel:
    """Boosted trees over `FEATURES`, and log odds per slot of attribute words."""

    trees: BoostedTrees
    word_odds: np.ndarray

    def log_odds(self, features: np.ndarray, pages: list[_Page]) -> np.ndarray:
        features[:, FEATURES.index("words")] = mean_word_odds(self.word_odds, [e.words for page in pages for e in page.elements])
        return self.trees.log_odds(features)


def mean_word_odds(word_odds: np.ndarray, words: list[list[int]]) -> np.ndarray:
    return np.array([word_odds[w].mean() if len(w) else 0.0 for w in words])


def element_features(page: _Page) -> np.ndarray:
    """One row of `FEATURES` per element, in page order. `words` is left at 0 for
    the model to fill in. `outside` is the part of the page's text that lies in
    `article` elements, for all elements that lie in none."""
    above: dict[int, tuple[int, int, bool]] = {}
    rows, inside, in_articles = [], [], 0
    for element in page.elements:
        sign, depth, article = above.get(id(element.parent), (0, 0, False))
        if element.tag == "article" and not article and sign >= 0 and element.sign > 0:
            article = True
            in_articles += element.chars
        above[id(element)] = (element.sign or sign, depth + 1, article)
        inside.append(article)
        near = element.parent.children if element.parent else [element]
        chars = element.chars
        rows.append((
            element.sign, element.sign or sign, depth, np.log1p(chars), np.log1p(element.own), element.links / max(1, chars), np.log1p(chars / element.tags),
            element.marks / max(1, chars), len(element.children), len(near), 0.0, np.log1p(element.parent.chars / len(near)) if element.parent else 0.0,
            element.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), 0.0, 0.0,
        ))
    out = np.array(rows, dtype=float)
    place = {id(child): i / len(parent.children) for parent in page.elements for i, child in enumerate(parent.children)}
    out[1:, FEATURES.index("place")] = [place[id(e)] for e in page.elements[1:]]
    out[~np.array(inside), FEATURES.index("outside")] = in_articles / max(1, page.root.chars)
    return out


def article_lines(page: _Page, odds: np.ndarray, change: float = 2.0) -> list[str]:
    """The lines of the article. Of all ways to keep or leave the elements, the
    most likely one is taken; each element that is treated unlike the one around
    it costs `change`."""
    # Log odds of a subtree if its top is left or kept.
    value = {id(e): [0.0, float(o) if e.own else 0.0] for e, o in zip(page.elements, odds, strict=True)}
    for element in reversed(page.elements[1:]):
        left, kept = value[id(element)]
        over = value[id(element.parent)]
        over[0] += max(left, kept - change)
        over[1] += max(kept, left - change)
    keep: dict[int, bool] = {}
    for element in page.elements:
        left, kept = value[id(element)]
        over = keep.get(id(element.parent))
        keep[id(element)] = kept > left + (0.0 if over is None else -change if over else change)
    lines = (" ".join("".join(text for e, text in line if keep[id(e)]).split()) for line in page.lines)
    return [line for line in lines if line]


def train_page_model(pages: DataFrame, max_pages: int = 1000, max_elements: int = 200) -> PageModel:
    """Learn from the signs of about `max_pages` pages with `page_id`, `html`, and
    of at most `max_elements` elements of each, spread evenly over the page.
    Pages without any sign teach nothing; if no page has one, signs decide."""
    use_small_batches(pages.sparkSession)
    share = min(1.0, max_pages / max(1, pages.count()))
    rows = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(1_000_000 * share)).where("html IS NOT NULL").select("html")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page = read_page(html)
                x = element_features(page)
                told = np.flatnonzero(np.array([e.own > 0 and not e.hidden for e in page.elements]) & (x[:, 1] != 0))
                told = told[:: max(1, -(-len(told) // max_elements))]
                words = [page.elements[i].words for i in told]
                yield pa.RecordBatch.from_arrays([pa.array(x[told].tolist(), pa.list_(pa.float64())), pa.array(words, pa.list_(pa.int32()))], names=["x", "words"])

    table = rows.mapInArrow(examples, "x array<double>, words array<int>").toArrow()
    found, words = table["x"].to_pylist(), table["words"].to_pylist()
    # Signs keep their weight however many pages there are.
    plainly = _plain_examples()
    x = np.array([*found, *plainly * max(1, round(3 * len(found) / len(plainly)))], dtype=float)
    y = (x[:, 1] > 0).astype(float)
    # Rare words stay near 0, so that an example can't be told by its own word.
    seen = np.full((2, WORD_SLOTS), 5.0)
    for slots, label in zip(words, y, strict=False):
        seen[int(label), slots] += 1
    word_odds = np.log(seen[1] / seen[0])
    x[: len(found), FEATURES.index("words")] = mean_word_odds(word_odds, words)
    # Pages of one site share their depths and numbers of siblings. Chance
    # values keep the trees from taking these for the sign of an article.
    unsigned = x[: len(found)].copy()
    rnd = np.random.default_rng(2)
    unsigned[:, :2] = 0
    unsigned[:, FEATURES.index("depth")] += rnd.integers(-2, 5, len(found))
    unsigned[:, FEATURES.index("siblings")] = rnd.integers(1, 40, len(found))
    # Either clue may be missing from a page.
    plain, worded = unsigned.copy(), unsigned.copy()
    plain[:, [FEATURES.index("outside"), FEATURES.index("words")]] = 0
    worded[:, FEATURES.index("outside")] = 0
    told = y[: len(found)]
    return PageModel(fit_boosted_trees(np.concatenate([x, unsigned, worded, plain]), np.concatenate([y, told, told, told]), count=50), word_odds)


def _plain_examples(each: int = 2500) -> list[list[float]]:
    """Signs alone must decide whatever else an element looks like; without one,
    text outside a page's `article` elements isn't part of the article."""
    rnd = np.random.default_rng(1)
    out = []
    for sign in (1, -1, 0):
        for _ in range(each):
            chars = np.exp(rnd.uniform(1, 8))
            outside = 0.0 if sign > 0 or sign and rnd.random() < 0.5 else rnd.uniform(0.2, 1)
            out.append([
                sign * rnd.integers(0, 2), sign, rnd.integers(2, 9), np.log1p(chars), np.log1p(chars), rnd.random() * (rnd.random() < 0.5), np.log1p(chars / rnd.integers(1, 9)),
                0.1 * rnd.random(), rnd.integers(0, 4), rnd.integers(1, 30), rnd.random(), rnd.uniform(1, 8), rnd.random() < 0.1,
                outside, rnd.normal() * (rnd.random() < 0.5),
            ])
    return out


def main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(`page_id`, `url`, `text`) for every row of `pages` (`page_id`, `url`,
    `html`).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order. Null or empty
    pages, and pages without an article, have an empty text. A repeated row gives
    its text each time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                read = [read_page(html) for html in part.column(2).to_pylist()]
                features = [element_features(page) for page in read]
                odds = np.split(model.log_odds(np.concatenate(features), read), np.cumsum([len(x) for x in features])[:-1])
                texts = ["\n".join(article_lines(page, o)) for page, o in zip(read, odds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        run, "page_id long, url string, text string"
    )


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every row of `pages`, and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    return main_text(pages, train_page_model(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
