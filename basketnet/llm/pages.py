"""Main text of web pages by a maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score by the element they
stand in, tags always cost, and one linear scan finds the contiguous region with
the highest sum.  Weights are learned from the pages that mark their main text
with an ``article`` or ``main`` element, which serve as labelled examples.  Such
a mark also raises the score of the words in it, and lowers that of the others
by how much of the page it holds: a short teaser says little about the rest.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

# Quotes that are never closed, or hold the start of another tag, count as any other character of a tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>])|[\"'])*+)>"
    r"|<[!?][^<>]*>"
    r"|([^<]+|<)",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
INLINE = frozenset("a abbr b br cite code em i img input label q s small span strong sub sup u".split())
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("nav aside footer dialog menu button noscript select svg template".split())
# A form that holds one of these is not a form to fill in but the frame of a page.
FRAME = frozenset("article aside footer h1 header main nav".split())
VOID = frozenset("br hr img input meta link source wbr area base col embed track".split())
# Names in a class, id or role that mark menus, notices, adverts, comments and the like.
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
ASIDE_NAME = re.compile(
    r"(?:(?:post|entry|page|site|article|reader|user|main|top|left|right)[-_])?"
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|"
    r"sharing|sidebar|social|sponsor|sponsored|subscribe|widget)"
    r"(?:[-_](?:area|banner|bar|block|box|container|form|inner|items?|links?|list|notice|posts?|section|slot|thread|"
    r"unit|wrap|wrapper))?",
    re.I,
)
# Learned weights of words lie between -4 and 4, so with this bonus every word in a marked element counts for it.
MARK_BONUS = 5.0


def names_an_aside(attributes: str) -> bool:
    """Whether one of the whole names in a tag's class, id or role marks an aside."""
    return any(ASIDE_NAME.fullmatch(name) for found in NAMES.findall(attributes) for name in " ".join(found).split())


class Element(NamedTuple):
    """An open element, with what it and its surroundings say about the text in it."""

    name: str
    place: str  # the nearest link or block
    main: bool = False
    aside: bool = False
    named: bool = False  # an aside by the name of an element
    form: int = -1  # the outermost form


class Page:
    """The words and tags of a page in order, and the blocks of text they make up."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, int, int]] = []  # (feature, words, block)
        self.texts: list[str] = []
        self.labels: list[bool] = []  # whether a token stands in an article or main element
        self.places: list[Element] = []
        self.n_blocks, self.n_forms = 1, 0
        self.frames = {-1}  # the forms around the whole page or its main text
        self.marked = False
        stack, self.open = [Element("body", "body")], Counter()
        for match in TOKEN.finditer(source):
            text = match[5]
            if text is not None:
                self._add(f"word in {stack[-1].place}", len(text.split()), text, stack[-1])
            elif match[3]:
                self._tag(match[3].lower(), bool(match[2]), match[4], stack)

    def _add(self, feature: str, words: int, text: str, element: Element) -> None:
        self.tokens.append((feature, words, self.n_blocks - 1))
        self.texts.append(text)
        self.labels.append(element.main)
        self.places.append(element)

    def _tag(self, name: str, closing: bool, attributes: str, stack: list[Element]) -> None:
        first_main = name in MAIN and not self.marked
        self.marked |= name in MAIN
        self.n_blocks += name in BLOCKS
        if closing:
            while self.open[name]:
                last = stack.pop().name
                self.open[last] -= 1
                if last == name:
                    break
        elif name not in VOID and not attributes.endswith("/"):
            if name in BLOCKS:  # a new block ends an open paragraph and the inline elements in it
                while len(stack) > 1 and (stack[-1].name not in BLOCKS | ASIDE or stack[-1].name == "p"):
                    self.open[stack.pop().name] -= 1
            above = stack[-1]
            if name in FRAME:
                self.frames.add(above.form)
            form = above.form
            if name == "form" and form < 0:
                form, self.n_forms = self.n_forms, self.n_forms + 1
            place = name if name == "a" or name in BLOCKS else above.place
            if first_main:  # never an aside, whatever holds it; later ones may be comments or teasers
                stack.append(Element(name, place, main=True))
            else:
                aside = above.aside or name in ASIDE or name == "header" and not above.main
                named = above.named or name not in ("html", "body") and names_an_aside(attributes)
                stack.append(Element(name, place, above.main or name in MAIN, aside, named, form))
            self.open[name] += 1
        text = " " if name == "br" else ""
        self._add(name if name in BLOCKS or name in INLINE else "other", 0, text, stack[-1])

    def kept(self) -> list[bool]:
        """Whether each token stands outside all asides.  Names count only if they leave some text."""
        kept = [not place.aside and place.form in self.frames for place in self.places]
        unnamed = [keep and not place.named for keep, place in zip(kept, self.places)]
        return unnamed if any(keep and words for keep, (_, words, _) in zip(unnamed, self.tokens)) else kept

    def marked_share(self, kept: list[bool]) -> float:
        """The share of the kept words that stand in an article or main element."""
        inside = sum(words for (_, words, _), label, keep in zip(self.tokens, self.labels, kept) if keep and label)
        return inside / max(1, sum(words for (_, words, _), keep in zip(self.tokens, kept) if keep))


def default_weights() -> dict[str, float]:
    """Weights for a corpus in which no page marks its main text."""
    return {"word in a": -1.0, "word in li": -0.5}


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Learn the weights from all pages that mark their main text, which is where the mark holds most of the words.

    A word's weight is the log-odds that words in such an element belong to the
    main text.  A tag's is the same log-odds, but never above a small cost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for source in batch.column(0):
                page = Page(source.as_py() or "")
                if page.marked and page.marked_share(page.kept()) > 0.5:
                    for (feature, words, _), label in zip(page.tokens, page.labels):
                        (inside if label else outside)[feature] += words if feature.startswith("word") else 1
        names = sorted(inside.keys() | outside.keys())
        columns = [pa.array(names, pa.string())]
        columns += [pa.array([side[name] for name in names], pa.int64()) for side in (inside, outside)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "inside", "outside"])

    counts = pages.select("html").mapInArrow(count, "feature string, inside long, outside long")
    # One row per element name, of which there are a few dozen.
    rows = counts.groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    weights = {}
    for feature, inside, outside in rows:
        if not inside + outside:
            continue
        odds = max(-4.0, min(4.0, math.log((inside + 1) / (outside + 1))))
        weights[feature] = odds if feature.startswith("word") else min(-0.1, odds / 4)
    return weights or default_weights()


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last-plus-one position of the contiguous part with the highest positive sum; the first of equals."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def extract(source: str, weights: Mapping[str, float]) -> str:
    """The main text of one page: its blocks in order, one per line.

    Menus, notices and other asides are taken out before the scan, so that one
    in the middle of an article does not split it.  What is left of a block stays whole.  In an
    ``article`` or ``main`` element every word outweighs all tags.  Once it holds
    half of the words, no word outside it adds to the score.
    """
    page = Page(source)
    kept = page.kept()
    malus = 2 * MARK_BONUS * page.marked_share(kept)
    tokens, scores = [], []
    for token, label, keep in zip(page.tokens, page.labels, kept):
        if keep:
            name, words, _ = token
            tokens.append(token)
            if words:
                scores.append(words * (weights.get(name, 1.0) + (MARK_BONUS if label else -malus)))
            else:
                scores.append(-1 / len(page.tokens) if label else min(weights.get(name, -0.1), 0))
    first, last = best_region(scores)
    region = {block for _, words, block in tokens[first:last] if words}
    blocks: dict[int, list[str]] = {}
    for (_, _, block), text, keep in zip(page.tokens, page.texts, kept):
        if keep and block in region:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_text(source: Column, weights: Mapping[str, float]) -> Column:
    """The main text of whole pages; null, empty and wordless pages give an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "", weights) for page in pages], pa.string())

    return texts(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page; other columns are ignored."""
    weights = fit_weights(pages)
    return pages.select("page_id", "url", main_text(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
