"""The main text of web pages.

A page is read as a row of tags and blocks of words. Words score by how often labelled pages have
words in such places inside their main text rather than outside; every tag costs a little. One scan
finds the stretch of the page with the highest sum: the content region. Blocks inside it whose words
score negative (an advert between two paragraphs) are left out.

Pages that mark their main text themselves, with an ``article`` or ``main`` element or an
``articleBody``, serve as labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from carelog.llm.sampling import hashed_sample
from carelog.llm.text_udf import text_function

#: A comment or declaration, an element whose content is no text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|noscript|template|textarea|select|svg|math|iframe|object|title)\b"
    r"""(?:[^>"']|"[^"]*"|'[^']*')*+(?:["'][^>]*+)?(?:>.*?(?:</\1\s*>|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:["'][^>]*+)?>?""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements that run within a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tags may be left out: what opens closes the others of the same group.
CLOSED_BY = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
             "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
             "option": {"option"}}
MAIN = {"article", "main", "articlebody"}
#: Elements that say nothing about what they hold.
NEUTRAL = INLINE | set("html body div section ul ol li dl dt dd table tbody thead tfoot tr td th "
                       "figure".split())
#: Elements that hold no main text by their meaning, wherever they stand.
ASIDE = set("nav header footer aside form button dialog menu".split())
#: Words in class names and ids that mark what surrounds the main text.
AROUND = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
             "cookie cookies consent disqus footer header masthead menu modal nav navbar navigation "
             "newsletter notice notices pager pagination popup promo related replies reply share "
             "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that the built-in lists count for beside those of labelled pages.
PRIOR_WORDS = 1000
#: What one tag costs, in words of undecided score.
TAG_COST = 0.05
#: Score of a word in a place that says nothing.
UNDECIDED = 0.1
#: No word counts for more than the one or less than the other, so that a short notice does not
#: part a text in two.
MOST, LEAST = 2.0, -0.5
#: Pages that weights are learnt from.
SAMPLE_PAGES = 2000


class Block(NamedTuple):
    """Words between two tags that part blocks, the number of markup pieces before them, and where
    they stand: names of the open elements and of their classes."""

    text: str
    words: int
    tags: int
    places: frozenset[str]
    main: bool


def names_of(tag: str, attributes: str) -> frozenset[str]:
    """An element's own name and the single words of its class, id and role."""
    values = " ".join(m.strip("\"'") for m in NAMES.findall(attributes))
    found = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", values).lower())
    whole = {"articlebody"} if "articlebody" in values.lower() else set()
    return frozenset({tag, *(f".{name}" for name in found), *whole})


def blocks(html: str) -> list[Block]:
    """The page's blocks of words in order. Unclosed and stray tags are taken as browsers do."""
    out: list[Block] = []
    # open elements with all names around what they hold, and how many there are of each tag
    opened: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    depths: Counter[str] = Counter()
    parts: list[str] = []
    tags = done = 0

    def close() -> None:
        nonlocal tags
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            places = opened[-1][1]
            out.append(Block(text, text.count(" ") + 1, tags, places - MAIN - NEUTRAL,
                             not MAIN.isdisjoint(places)))
            tags = 0

    def leave(depth: int) -> None:
        depths.subtract(name for name, _ in opened[depth:])
        del opened[depth:]

    for m in MARKUP.finditer(html):
        parts.append(html[done:m.start()])
        done = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
        tags += 1
        if m[2]:
            if depths[tag] > 0:
                leave(next(i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == tag))
        elif tag not in VOID:
            ended = CLOSED_BY.get(tag, ())
            if any(depths[name] > 0 for name in ended):
                for i in range(len(opened) - 1, 0, -1):
                    if opened[i][0] in ended:
                        leave(i)
                    elif opened[i][0] not in INLINE:
                        break
            names, around = names_of(tag, m[4]), opened[-1][1]
            if tag == "header" and not MAIN.isdisjoint(around):
                names -= {tag}  # an article's own heading, not the page's
            opened.append((tag, around if names <= around else around | names))
            depths[tag] += 1
    parts.append(html[done:])
    close()
    return out


def prior_weight(place: str) -> int:
    """Words inside (positive) or outside (negative) main texts that a name stands for at first."""
    if place in ASIDE or place[:1] == "." and place[1:] in AROUND:
        return -PRIOR_WORDS
    return PRIOR_WORDS if re.fullmatch("p|h[1-6]|blockquote|pre", place) else 0


class Scorer:
    """Scores of words by the names of the elements around them."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def weight(self, place: str) -> float:
        if place not in self.weights:
            self.weights[place] = log_ratio(0, 0, prior_weight(place))
        return self.weights[place]

    def score(self, block: Block) -> float:
        """Score of each word of a block: its worst surroundings decide, unless all are good."""
        found = [self.weight(place) for place in block.places]
        low, high = min(found, default=0.0), max(found, default=0.0)
        return LEAST if low < LEAST else min(MOST, max(high, UNDECIDED))

    def main_text(self, html: str) -> str:
        """The blocks of the best stretch, one a line; '' if no stretch has a positive sum."""
        rows = [(block, self.score(block)) for block in blocks(html)]
        best = total = 0.0
        start = first = last = 0
        for i, (block, score) in enumerate(rows):
            total -= TAG_COST * block.tags
            if total <= 0:
                total, start = 0.0, i
            total += score * block.words
            if total > best:
                best, first, last = total, start, i + 1
        return "\n".join(block.text for block, score in rows[first:last] if score > 0)


def log_ratio(inside: int, outside: int, prior: int) -> float:
    return log((inside + max(prior, 0) + 10) / (outside + max(-prior, 0) + 10))


PLACE_WORDS = ArrayType(StructType([
    StructField("place", StringType()), StructField("inside", LongType()),
    StructField("outside", LongType())]), False)


def labelled_words(html: str) -> list[dict]:
    """Words inside and outside the marked main text of a page by place; none if it marks none.

    A name that holds both, such as a wrapper's around the whole page, is no sign against main text,
    however long the comments are: its words outside count for no more than those inside.
    """
    found = blocks(html)
    if not any(block.main for block in found):
        return []
    counts: dict[str, list[int]] = {}
    for block in found:
        for place in block.places:
            counts.setdefault(place, [0, 0])[not block.main] += block.words
    return [{"place": p, "inside": a, "outside": min(a, b) if a else b}
            for p, (a, b) in counts.items()]


def learnt_weights(pages: DataFrame, html: str = "html", bound: int = SAMPLE_PAGES) -> dict:
    """Weights of places from the labelled ones among about ``bound`` pages."""
    count = text_function(lambda: lambda texts: [labelled_words(text) for text in texts],
                          PLACE_WORDS)
    marked = F.col(html).rlike("(?i)<article|<main|articlebody")
    rows = (hashed_sample(pages, bound).where(marked)
            .select(F.explode(count(F.col(html))).alias("w"))
            .groupBy("w.place").agg(F.sum("w.inside").alias("inside"),
                                    F.sum("w.outside").alias("outside")).collect())
    return {row.place: log_ratio(row.inside, row.outside, prior_weight(row.place)) for row in rows}


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """A page's main text: character references decoded, white space within a block one space,
    blocks joined by line breaks. Null, empty and text-less pages give ''."""

    def build():
        scorer = Scorer(dict(weights))
        return lambda texts: [scorer.main_text(text) for text in texts]

    return text_function(build, StringType())(html)
