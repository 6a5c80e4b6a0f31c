"""Benchmark passages inside training texts.

The words of all benchmark items form one suffix automaton, whose states stand for every run of
words that occurs in any item. Training words stream through it once; after each word it knows the
longest run ending there that some item holds. A run of ``WINDOW`` words, or a whole shorter item,
is a hit. Documents with too large a share of hit words are dropped, and hits are cut out of the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from carelog.llm.spans import replace_spans
from carelog.llm.storage import stored
from carelog.llm.text_udf import text_function

#: Letters, digits and everything beyond ASCII, in UTF-8 and after lower-casing A-Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 13
#: A document is contaminated from one hit word in so many.
COVERAGE = 20
#: Benchmark words of one automaton; a larger benchmark is matched block after block.
BLOCK_WORDS = 100_000

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("items", ArrayType(StringType(), False)),
    StructField("spans", ArrayType(StructType([
        StructField(name, LongType()) for name in ("first", "last", "start", "end")]), False)),
])


class SuffixAutomaton:
    """Runs of words that occur in a set of items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self.extend(last, word)
        #: Per state: items one of whose windows ends there, with the length of that window.
        self.ends: list[dict[int, list[str]]] = [{} for _ in self.next]
        for name, words in items:
            size = min(window, len(words))
            state = length = 0
            for n, word in enumerate(words, 1):
                state, length = self.step(state, length, word)
                state, length = self.shorten(state, length, size)
                if size and n >= size:
                    names = self.ends[state].setdefault(size, [])
                    if name not in names[-1:]:
                        names.append(name)
        #: Per state: the nearest state on its suffix chain, itself included, where windows end.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if self.ends[state] else self.nearest[self.link[state]]

    def extend(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` followed by ``word``, made if there is none yet."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self.split(
                last, word, known)
        state = self.add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = (known if self.length[known] == self.length[last] + 1
                                else self.split(last, word, known))
        return state

    def add(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def split(self, last: int, word: bytes, known: int) -> int:
        """Parts the shorter runs of state ``known``, which end in ``last`` and ``word``, from it."""
        shorter = self.add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The longest run that ends in ``word`` after the run of ``length`` words at ``state``."""
        following = self.next[state].get(word)
        while following is None and state:
            state = self.link[state]
            length = self.length[state]
            following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def shorten(self, state: int, length: int, most: int) -> tuple[int, int]:
        """The state of the last ``most`` words of a run."""
        if length <= most:
            return state, length
        while self.length[self.link[state]] >= most:
            state = self.link[state]
        return state, most

    def match(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """The stretches [first, last] of words that lie in windows of items, and those items."""
        spans: list[list[int]] = []
        items: set[str] = set()
        state = length = 0
        start = self.next[0]
        for place, word in enumerate(words):
            if not state and word not in start:
                continue
            state, length = self.step(state, length, word)
            at, longest = self.nearest[state], 0
            while at:
                for size, names in self.ends[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        items.update(names)
                at = self.nearest[self.link[at]]
            if longest:
                first = place - longest + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, place])
        return spans, items


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def find_hits(automaton: SuffixAutomaton, text: str) -> dict:
    """A text's row of ``HITS``."""
    words = words_of(text)
    spans, items = automaton.match(words)
    if spans:
        data = text.encode()
        places = [m.span() for m in WORD.finditer(data.lower())]
        spans = [{"first": first, "last": last,
                  "start": len(data[:places[first][0]].decode()),
                  "end": len(data[:places[last][1]].decode())} for first, last in spans]
    return {"n_words": len(words), "items": sorted(items), "spans": spans}


def item_blocks(items: DataFrame, key: str, text: str,
                block_words: int) -> Iterator[list[tuple]]:
    """The benchmark's items with their words, in blocks of bounded size. Each block is fetched by
    itself; items without words are left out."""
    rows = stored(items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                               F.coalesce(F.col(text), F.lit("")).alias("text")), "items")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    # a word and the blank after it take two characters at least
    blocks = max(1, -(-size // (2 * block_words)))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block)
        found = [(row.key, words_of(row.text)) for row in part.collect()]
        if found := [(name, words) for name, words in found if words]:
            yield sorted(found)


def hits(text: Column, spark: SparkSession, block: list[tuple], window: int) -> Column:
    """What one block of items has in common with each text: see ``with_hits``."""
    shared = spark.sparkContext.broadcast(block)

    def build():
        automaton = SuffixAutomaton(shared.value, window)
        return lambda texts: [find_hits(automaton, text) for text in texts]

    return text_function(build, HITS)(text)


def merge_spans(spans: Column) -> Column:
    """Hits in order of their place, with those that touch or overlap joined."""
    none = F.filter(spans, lambda span: F.lit(False))

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"),
                          F.greatest(last["last"], span["last"]).alias("last"),
                          last["start"].alias("start"),
                          F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["first"] <= last["last"] + 1,
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, add)


def with_hits(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
              item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
              name: str = "hits") -> DataFrame:
    """``docs`` with a column ``name``: ``n_words``, the ``items`` found (sorted keys) and the
    ``spans`` of hit words, merged: places of the first and last word, start and end in the text.

    A null text has no words. Items without words match nothing; an item without a key counts as
    ''. An existing column ``name`` is replaced. Texts are read once for each block of items. With more
    than one block they are first stored once, and then only hits are carried from block to block.
    """
    spark = docs.sparkSession
    first, *others = [*item_blocks(items, item_key, item_text, block_words)] or [[]]
    if not others:
        return docs.withColumn(name, hits(F.col(text), spark, first, window))
    rows = stored(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                              F.monotonically_increasing_id().alias("place")), "documents")
    said = F.col("row")[text]
    more = reduce(DataFrame.unionAll, (
        rows.select("place", hits(said, spark, block, window).alias("more")).where(F.size("more.items") > 0)
        for block in others)).groupBy("place").agg(F.collect_list("more").alias("more"))
    none = F.array().cast(ArrayType(HITS))
    found = (rows.withColumn("found", hits(said, spark, first, window)).join(more, "place", "left")
             .withColumn("all", F.concat(F.array("found"), F.coalesce("more", none))))
    return found.select("row", F.struct(
        F.col("found.n_words"), F.array_sort(F.array_distinct(F.flatten("all.items"))).alias("items"),
        merge_spans(F.flatten("all.spans")).alias("spans")).alias("found")).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != name), F.col("found").alias(name))


def hit_words(found: str = "hits") -> Column:
    """The number of hit words in the column ``found`` of ``with_hits``."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"),
                       lambda n, span: n + span["last"] - span["first"] + 1)


def contaminated(found: str = "hits", coverage: int = COVERAGE) -> Column:
    """Whether at least one word in ``coverage`` is hit."""
    return (hit_words(found) > 0) & (coverage * hit_words(found) >= F.col(f"{found}.n_words"))


def remove_contamination(docs: DataFrame, items: DataFrame, text: str = "text",
                         **options) -> DataFrame:
    """``docs`` without contaminated documents, and without the hit passages of the others.
    Documents without hits come back unchanged, and so do all other columns."""
    name = "_".join(["hits", *docs.columns])  # no column of the caller's
    found = with_hits(docs, items, text, name=name, **options).where(~contaminated(f"`{name}`"))
    spans = F.col(f"`{name}`")["spans"]
    cut = F.when(F.size(spans) > 0, replace_spans(F.col(text), spans)).otherwise(F.col(text))
    return found.withColumn(text, cut).select(*(f"`{c}`" for c in docs.columns))
