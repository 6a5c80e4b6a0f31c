"""Periodic stretches of texts: a few words that follow each other over and over.

A run is a longest stretch of words with a period: words that far apart are equal. If a run repeats its
period ``REPEATS`` times, some multiple of ``REPEATS - 1`` periods is a place in it where the text
agrees with itself one period on. So looking at these places for every period (about n log n of them in
n words) meets every run, and the number of words that both places have in common, forwards and
backwards, gives its ends.

Common extensions come from an index of few suffixes. Places are sampled by a difference cover: for any
two places there is a distance of less than ``SPAN`` words that takes both to sampled ones. Only
sampled suffixes are sorted; two places are compared word by word up to sampled ones, and from there
the smallest common prefix between their ranks is the answer, looked up in a sparse table.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from carelog.llm.text_udf import text_function

#: Every distance modulo ``SPAN`` is the difference of two numbers of ``COVER``.
SPAN = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
#: Per pair of places modulo ``SPAN``: words to go until both are sampled.
TO_SAMPLE = np.array([[next(d for d in range(SPAN) if np.isin([(a + d) % SPAN, (b + d) % SPAN], COVER).all())
                       for b in range(SPAN)] for a in range(SPAN)])
#: Index of a sampled place among those of its span.
NTH = np.searchsorted(COVER, np.arange(SPAN))

#: Least repeats of the period in a run, and its least length in words.
REPEATS = 4
LEAST_WORDS = 6

RUNS = StructType([
    StructField("runs", ArrayType(StructType([
        StructField(name, LongType()) for name in ("start", "length", "period")]), False)),
    StructField("collapsed", StringType()),
])


def dense(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the order of the keys, equal ones for equal keys."""
    return np.unique(keys, return_inverse=True)[1]


class CommonExtensions:
    """How many words two places of a sequence have in common from there on.

    Words are numbers from 1, and the last one occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.zeros(SPAN, words.dtype))
        spans = np.arange(0, len(words), SPAN)
        places = (spans[:, None] + COVER).ravel()
        places = places[:np.searchsorted(places, len(words))]
        levels = self.sort_suffixes(places, int(words.max()) + 1)
        self.rank = levels[-1][1]
        self.smallest = self.sparse_table(self.neighbours_common(places, levels))

    def sort_suffixes(self, places: np.ndarray, letters: int) -> list[tuple[int, np.ndarray]]:
        """Ranks of the sampled suffixes by their first ``SPAN`` words, twice as many and so on until
        all differ. Sampled places stay sampled whole spans on."""
        rank, values = np.zeros(len(places), np.int64), 1
        for step in range(SPAN):
            if values > 2**62 // letters:
                rank = dense(rank)
                values = len(rank)
            rank = rank * letters + self.words[np.minimum(places + step, len(self.words) - 1)]
            values *= letters
        levels = [(1, dense(rank))]
        while levels[-1][1].max() + 1 < len(places):
            spans, rank = levels[-1]
            after = np.zeros(len(places), np.int64)
            after[:-spans * len(COVER)] = rank[spans * len(COVER):] + 1
            levels.append((2 * spans, dense(rank * (len(places) + 1) + after)))
        return levels

    def neighbours_common(self, places: np.ndarray, levels: list) -> np.ndarray:
        """Words in common between each sampled suffix and the next one in their order."""
        order = np.empty(len(places), np.int64)
        order[self.rank] = np.arange(len(places))
        a, b = order[:-1].copy(), order[1:].copy()
        for spans, rank in reversed(levels[:-1]):
            same = rank[a] == rank[b]
            a[same] += spans * len(COVER)
            b[same] += spans * len(COVER)
        done = places[a] - places[order[:-1]]
        live = np.arange(len(a))
        for step in range(SPAN):
            live = live[self.words[places[a[live]] + step] == self.words[places[b[live]] + step]]
            done[live] += 1
        return done

    @staticmethod
    def sparse_table(values: np.ndarray) -> np.ndarray:
        """Row k holds the smallest of 2**k values from each place on."""
        table = np.zeros((max(len(values).bit_length(), 1), len(values)), np.int32)
        table[0] = values
        for k in range(1, len(table)):
            half = 1 << k - 1
            table[k, :-half] = np.minimum(table[k - 1, :-half], table[k - 1, half:])
        return table

    def sampled(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """``common`` for sampled places."""
        i, j = (self.rank[p // SPAN * len(COVER) + NTH[p % SPAN]] for p in (i, j))
        low, high = np.minimum(i, j), np.maximum(i, j)
        k = np.frexp(high - low)[1] - 1
        return np.minimum(self.smallest[k, low], self.smallest[k, high - (1 << k)])

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and ``j`` on, which differ."""
        ahead = TO_SAMPLE[i % SPAN, j % SPAN]
        found = np.zeros(len(i), np.int64)
        live = np.arange(len(i))
        for step in range(SPAN):
            there = ahead[live] == step
            at, live = live[there], live[~there]
            if len(at):
                found[at] = step + self.sampled(i[at] + step, j[at] + step)
            live = live[self.words[i[live] + step] == self.words[j[live] + step]]
            found[live] = step + 1
        return found


def find_runs(words: np.ndarray, longest: int, repeats: int = REPEATS,
              least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period; the end is not included.

    ``words`` may hold many texts, of up to ``longest`` words, with a number of its own before,
    between and after them, so that no run goes over a border.
    """
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for p in range(1, longest // repeats + 1):
        step = (repeats - 1) * p
        same = np.flatnonzero(words[:-p:step] == words[p::step])
        if len(same):
            places.append(same * step)
            periods.append(np.full(len(same), p))
    i, period = np.concatenate(places), np.concatenate(periods)
    end = i + period + CommonExtensions(words).common(i, i + period)
    last = len(words) - 1
    start = i + 1 - CommonExtensions(words[::-1]).common(last - i, last - i - period)
    long = end - start >= np.maximum(least, repeats * period)
    rows = np.stack([start, end, period], 1)[long]
    # a run is found again by multiples of its period, which come later
    first = np.unique(rows[:, 0] * len(words) + rows[:, 1], return_index=True)[1]
    rows = rows[first]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def runs_of(texts: list[str], repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[dict]:
    """A row of ``RUNS`` for each text. All texts share one index."""
    rows = [text.encode().split() for text in texts]
    edges = np.cumsum([0, *(len(row) + 1 for row in rows)])
    words = np.empty(edges[-1] + 1, np.int64)
    words[edges] = np.arange(1, len(edges) + 1)
    numbers = defaultdict(count(len(edges) + 1).__next__)
    for edge, row in zip(edges.tolist(), rows):
        words[edge + 1:edge + 1 + len(row)] = [numbers[word] for word in row]
    runs = find_runs(words, max(map(len, rows), default=0), repeats, least)
    copies = np.zeros(len(words) + 1, np.int64)
    np.add.at(copies, runs[:, 0] + runs[:, 2], 1)
    np.add.at(copies, runs[:, 1], -1)
    kept = np.cumsum(copies) == 0
    bounds = np.searchsorted(runs[:, 0], edges)
    out = []
    for n, row in enumerate(rows):
        found = runs[bounds[n]:bounds[n + 1]].tolist()
        first = int(edges[n]) + 1
        if found:
            row = [word for word, keep in zip(row, kept[first:first + len(row)].tolist()) if keep]
        out.append({"runs": [{"start": start - first, "length": end - start, "period": period}
                             for start, end, period in found],
                    "collapsed": b" ".join(row).decode()})
    return out


def with_runs(docs: DataFrame, text: str = "text", repeats: int = REPEATS,
              least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed_text``.

    ``runs`` are structs of ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    words, by start and period: all stretches with smallest period p that no neighbouring word
    extends and that hold at least ``repeats`` periods (two at least) and ``least`` words.
    ``collapsed_text`` has the text's words with blanks between, each run cut to its first period.
    Null, empty and blank texts have no runs and collapse to ''. Existing columns of these names are
    replaced; all other columns and every row stay as they are.
    """

    def build():
        return lambda texts: runs_of(texts, repeats, least)

    found = docs.withColumn("collapsed_text", text_function(build, RUNS)(F.col(text)))
    return (found.withColumn("runs", F.col("collapsed_text.runs"))
            .withColumn("collapsed_text", F.col("collapsed_text.collapsed")))


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats of its period, the first of them if several have as many; null
    if there is none."""
    return F.reduce(F.slice(runs, F.lit(2), F.size(runs)), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
