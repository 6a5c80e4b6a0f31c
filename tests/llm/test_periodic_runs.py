"""Periodic runs against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from carelog.llm import periodic_runs as P


def brute_runs(words, repeats, least):
    """Tries every period at every place."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place + period - start
            if place > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            place += place == start
    return sorted((start, period, length) for (start, length), period in found.items())


def as_rows(runs):
    return [(run["start"], run["period"], run["length"]) for run in runs]


def test_runs_of_random_texts_equal_brute_force():
    dice = random.Random(3)
    for _ in range(800):
        repeats, texts = dice.randint(2, 5), []
        for _ in range(dice.randint(0, 6)):
            letters = "abc"[:dice.randint(1, 3)]
            some = lambda most: dice.choices(letters, k=dice.randint(0, most))
            texts.append(" ".join(some(60) if dice.random() < .5 else some(9) + some(40) * dice.randint(1, 9) + some(20)))
        for text, row in zip(texts, P.runs_of(texts, repeats, 6)):
            words = text.split()
            runs = brute_runs(words, repeats, 6)
            assert as_rows(row["runs"]) == runs
            dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_common_extensions_equal_comparing_words():
    dice = np.random.default_rng(4)
    for letters in (1, 2, 5):
        words = np.append(dice.integers(1, letters + 1, 300), 9)
        i, j = dice.integers(0, len(words), (2, 2000))
        i, j = i[i != j], j[i != j]
        for a, b, n in zip(i, j, P.CommonExtensions(words).common(i, j)):
            assert (words[a:a + n] == words[b:b + n]).all() and words[a + n] != words[b + n]


def test_runs_of_odd_texts(spark):
    """Made-up texts: none, blanks only, repeated rows, odd blanks, one very long run."""
    texts = [None, "", " \n\t", "a", "la " * 6, "la " * 6, "la " * 5, "a\x1cb c " * 6,
             "x " + "one two\x0bthree\n" * 100_000 + "four"]
    rows = spark.createDataFrame([(t, "old") for t in texts], "text string, runs string").repartition(3)
    for row in P.with_runs(rows).withColumn("best", P.strongest_run(F.col("runs"))).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = brute_runs(words, 4, 6) if len(words) < 99 else [(1, 3, 300_000)]
        assert as_rows(row.runs) == runs
        assert row.best == (row.runs[0] if runs else None)
        if len(words) > 99:
            assert row.collapsed_text == "x one two three four"
    assert P.with_runs(rows.limit(0)).count() == 0


def test_strongest_run_takes_the_first_of_equal_ones(spark):
    runs = "array(" + ", ".join(f"named_struct('start', {s}L, 'length', {n}L, 'period', {p}L)"
                                for s, n, p in [(0, 8, 2), (9, 15, 3), (30, 10, 2), (50, 9, 2)]) + ")"
    assert spark.range(1).select(P.strongest_run(F.expr(runs)).alias("r")).first().r.start == 9
