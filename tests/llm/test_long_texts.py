"""Work on one text grows with its length, not with its square; and searches against brute force."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from carelog.llm import contamination, html_text, secret_spans

#: A model under which every string is ordinary, and one under which each is random.
ORDINARY, RANDOM = ({a + b: value for a in map(chr, range(128)) for b in map(chr, range(128))}
                    for value in (-1.0, 1.0))


def seconds(work, *args):
    start = time.process_time()
    work(*args)
    return time.process_time() - start


@pytest.mark.parametrize("work, piece", [
    (lambda text: secret_spans.find_spans(text, RANDOM), "0123456789abcdef" * 4 + " some_file_name_here.txt\n"),
    (html_text.blocks, '<div class="made up">word'),
    (html_text.blocks, "<div>word</span></b>"),
    (html_text.blocks, "<p>word<li>word"),
])
def test_time_follows_length(work, piece):
    work(piece * 100)
    assert seconds(work, piece * 32_000) < 12 * seconds(work, piece * 8_000) + 0.2


def brute_secrets(text, random_from):
    """Spans of known forms, and candidates that overlap none of them."""
    found = []
    for rank, (pattern, group, least) in enumerate(secret_spans.PATTERNS.values()):
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = {i for start, _, end in found for i in range(start, end)}
    found += [(m.start(), 3, m.end()) for m in re.finditer(secret_spans.CANDIDATE, text)
              if random_from and known.isdisjoint(range(m.start(), m.end()))]
    return [(start, end, secret_spans.KINDS[rank]) for start, rank, end in sorted(found)]


def test_secret_spans_equal_brute_force():
    """Made-up keys and passwords, joined and cut in many ways."""
    dice = random.Random(6)
    pieces = ["AKIA" + "X1" * 10, "0123456789abcdef" * 2, "password = ", "token:", '"', " ", "\n", "é", "abcdef",
              "some_long_name_of_a_file", "secret", "+/=", "AKIA"]
    for _ in range(3000):
        text = "".join(dice.choices(pieces, k=dice.randint(0, 9)))
        for ratios in (ORDINARY, RANDOM):
            assert secret_spans.find_spans(text, ratios) == brute_secrets(text, ratios is RANDOM)


def brute_blocks(html):
    """Words of each block with the class names around them, for pages of closed elements only."""
    out, names = [], []
    for tag, text in re.findall(r"<([^>]*)>([^<]*)", html):
        if tag.startswith("/"):
            names.pop()
        else:
            names.append("." + tag.split('"')[1])
        if text:
            out.append((text, frozenset(names)))
    return out


def test_blocks_know_what_is_around_them():
    dice = random.Random(7)
    for _ in range(300):
        html, depth = '<div class="a">', 1
        while depth:
            opens = dice.random() < 0.5 and depth < 9
            depth += 1 if opens else -1
            html += (f'<div class="{dice.choice("abcde")}">' if opens else "</div>") + dice.choice(["", "word"])
        found = [(b.text, b.places) for b in html_text.blocks(html) if b.places]
        assert found == [block for block in brute_blocks(html) if block[1]]


def test_hits_of_many_blocks_equal_those_of_one(spark):
    """Every item is a block of its own; the caller's columns keep their names and values."""
    dice = random.Random(8)
    words = lambda k: " ".join(dice.choices("abcd", k=k))
    docs = spark.createDataFrame([(i, words(dice.randint(0, 40)), "mine", "too") for i in range(60)]
                                 + [(None, None, None, None)] * 2, "place long, text string, hits string, row string")
    items = spark.createDataFrame([(str(i), words(dice.randint(1, 6))) for i in range(12)],
                                  "item_id string, text string")
    one, many = (contamination.with_hits(docs, items, window=4, block_words=size, name="found")
                 .orderBy("place").collect() for size in (100_000, 2))
    assert one == many and any(row.found["spans"] for row in one)
    for size in (100_000, 2):
        left = contamination.remove_contamination(docs, items, window=4, block_words=size)
        assert left.columns == docs.columns
        assert {row.hits for row in left.collect()} <= {"mine", None}


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "item_id string, text string, hits string")
    assert contamination.remove_contamination(none, none).count() == 0
    assert none.select(secret_spans.secret_spans(F.col("text"), RANDOM)).count() == 0
    assert none.select(html_text.main_text(F.col("text"), html_text.learnt_weights(none, "text"))).count() == 0
