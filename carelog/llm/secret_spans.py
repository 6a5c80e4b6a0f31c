"""Secrets in texts: passwords and keys in known forms, and strings that look random.

Known forms are found by patterns. Other long strings are scored by two character Markov models, one
of random strings and one of ordinary identifiers: the log-likelihood ratio of its character pairs
tells which of the two a string more likely comes from. Both are trained from labelled samples.
"""

from __future__ import annotations

import re
from itertools import accumulate
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from carelog.llm.sampling import hashed_sample
from carelog.llm.text_udf import text_function

#: Known forms in order of rank: pattern, the group whose length counts, its least length. A match
#: that is too short is dropped, and the search goes on behind it.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
KINDS = [*FORMS, "random"]
PATTERNS = {kind: (re.compile(pattern, re.ASCII), group, least)
            for kind, (pattern, group, least) in FORMS.items()}
#: Strings that the Markov models judge.
LEAST_CHARS = 20
CANDIDATE = f"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}"
#: Least log-likelihood ratio of a random string: it must outweigh how rare secrets are.
LEAST_RATIO = 8.0
#: Documents that ordinary identifiers are sampled from.
SAMPLE_DOCS = 100

SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()),
    StructField("end", LongType())]), False)


def plain_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """The distinct strings (``text``) of all documents that have the shape of candidates and are no
    secrets: no known form is in them, and digits only end the parts that signs divide, where in
    random strings they lie scattered."""
    signs = "+/_=-"
    found = docs.select(F.explode(F.regexp_extract_all(
        text, F.lit(f"(?<![A-Za-z0-9{signs}]){CANDIDATE}"), F.lit(0))).alias("text")).distinct()
    known = "|".join(pattern for pattern, _, _ in FORMS.values() if pattern != "[0-9a-f]+")
    return found.where(~F.col("text").rlike(f"{known}|[0-9a-f]{{24,}}")
                       & ~F.col("text").rlike("[0-9][A-Za-z]"))


def labelled_samples(docs: DataFrame, text: str = "text", bound: int = SAMPLE_DOCS) -> DataFrame:
    """Strings (``text``) labelled ``random`` or not.

    Ordinary ones are the plain strings of all documents and, as these can be few, words of about
    ``bound`` documents joined as in program names, constants, paths and ids, without secrets of
    known forms. Random ones are digests of the same words in base 64.
    """
    known = "|".join(pattern for pattern, _, _ in FORMS.values() if pattern != "[0-9a-f]+")
    chosen = hashed_sample(docs, bound).select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    bare = F.regexp_replace("text", f"{known}|[0-9a-f]{{24,}}", " ")
    words = F.array_distinct(F.regexp_extract_all(bare, F.lit("[A-Za-z]{3,}"), F.lit(0)))
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))
    two = chosen.select(F.inline(pairs).alias("a", "b")).where("b is not null")
    short = lambda word, size: F.substring(word, 1, size)
    number = F.pmod(F.xxhash64("a"), F.lit(10_000)).cast("string")
    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), number.cast("int")), "yyyy/MM/dd")
    return two.select(F.inline(F.array(*(
        F.struct(value.alias("text"), F.lit(random).alias("random")) for value, random in (
            (F.concat("a", F.initcap("b")), False),
            (F.concat_ws("_", "a", "b"), False),
            (F.concat("a", F.lower("b")), False),
            (F.upper(F.concat_ws("_", "a", "b", number)), False),
            (F.concat_ws("/", "a", day, "b"), False),
            (F.concat_ws("/", short("a", 2), short("b", 3), F.concat(short("a", 1), short(number, 2)),
                         short("b", 1), short("a", 3)), False),
            (F.concat(F.lower(short("a", 3)), F.initcap("b"), F.initcap(short("a", 2)),
                      F.initcap(short("b", 4))), False),
            (F.concat_ws("-", "a", number, "b"), False),
            (F.regexp_replace(F.md5("a"), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), False),
            (F.base64(F.unhex(F.sha2("a", 256))), True)))))
    ).unionByName(plain_strings(docs, text).withColumn("random", F.lit(False)))


def pair_ratios(samples: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each pair of characters, random strings over ordinary ones.

    Only counts of pairs reach the driver, and there are at most two for each pair of the 66
    characters that candidates have. A pair not seen counts as seen once in either model. The same
    character again never speaks for chance, so that a blank of underscores or a rule is none.
    """
    letters = "A-Za-z0-9+/_=-"
    counts = (samples.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1))),
        lambda i: F.substring("text", i, F.lit(2)))).alias("pair"))
        .where(F.col("pair").rlike(f"^[{letters}]{{2}}$"))
        .groupBy("random", "pair").count().collect())
    alphabet = [chr(c) for c in range(128) if re.match(f"[{letters}]", chr(c))]
    seen = {(row["random"], row["pair"]): row["count"] for row in counts}
    first: dict[tuple, int] = {}
    for (random, pair), n in seen.items():
        first[random, pair[0]] = first.get((random, pair[0]), 0) + n

    def likelihood(random: bool, a: str, b: str) -> float:
        return log((seen.get((random, a + b), 0) + 1) / (first.get((random, a), 0) + len(alphabet)))

    ratios = {a + b: likelihood(True, a, b) - likelihood(False, a, b)
              for a in alphabet for b in alphabet}
    return ratios | {a + a: min(ratios[a + a], 0.0) for a in alphabet}


def best_ratio(string: str, ratios: dict[str, float]) -> float:
    """Log-likelihood ratio of a candidate, or of its best stretch of ``LEAST_CHARS`` or more, so that
    a long name before a secret does not hide it. A stretch must also outweigh how many there are."""
    sums = [0.0, *accumulate(map(ratios.__getitem__, map("".join, zip(string, string[1:]))))]
    starts = len(string) - LEAST_CHARS + 1
    lowest = accumulate(sums[:starts], min)
    best = max(end - start for end, start in zip(sums[LEAST_CHARS - 1:], lowest))
    return max(sums[-1], best - log(starts * (starts + 1) / 2))


def find_spans(text: str, ratios: dict[str, float]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in order of start and rank of kind. Random strings that
    overlap a known form are left to it."""
    found = []
    for rank, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    # both go through the text in order; reach is the end of the known forms begun so far
    known = sorted((start, end) for start, _, end in found)
    begun = reach = 0
    for m in re.finditer(CANDIDATE, text):
        while begun < len(known) and known[begun][0] < m.end():
            reach = max(reach, known[begun][1])
            begun += 1
        if reach > m.start():
            continue
        if best_ratio(m[0], ratios) >= LEAST_RATIO:
            found.append((m.start(), len(PATTERNS), m.end()))
    return [(start, end, KINDS[rank]) for start, rank, end in sorted(found)]


def secret_spans(text: Column, ratios: dict[str, float]) -> Column:
    """Array of structs ``kind``, ``start``, ``end`` (characters, end not included); empty for null
    and empty texts. ``ratios`` come from ``pair_ratios``."""

    def build():
        return lambda texts: [
            [{"kind": kind, "start": start, "end": end}
             for start, end, kind in find_spans(text, ratios)] for text in texts]

    return text_function(build, SPANS)(text)


def redact(text: str, ratios: dict[str, float], filler: str) -> str:
    parts, done = [], 0
    for start, end, _ in find_spans(text, ratios):
        if start >= done:
            parts += [text[done:start], filler]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(text: Column, ratios: dict[str, float], filler: str = "[secret]") -> Column:
    """The text with ``filler`` in place of every secret, or of secrets that overlap; null stays
    null."""

    def build():
        return lambda texts: [redact(text, ratios, filler) for text in texts]

    return F.when(text.isNotNull(), text_function(build, StringType())(text))
