"""Quality rules whose limits follow each language and source instead of fixed cut-offs.

Every text is counted once: words, symbols, repeated lines, repeated passages, capitals. Quantile
sketches of these shares are built for each language and source and merged upwards to the language
and to the whole corpus, so that a small source borrows the limits of its language. A document is
dropped if one of its shares lies far above what is usual where it comes from.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.llm.storage import stored

#: Regular expression class of the white space that parts words.
SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The shares that are judged, each with the least distance from the usual that counts as far.
SHARES = {
    "symbol_share": 0.05,
    "capital_share": 0.2,
    "dup_line_share": 0.5,
    "repeat_share": 0.3,
    "word_length": 10.0,
}
#: How many times the distance between the lower quartile and the median a share may lie above the
#: median. In even distributions this is five times the distance of the quartiles above the upper one.
SPREAD = 11.0
#: Documents a source needs for limits of its own.
LEAST_ROWS = 200


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{SPACE}+"))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text and the shares made from them; a null text
    counts as empty. Columns of the same names are replaced.

    ``n_repeat_words`` counts the words that lie in a window of three words found at least twice in
    the text. Windows are compared by a 64-bit hash and sorted with their places, so the work
    grows with the text, not with its square.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    words, windows, places = F.col("__words"), F.col("__windows"), F.col("__places")
    # each step refers to the one before more than once, so Spark computes it once
    out = docs.withColumn("__words", words_of(whole))
    out = out.withColumn("__windows", F.sort_array(F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
            i.alias("place")))))
    again = F.filter(windows, lambda w, i: (
        F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False))))
    out = out.withColumn("__places", F.sort_array(F.transform(again, lambda w: w["place"])))
    # a window adds its three words but for those that the next window has too
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": covered,
        "capital_share": F.regexp_count(whole, F.lit(r"\p{Lu}")),
        "dup_line_share": F.size(lines),
    }).drop("__words", "__windows", "__places")
    per_word = F.greatest("n_words", F.lit(1))
    per_char = F.greatest("word_chars", F.lit(1))
    return out.withColumns({
        "symbol_share": F.col("n_symbols") / per_char,
        "capital_share": F.col("capital_share") / per_char,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("dup_line_share", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / per_word,
        "word_length": F.col("word_chars") / per_word,
    })


def limits(counted: DataFrame, by: tuple[str, str]) -> DataFrame:
    """One row for each pair of values of ``by``, with the highest usual value of every share.

    Limits come from the lower half of each share, which bad documents do not reach as long as they are
    less than half of a source.

    Sketches are aggregated once per pair; those of the language and of all documents are merges of
    these.
    """
    language, source = by
    pairs = stored(counted.groupBy(*by).agg(F.count("*").alias("n"), *(
        F.kll_sketch_agg_double(share).alias(share) for share in SHARES)), "sketches")

    def merged(frame: DataFrame, mark: str) -> DataFrame:
        return frame.agg(F.sum("n").alias(f"n_{mark}"), *(
            F.kll_merge_agg_double(share).alias(f"{share}_{mark}") for share in SHARES))

    whole = merged(pairs, "all")
    tongue = merged(pairs.groupBy(F.col(language).alias("__language")), "language")
    wide = (pairs.join(tongue, pairs[language].eqNullSafe(tongue["__language"]))
            .crossJoin(F.broadcast(whole)))

    def limit(share: str, slack: float) -> Column:
        sketch = (F.when(F.col("n") >= LEAST_ROWS, F.col(share))
                  .when(F.col("n_language") >= LEAST_ROWS, F.col(f"{share}_language"))
                  .otherwise(F.col(f"{share}_all")))
        lower, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
        return (middle + F.greatest(SPREAD * (middle - lower), F.lit(slack))).alias(f"{share}_limit")

    return stored(wide.select(*by, *(limit(s, slack) for s, slack in SHARES.items())), "limits")


def judged(counted: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to documents that have their counts.

    ``base_failed``: under 50 words, or over half of the words in repeated windows. ``kept``: the
    base rules hold and no share lies above the limit of the document's language and source; null
    is a language or source like any other. Every row stays.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    group = {name: f"__{name}" for name in by}
    bounds = limits(counted, by).withColumnsRenamed(group)
    same = [counted[name].eqNullSafe(bounds[mark]) for name, mark in group.items()]
    usual = [F.col(share) <= F.col(f"{share}_limit") for share in SHARES]
    verdict = ~F.col("base_failed")
    for rule in usual:
        verdict = verdict & rule
    return (counted.join(bounds, same, "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", F.coalesce(verdict, F.lit(False)))
            .drop(*group.values(), *(f"{share}_limit" for share in SHARES)))


def keep_good(docs: DataFrame, text: str = "text",
              by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    counted = stored(with_counts(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col(text).alias("__text"), *(F.col(c).alias(c) for c in by)), "__text")
        .drop("__text"), "counted")
    return judged(counted, by).where("kept").select("row.*")
