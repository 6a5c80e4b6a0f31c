"""A quality classifier trained without hand-made labels.

Several simple heuristics vote on each text: good, bad or no opinion. They overlap and none is always
right. Expectation-maximisation estimates how reliable each one is from how they agree, and gives
every combination of votes a probability of being good. Those probabilities label the texts that a
linear scorer over hashed word shapes is trained on; the scorer then judges every text.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.llm.quality_rules import words_of
from carelog.llm.sampling import hashed_sample
from carelog.llm.storage import stored

#: The most documents the scorer is trained on.
TRAINING_ROWS = 10_000
#: Hashed features of the scorer.
FEATURES = 1 << 14
ROUNDS = 200
GOOD, BAD, NONE = 1, 0, -1


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(NONE)


def labellers(text: Column, words: Column) -> dict[str, Column]:
    """What each heuristic says of a text and its words."""
    n = F.greatest(F.size(words), F.lit(1))
    size = F.greatest(F.length(text), F.lit(1))
    rate = lambda pattern, of: F.regexp_count(text, F.lit(pattern)) / of
    symbols, capitals = rate(r"[#*$%&|<>{}\\^~]", n), rate(r"\p{Lu}", size)
    marks, runs = rate("[!?]", n), rate(r"[^\p{L}\p{N}\s]{2,}", n)
    bare = rate(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", n)
    letters = rate(r"\p{L}", size)
    distinct = F.size(F.array_distinct(words)) / n
    stutter = F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))) / n
    sentences = rate(r"[.!?](?:\s|$)", n)
    return {
        "symbols": vote(symbols > 0.2, symbols < 0.05),
        "capitals": vote(capitals > 0.3, capitals < 0.1),
        "marks": vote(marks > 0.3, marks < 0.2),
        "runs": vote(runs > 0.2, runs < 0.05),
        "bare": vote(bare > 0.2, bare < 0.05),
        "letters": vote(letters < 0.77, letters > 0.8),
        "distinct": vote((distinct < 0.3) & (n >= 20), distinct > 0.5),
        "stutter": vote(stutter > 0.2, stutter < 0.05),
        "sentences": vote((sentences < 0.01) & (n >= 50), sentences.between(0.02, 0.5)),
    }


def with_votes(docs: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` with one column for each heuristic, and the columns' names; null counts as ''."""
    whole = F.coalesce(F.col(text), F.lit(""))
    votes = labellers(whole, F.col("__words"))
    out = docs.withColumn("__words", words_of(whole))
    return (out.withColumns({f"vote_{name}": v for name, v in votes.items()}).drop("__words"),
            [f"vote_{name}" for name in votes])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of being good for each row of ``votes``, seen ``counts`` times, by
    expectation-maximisation over how often each heuristic votes what on good and on bad texts."""
    options = np.array([GOOD, BAD, NONE])
    said = (votes[:, :, None] == options).astype(float)
    # to begin with, one bad vote weighs more than one good vote
    good = 1 / (1 + np.exp(3 * said[:, :, 1].sum(1) - said[:, :, 0].sum(1)))
    for _ in range(rounds):
        weight = np.stack([good, 1 - good]) * counts
        habit = np.einsum("cp,pvo->cvo", weight, said) + 0.1
        habit /= habit.sum(axis=2, keepdims=True)
        log = np.einsum("pvo,cvo->cp", said, np.log(habit))
        log += np.log((weight.sum(1) + 1) / (weight.sum() + 2))[:, None]
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return good


def vote_labels(voted: DataFrame, votes: list[str]) -> DataFrame:
    """Each combination of votes with ``p_good``. There are at most 3 to the number of heuristics,
    and only their counts reach the driver."""
    rows = voted.groupBy(*votes).count().collect()
    table = np.array([[row[v] for v in votes] for row in rows]).reshape(-1, len(votes))
    good = estimate(table, np.array([row["count"] for row in rows], float))
    kinds = ", ".join(f"{v} int" for v in votes)
    return voted.sparkSession.createDataFrame(
        [(*map(int, row), float(p)) for row, p in zip(table, good)], f"{kinds}, p_good double")


def shapes(text: Column) -> Column:
    """The words of a text with runs of letters and digits drawn together: 'Say 12%%' is 'Aa 9%%'."""
    plain = F.coalesce(text, F.lit(""))
    for run, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^A]]+", "a"), (r"\p{N}+", "9")):
        plain = F.regexp_replace(plain, run, sign)
    return words_of(plain)


def train(labelled: DataFrame, text: str = "text") -> PipelineModel:
    """A linear scorer from texts with ``p_good``: each counts as good and as bad by that share."""
    both = labelled.select(shapes(F.col(text)).alias("shapes"), F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("p_good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("p_good")).alias("weight"))))
    ).where("weight > 0.001")
    stages = [NGram(n=2, inputCol="shapes", outputCol="pairs"),
              HashingTF(numFeatures=FEATURES, inputCol="pairs", outputCol="counts"),
              Normalizer(inputCol="counts", outputCol="features")]
    return Pipeline(stages=[*stages, LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=40)]).fit(both)


def quality_scores(docs: DataFrame, key: str, text: str = "text",
                   bound: int = TRAINING_ROWS) -> DataFrame:
    """For each row of ``docs`` its key, ``p_good`` by the votes, ``score`` by the linear scorer (both
    from 0 to 1) and ``kept``: whether the score is 0.5 or more.

    The scorer learns from at most about ``bound`` documents, picked by a hash of key and text, so
    that copies do not come in together; votes and scores cover every document whole. Null and empty texts have no words and share one score.
    With no documents, or votes that all agree, there is nothing to learn and the score is ``p_good``.
    """
    voted, votes = with_votes(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    voted = stored(voted, "votes")
    labels = F.broadcast(vote_labels(voted, votes))
    scored = voted.join(labels, votes)
    sample = stored(hashed_sample(voted, bound).join(labels, votes).select("text", "p_good"),
                    "training")
    kinds = sample.agg(F.min("p_good"), F.max("p_good")).first()
    if kinds[0] is None or (kinds[0] < 0.5) == (kinds[1] < 0.5):
        scored = scored.withColumn("score", F.col("p_good"))
    else:
        model = train(sample)
        scored = model.transform(scored.withColumn("shapes", shapes(F.col("text")))).withColumn(
            "score", vector_to_array("probability")[1])
    return scored.select(F.col("key").alias(key), "p_good", "score",
                         (F.col("score") >= 0.5).alias("kept"))
