"""From raw documents to token ids: filter, de-duplicate, clean and encode a text corpus.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; what a stage decides takes effect in the rows and texts it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm import contamination, near_duplicates, pieces, quality_rules, secret_spans
from carelog.llm.jobs import tokenizer_file
from carelog.llm.storage import stored
from carelog.sources.tables import load


def with_length(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date where a stage has changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_first_copies(docs, "doc_id")


def decontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents contaminated with benchmark items and cuts stray passages out of others."""
    return with_length(
        contamination.remove_contamination(docs, load(spark, sf_dir, "benchmark")))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    ratios = secret_spans.pair_ratios(secret_spans.labelled_samples(docs))
    return with_length(docs.withColumn("text", secret_spans.redacted(F.col("text"), ratios)))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, beside the document's other columns, and whether decoding the ids
    gives the text back."""
    encoded = pieces.with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return (encoded.withColumn("round_trip", F.col("decoded_text") == F.coalesce("text", F.lit("")))
            .drop("text", "decoded_text"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", decontaminated_documents),
    ("secrets", redacted_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each to what the one before it wrote."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
