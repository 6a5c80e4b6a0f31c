"""The text operators applied to whole tables, one function ``(spark, root)`` each.

``root`` holds ``documents``, ``pages`` and ``benchmark`` as Parquet. Where a digest stands for a long
result (ids, spans, texts), it is the SHA-256 of that result in UTF-8, in lower-case hex.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.llm import (contamination, html_text, near_duplicates, pieces, quality_model,
                         quality_rules, secret_spans, token_counts, url_reputation, warc)
from carelog.llm.storage import stored
from carelog.llm.url_reputation import Rule
from carelog.sources.tables import load

MODEL_LIMIT = 2048
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def listed(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document with a SentencePiece model and decodes it again."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    found = pieces.with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        digest(listed(F.col("piece_ids"))).alias("ids_sha256"),
        digest(F.col("decoded_text")).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    content = tokenizer_file("word_bpe_49k.json").decode()
    return load(spark, root, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), spark, content).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > MODEL_LIMIT)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, root, "pages")
    weights = html_text.learnt_weights(pages)
    return pages.select("page_id", "url", html_text.main_text(F.col("html"), weights).alias("text")
                        ).withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page into web archives and reads all records back."""
    index = warc.write_archives(load(spark, root, "pages"))
    return warc.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    ratios = secret_spans.pair_ratios(secret_spans.labelled_samples(docs))
    found = docs.select("doc_id", secret_spans.secret_spans(F.col("text"), ratios).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_spans.FORMS),
        digest(places(known)).alias("base_sha256"), places(F.col("found")).alias("spans"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in every document."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    found = contamination.with_hits(docs, load(spark, root, "benchmark"))
    return found.select(
        "doc_id", "hits.n_words", contamination.hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        digest(listed(F.col("hits.items"))).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every page by its address. Pages are labelled bad for host reputations where
    their text has a sign such as % or * for every five words."""
    pages = load(spark, root, "pages")
    text = F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " ")
    signs, words = (F.regexp_count(text, F.lit(p)) for p in ("[#*$%|]", r"\s\S"))
    outcomes = pages.select(url_reputation.host_of(F.col("url")).alias("host"),
                            (5 * signs > words).alias("bad"))
    return url_reputation.judged_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document by a classifier that heuristics taught."""
    return quality_model.quality_scores(load(spark, root, "documents"), "doc_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates.near_duplicate_groups(load(spark, root, "documents"), "doc_id")
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = load(spark, root, "documents").select("doc_id", "lang", "source", "text")
    counted = stored(quality_rules.with_counts(docs).drop("text"), "counted")
    return quality_rules.judged(counted).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept")
