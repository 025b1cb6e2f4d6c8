"""The corpus operators with their production settings, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    fingerprints,
    languages,
    license_scan,
    mixing,
    near_texts,
    near_vectors,
    packing,
    quality,
    token_counts,
    toxicity,
    url_filter,
)
from quarry.llm.common import fold
from quarry.sources.files import read_table


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_texts.near_texts(read_table(spark, folder, "documents"), width=3, percent=85)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture that evens out the sizes of the sources."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.smoothed_shares(docs))
    return mixed.select("row.doc_id", "source", "size", "block", "slot", "before")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenised_pieces(read_table(spark, folder, "documents"), tokenizer)).drop("place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowing fingerprints of all documents, with their likeness to edited texts."""
    return fingerprints.fingerprints(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    found = languages.identify(docs.select("doc_id", "text"), languages.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score", "found.languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.learn(docs.join(labels, "doc_id"), "quality")
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents")).drop("notices")


def allowed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The exact number of tokens of every document, and whether it is over 512."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_tokens = F.col("tokens.n_tokens")
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"),
                          (n_tokens > 512).alias("over_limit"))
