"""From raw documents to training sequences, in five stages.

Documents in no known language and toxic ones are dropped, one document of each group
of near copies stays, the sources are mixed to target shares, and the result is packed.
Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import languages, mixing, near_texts, packing, toxicity
from quarry.session import stable
from quarry.sources.files import read_table


def _with_row(docs: DataFrame) -> DataFrame:
    """The text, and the document with all its columns kept apart from those to come."""
    return docs.select(F.struct("*").alias("row"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that fit none of the languages; mixed ones stay."""
    found = languages.identify(_with_row(docs), languages.learn(docs))
    known = (F.col("found.lang_pred") != languages.UNKNOWN) & (F.col("found.fit") >= languages.LEAST_FIT)
    return found.where(known).select("row.*")


def civil_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a chance of 0.7 or more."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(_with_row(docs), model).where("score < 0.7").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_texts.one_of_each(docs, near_texts.near_texts(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds all sources in their target shares throughout."""
    return mixing.in_mixed_order(mixing.mix_sources(docs, mixing.smoothed_shares(docs)))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents; ``read_at`` orders the sequences as the mixture orders their documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = stable(
        packing.pack(packing.tokenised_pieces(docs, tokenizer, place=packing.reading_order(docs))), "packed")
    first = packed.groupBy(F.col("sequence_id").alias("of")).agg(F.min("place").alias("read_at"))
    return packed.join(first, F.col("sequence_id") == F.col("of")).drop("of", "place")


STAGES = [
    ("language", known_languages),
    ("toxicity", civil_texts),
    ("near duplicates", distinct_texts),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stable(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
