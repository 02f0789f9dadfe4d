"""Prepare a corpus for training: filter, deduplicate three ways, and batch.

Every stage works on all that the one before it kept, written as Parquet in between.
``run`` applies the stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import lines, packing, quality, simhash, substring
from pitchline.llm.queries import tokenizer_file, trusted_documents
from pitchline.llm.tables import read, stored


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the number of characters brought up to date."""
    count = F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))
    return changed.withColumn("n_chars", count).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds the threshold of their language."""
    return quality.keep_accepted(docs, trusted_documents(spark, sf_dir))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines; every document stays."""
    return _like(docs, lines.drop_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of 20 words that occur earlier; every document stays."""
    return _like(docs, substring.drop_repeated_passages(docs, width=20))


def batch_by_length(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a length bucket and a batch."""
    return packing.pack(packing.token_counts(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", delete_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", delete_repeated_passages),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batches of the documents that all stages keep."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
