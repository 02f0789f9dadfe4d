"""The operators with production parameters, each over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import automaton, exact, language, lines, packing, phrases, search, simhash, substring, suffixes, token_files
from pitchline.llm.tables import read
from pitchline.session import scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group equal texts of ``documents`` and name the document of each group that stays."""
    return exact.exact_groups(read(spark, folder, "documents"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without later copies of repeated runs of lines."""
    return lines.drop_repeated_lines(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, max_distance=4)


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those removed as repeats of earlier passages of 20 words,
    and a digest of the words kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substring.drop_repeated_passages(docs, width=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its tokens and digests of their ids and decoded text."""
    coded = automaton.encode_and_decode(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those whose id hashes outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector, on a grid of 64 steps to one."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read(spark, folder, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return search.top_inner_products(vectors, F.col("id") % 20 == 0, k=20)


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket and batch of every document, by its number of tokens."""
    return packing.pack(packing.token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of ``documents`` to token files and describe them as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, path)


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return phrases.collocations(read(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes removed as part of repeated strings of 400 bytes and a digest of the rest."""
    cut = suffixes.drop_repeated_strings(read(spark, folder, "documents").select("doc_id", "text"), width=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
