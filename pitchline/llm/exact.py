"""Exact deduplication of texts that differ only in white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import without_white_space


def content_hash(text: Column) -> Column:
    """128 bits that equal texts share."""
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document with the document that stays for its group of equal texts.

    Texts are equal when their bytes are, after white space is deleted; a NULL text counts
    as empty.  Of equal texts the one with the most code points in the original text stays,
    ties going to the smallest id.  The result has ``doc_id, keep_id, group_size, kept,
    text_sha256`` (of the text without white space) and no other column of ``docs``.  Rows
    that repeat an id count one by one and are all kept if their id is; an empty table
    gives an empty result.

    Texts are grouped by a 128-bit hash together with their bytes, so a hash collision
    never merges two texts.  Copies of a text combine before the shuffle, however many
    there are, and the documents find their group by digests alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("chars"),
                       without_white_space(text).alias("bare"))
    groups = (rows.groupBy(digest(F.col("bare")).alias("digest"), "bare")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.max(F.struct("chars", (-F.col("doc_id")).alias("id"))).alias("best"))
              .select("digest", F.sha2("bare", 256).alias("text_sha256"), "group_size",
                      (-F.col("best.id")).alias("keep_id")))
    members = rows.select("doc_id", digest(F.col("bare")).alias("digest"), F.sha2("bare", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals that of a row that stays."""
    copies = exact_groups(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_copy_id"))
    return docs.join(copies, docs[id_col] == copies["_copy_id"], "left_anti")
