"""Batches of documents of similar length, with as little padding as possible."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import rows_of, stored
from pitchline.llm.tokens import TextEncoder
from pitchline.operators.relational import with_sequence_number


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every document."""
    with open(os.fspath(tokenizer_file), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        for ids, texts in rows_of(batches, "doc_id", "text"):
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([len(encoder.encode(t)) for t in texts], pa.int64())],
                                  ["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def best_boundaries(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that need the fewest padding tokens.

    ``histogram`` has (length, documents) in ascending order.  With buckets ending at the
    lengths x, the padded size is a sum of x * documents per bucket, so the best last
    bucket for each length is the lowest of a set of lines.  Slopes fall and lengths rise,
    so each round of the dynamic program is one pass over the histogram.
    """
    lengths = [length for length, _ in histogram]
    below = [0]
    for _, documents in histogram:
        below.append(below[-1] + documents)
    cost = [0] + [lengths[j] * below[j + 1] for j in range(len(lengths))]
    cuts = [[0] * len(cost)]
    for _ in range(min(buckets, len(lengths)) - 1):
        new, cut, hull, at = [0], [0], [], 0
        for j, x in enumerate(lengths):
            # The line of prefix j: everything up to length j is in earlier buckets.
            slope, base = -below[j], cost[j]
            while len(hull) >= 2 and ((base - hull[-2][1]) * (hull[-2][0] - hull[-1][0])
                                      <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - slope)):
                hull.pop()
            hull.append((slope, base, j))
            at = min(at, len(hull) - 1)
            while at + 1 < len(hull) and hull[at + 1][0] * x + hull[at + 1][1] <= hull[at][0] * x + hull[at][1]:
                at += 1
            new.append(hull[at][0] * x + hull[at][1] + x * below[j + 1])
            cut.append(hull[at][2])
        cost = new
        cuts.append(cut)
    ends, end = [], len(lengths)
    for cut in reversed(cuts):
        if end:
            ends.append(lengths[end - 1])
            end = cut[end]
    return ends[::-1]


def pack(lengths: DataFrame, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Assign every document to a length bucket and to a batch inside it.

    ``lengths`` has ``doc_id, n_tokens``.  The result adds ``bucket`` (from 0, short to
    long), ``padded_to`` (the bucket's longest document), ``batch`` and ``slot`` (from 0,
    inside the bucket and the batch).  A batch holds as many documents as fit into
    ``batch_tokens`` when padded; a document longer than that is a batch of its own.  Every
    batch of a bucket but its last is full.  Documents without tokens are returned with
    NULLs.  Rows that repeat an id are packed one by one.

    The driver gets the histogram of lengths, one row per distinct length.  Documents are
    numbered in hash order, which mixes sources within a bucket; the numbering is
    distributed, so one bucket may hold most of the documents.
    """
    lengths = stored(lengths.select("doc_id", "n_tokens"), "lengths")
    filled = lengths.where("n_tokens > 0")
    histogram = sorted((r["n_tokens"], r["count"]) for r in filled.groupBy("n_tokens").count().collect())
    names = "bucket int, padded_to long, batch long, slot long"
    nothing = lengths.where("n_tokens is null or n_tokens <= 0").select(
        "*", *[F.lit(None).cast(t).alias(n) for n, t in (x.split() for x in names.split(", "))])
    if not histogram:
        return nothing
    ends = best_boundaries(histogram, buckets)
    sizes = [0] * len(ends)
    for length, documents in histogram:
        sizes[bisect_left(ends, length)] += documents
    rows = [(i, end, max(1, batch_tokens // end), sum(sizes[:i])) for i, end in enumerate(ends)]
    table = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    bucket = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("n_tokens")))
    numbered = with_sequence_number(filled.withColumn("bucket", bucket), ["bucket", F.xxhash64("doc_id"), "doc_id"], "number")
    own = numbered.withColumn("own", F.get(table, F.col("bucket")))
    place = (F.col("number") - 1 - F.col("own.col4")).cast("long")
    packed = own.select("doc_id", "n_tokens", "bucket", F.col("own.col2").cast("long").alias("padded_to"),
                        F.floor(place / F.col("own.col3")).alias("batch"), (place % F.col("own.col3")).alias("slot"))
    return packed.unionByName(nothing)
