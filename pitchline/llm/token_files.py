"""Token files: the ids of a corpus in document order, compressed and checksummed.

A token file is a Parquet file with a row for each block of ``BLOCK`` ids:

* ``part``, ``block``: the file's place among the files, and the block's in the file;
* ``offset``, ``n_ids``: ids in the file before the block, and in it;
* ``documents``: for each document with ids in the block its number in the file, its id and
  how many of its ids are here;
* ``crc32``: checksum of the block's ids as little-endian unsigned 32-bit integers;
* ``payload``: the ids, coded by :mod:`pitchline.llm.coder`.

Every block is coded on its own, so a reader can start anywhere and a damaged block is
found and costs only itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.coder import decode, encode
from pitchline.llm.tables import rows_of
from pitchline.llm.tokens import TextEncoder

BLOCK = 4096  # ids
AT_ONCE = 1024  # blocks coded side by side
END_ID = 0
CRC_POLYNOMIAL = 0xEDB88320

DOCUMENT = pa.struct([("number", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64())])
FILE = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("offset", pa.int64()), ("n_ids", pa.int64()),
                  ("documents", pa.list_(DOCUMENT)), ("crc32", pa.int64()), ("payload", pa.binary())])
FILE_SCHEMA = ("part int, block long, offset long, n_ids long, documents array<struct<number long, doc_id long, n long>>, "
               "crc32 long, payload binary")
STRETCH = pa.schema([("part", pa.int32()), ("number", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                     ("n", pa.int64()), ("crc32", pa.int64())])


def _blocks(streams: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Cut the ids of successive documents into blocks, with the documents in each."""
    held, documents, size = [], [], 0
    for number, (doc_id, ids) in enumerate(streams):
        while len(ids):
            part = ids[:BLOCK - size]
            held.append(part)
            documents.append({"number": number, "doc_id": doc_id, "n": len(part)})
            ids, size = ids[len(part):], size + len(part)
            if size == BLOCK:
                yield np.concatenate(held), documents
                held, documents, size = [], [], 0
    if size:
        yield np.concatenate(held), documents


def _groups(items: Iterator, size: int) -> Iterator[list]:
    group = []
    for item in items:
        group.append(item)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text and write the ids, in ascending order of the documents' ids.

    Id 0 follows each document.  A NULL text has no ids but that one.  Documents with a NULL
    id come first, and rows that repeat an id are written one after the other.  ``path`` must
    not exist.
    """
    with open(os.fspath(tokenizer_file), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset, block = TextEncoder(definition.value), TaskContext.get().partitionId(), 0, 0
        streams = ((i, np.append(encoder.encode(t), np.uint32(END_ID))) for ids, texts in rows_of(batches, "doc_id", "text")
                   for i, t in zip(ids, texts))
        for group in _groups(_blocks(streams), AT_ONCE):
            rows = []
            for (ids, documents), payload in zip(group, encode([ids for ids, _ in group])):
                rows.append({"part": part, "block": block, "offset": offset, "n_ids": len(ids), "documents": documents,
                             "crc32": zlib.crc32(ids.astype("<u4").tobytes()), "payload": payload})
                offset, block = offset + len(ids), block + 1
            yield pa.RecordBatch.from_pylist(rows, schema=FILE)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def _times(a: int, b: int) -> int:
    """Product of two polynomials over GF(2), modulo the checksum's polynomial."""
    product = 0
    while a:
        if a & 0x80000000:
            product ^= b
        a = a << 1 & 0xFFFFFFFF
        b = b >> 1 ^ (CRC_POLYNOMIAL if b & 1 else 0)
    return product


def joined_crc32(parts: list[tuple[int, int]]) -> int:
    """Checksum of data in pieces, from the (checksum, number of bytes) of each piece.

    Appending n bytes multiplies the checksum before them by x to the power 8 n.
    """
    total = 0
    for checksum, size in parts:
        power, step = 0x80000000, 0x00800000  # 1 and x ** 8
        while size:
            if size & 1:
                power = _times(power, step)
            step, size = _times(step, step), size >> 1
        total = _times(total, power) ^ checksum
    return total


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from decoded token files.

    ``start`` is the number of ids of all documents before it.  Raises an error for a block
    whose ids don't have the checksum they were written with.  Only checksums of a
    document's stretches travel, so a document may span any number of blocks.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (row for batch in batches for row in batch.to_pylist())
        for group in _groups(blocks, AT_ONCE):
            out = []
            for row, ids in zip(group, decode([r["payload"] for r in group], [r["n_ids"] for r in group])):
                raw, at = ids.astype("<u4").tobytes(), 0
                if zlib.crc32(raw) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                for document in row["documents"]:
                    end = at + document["n"]
                    out.append((row["part"], document["number"], document["doc_id"], row["offset"] + at, document["n"],
                                zlib.crc32(raw[4 * at:4 * end])))
                    at = end
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["part", "number", "doc_id", "start", "n", "crc32"]),
                                             schema=STRETCH, preserve_index=False)

    stretches = files.mapInArrow(run, "part int, number long, doc_id long, start long, n long, crc32 long")

    @F.pandas_udf("long")
    def joined(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda p: p[0]["crc32"] if len(p) == 1 else joined_crc32([(x["crc32"], 4 * x["n"]) for x in p]))

    # One row per file: where its ids start among all.
    sizes, starts, total = files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect(), [], 0
    for row in sizes:
        starts.append((row["part"], total))
        total += row["n"]
    first = F.broadcast(spark.createDataFrame(starts, "part int, before long"))
    pieces = F.sort_array(F.collect_list(F.struct("start", "n", "crc32")))
    return (stretches.groupBy("part", "number").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("at"),
                                                    F.sum("n").alias("n_tokens"), pieces.alias("pieces"))
            .join(first, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens",
                                        joined("pieces").alias("ids_crc32")))
