"""Removal of word passages that occur earlier in the corpus.

A passage is a window of consecutive words.  Two passes find the repeated ones.  The first
counts in a count-min sketch, so counts can only be too high; the second groups, exactly,
only the windows that the sketch estimates to be repeated.

The sketch does not count every window but its anchors: of the short shingles inside a
window the one with the smallest hash.  Equal windows have equal anchors, so a repeated
window is never missed, and neighbouring windows share theirs, so the sketch holds about a
seventh as many entries.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import rows_of, unused, words_of

ANCHOR = 8  # words in an anchor shingle
ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))  # one multiplier for each row of the sketch
BASES = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))  # of the two window hashes
BLOCK_BITS = 17  # cells of one sketch block, as a power of two
WORDS_AT_ONCE = 1 << 18
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def rolled(hashes: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """Polynomial hash of every ``width`` neighbouring values."""
    if width == 1:
        return hashes
    half = width // 2
    part = rolled(hashes, half, base)
    both = part[:-half] * base ** np.uint64(half) + part[half:]
    return both[:-1] * base + hashes[2 * half:] if width % 2 else both


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return values if size == width else best(values[: size - width], values[width - size:])


class Passages:
    """The windows of some documents, side by side in arrays."""

    def __init__(self, documents: list[list[bytes]], width: int):
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        total = int(lengths.sum())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for d in documents for w in d), np.uint64, total)
        self.ends = np.cumsum(lengths)
        doc = np.repeat(np.arange(len(documents)), lengths)
        self.count = max(0, total - width + 1)
        start = np.arange(self.count)
        self.inside = start + width <= self.ends[doc[: self.count]]  # the others cross into the next document
        self.doc = doc[: self.count]
        self.hashes, self.width, self.anchor = hashes, width, min(ANCHOR, width)
        if self.count:
            self.shingles = rolled(hashes, self.anchor, BASES[0])
            self.lowest = sliding(np.minimum, self.shingles, width - self.anchor + 1)

    def anchors(self) -> np.ndarray:
        """Hashes of all shingles that are the anchor of a window, once for each place."""
        if not self.count:
            return np.zeros(0, np.uint64)
        span = self.width - self.anchor
        lowest = np.where(self.inside, self.lowest, np.uint64(0))
        reached = sliding(np.maximum, np.pad(lowest, span), span + 1)
        return self.shingles[(reached == self.shingles) & (reached > 0)]

    def candidates(self, repeated: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Starts of the windows that the sketch estimates to be repeated."""
        return np.flatnonzero(self.inside & repeated(self.lowest)) if self.count else np.zeros(0, np.int64)

    def keys(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each of these windows."""
        return tuple(rolled(self.hashes, self.width, b)[starts].view(np.int64) if len(starts) else
                     np.zeros(0, np.int64) for b in BASES)


def _in_groups(documents: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Documents, each with its words last, in groups of about ``WORDS_AT_ONCE`` words."""
    group, size = [], 0
    for document in documents:
        group.append(document)
        size += len(document[-1])
        if size >= WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (anchors * ROWS[row]) >> np.uint64(64 - bits)


def repeated_anchors(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """The merged sketch: for each row a bit map of the cells counted more than once.

    Every group of documents makes a sketch of its own, sent as the numbers of its cells
    in blocks; a block's sketches are added up wherever the block is.  The driver gets
    2 ** ``bits`` bits for each of the two rows, however large the corpus is.
    """
    size = 1 << min(BLOCK_BITS, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((words_of(t),) for (column,) in rows_of(batches, "text") for t in column)
        for group in _in_groups(texts):
            anchors = Passages([w for (w,) in group], width).anchors()
            for row in range(len(ROWS)):
                cells = np.sort(_cells(anchors, row, bits))
                blocks, starts = np.unique(cells // np.uint64(size), return_index=True)
                offsets = (cells % np.uint64(size)).astype(np.uint32)
                yield pa.record_batch([
                    pa.array(blocks.astype(np.int64) + (row << bits) // size),
                    pa.array([x.tobytes() for x in np.split(offsets, starts[1:])] if len(blocks) else [], pa.binary()),
                ], ["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(size, np.uint8)
        done = lambda: pa.record_batch([pa.array([current], pa.int64()), pa.array([np.packbits(counts > 1).tobytes()])],
                                       ["block", "cells"])
        for blocks, cells in rows_of(batches, "block", "cells"):
            for block, blob in zip(blocks, cells):
                if block != current:
                    if current is not None:
                        yield done()
                    current, counts = block, np.zeros(size, np.uint8)
                where, times = np.unique(np.frombuffer(blob, np.uint32), return_counts=True)
                counts[where] = np.minimum(counts[where] + times, 2)
        if current is not None:
            yield done()

    schema = "block long, cells binary"
    merged = (docs.select("text").mapInArrow(count, schema).repartition("block").sortWithinPartitions("block")
              .mapInArrow(merge, schema))
    seen = np.zeros((len(ROWS) << bits) // 8, np.uint8)
    for block, cells in merged.toLocalIterator():
        seen[block * size // 8:(block + 1) * size // 8] = np.frombuffer(cells, np.uint8)
    return seen.reshape(len(ROWS), -1)


def _estimator(seen: np.ndarray, bits: int) -> Callable[[np.ndarray], np.ndarray]:
    def repeated(anchors: np.ndarray) -> np.ndarray:
        hit = np.ones(len(anchors), bool)
        for row in range(len(ROWS)):
            cells = _cells(anchors, row, bits)
            hit &= (seen[row][cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8)) & 1) > 0
        return hit

    return repeated


def without_words(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the white space after them."""
    raw = text.encode("utf-8", "surrogatepass")
    starts = np.array([m.start() for m in WORD.finditer(raw)] + [len(raw)])
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    pieces, at = [], 0
    for first, after in edges.reshape(-1, 2).tolist():
        pieces.append(raw[at:starts[first]])
        at = starts[after]
    return b"".join([*pieces, raw[at:]]).decode("utf-8", "surrogatepass")


def drop_repeated_passages(docs: DataFrame, width: int = 20, sketch_bits: int = 27, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` without the words covered by a passage that also starts earlier.

    A passage is ``width`` consecutive words of one document; earlier means in a document
    of smaller id, or further up in the same one.  Passages are judged on the input, not
    on what is left.  Adds ``n_words`` and ``n_removed`` (input columns of these names are
    replaced).  Every row stays; NULL and short texts and texts without repeats are
    unchanged.  Rows that repeat an id count as one place: neither is earlier than the
    other.  NULL ids come last.

    ``sketch_bits`` sets the size of the sketch, 2 ** ``sketch_bits`` bits for each of two
    rows, which every task receives.  A sketch too small for a corpus lets more windows
    through to the exact grouping and changes no result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = spark.sparkContext.broadcast(repeated_anchors(texts, width, sketch_bits))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = _estimator(shared.value, sketch_bits)
        for group in _in_groups((i, words_of(t)) for ids, column in rows_of(batches, "id", "text")
                                for i, t in zip(ids, column)):
            found = Passages([w for _, w in group], width)
            starts = found.candidates(repeated)
            ids = pa.array([i for i, _ in group], pa.int64()).take(pa.array(found.doc[starts] if len(starts) else [], pa.int64()))
            yield pa.record_batch([*map(pa.array, found.keys(starts)), ids], ["h1", "h2", "id"])

    owner, firsts = unused(docs, "first_id"), unused(docs, "firsts")
    first = (texts.mapInArrow(passages, "h1 long, h2 long, id long").groupBy("h1", "h2").agg(F.min("id").alias(owner))
             .groupBy(owner).agg(F.collect_list("h1").alias(firsts)))

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.select(*names).join(first, docs[id_col].eqNullSafe(first[owner]), "left")
    slim = joined.select(F.struct(*[c for c in names if c != text_col]).alias("row"), F.col(text_col).alias("text"),
                         F.col(firsts).alias("firsts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = _estimator(shared.value, sketch_bits)
        for batch in batches:
            column, firsts = batch.column("text"), batch.column("firsts")
            at = 0
            for group in _in_groups((t.as_py(), words_of(t.as_py())) for t in column):
                found = Passages([w for _, w in group], width)
                starts = found.candidates(repeated)
                keys, owner = found.keys(starts)[0], found.doc[starts] if len(starts) else starts
                bounds = np.searchsorted(owner, np.arange(len(group) + 1))
                new, words, removed = [], [], []
                for i, (text, own) in enumerate(group):
                    mine, where = keys[bounds[i]:bounds[i + 1]], starts[bounds[i]:bounds[i + 1]]
                    gone = np.zeros(len(own), bool)
                    if len(mine):
                        known = firsts[at + i].values
                        later = np.ones(len(mine), bool)
                        if known is not None:
                            _, once = np.unique(mine, return_index=True)
                            later[once] = ~np.isin(mine[once], known.to_numpy())
                        base = found.ends[i] - len(own)
                        edge = np.zeros(len(own) + 1, np.int64)
                        np.add.at(edge, where[later] - base, 1)
                        np.add.at(edge, where[later] - base + width, -1)
                        gone = np.cumsum(edge[:-1]) > 0
                    words.append(len(own))
                    removed.append(int(gone.sum()))
                    new.append(without_words(text, gone) if removed[-1] else text)
                yield pa.record_batch([batch.column("row").slice(at, len(group)), pa.array(new, pa.string()),
                                       pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                                      ["row", "text", "n_words", "n_removed"])
                at += len(group)

    kind = slim.schema["row"].dataType.simpleString()
    out = slim.mapInArrow(cut, f"row {kind}, text string, n_words long, n_removed long")
    return out.select(*[F.col("text") if c == text_col else F.col("row")[c].alias(c) for c in names],
                      "n_words", "n_removed")
