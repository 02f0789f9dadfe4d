"""Near-duplicate detection by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components
from pitchline.llm.tables import rows_of, stored

BITS = 64
CHUNK = 4096  # most fingerprints of one bucket that a task compares with as many others
PIVOTS = 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text: a bit is set if it is set in over half of the
    shingles' 64-bit hashes.  A-Z count as lower case; a text without words gives 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    hashes, total, ones = map(xxhash.xxh64_intdigest, shingles, repeat(42)), 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(islice(hashes, 1 << 16), ">u8")):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits``: the fingerprint of every document as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, "doc_id", "text"):
            bits = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _masks(max_distance: int) -> list[int]:
    """Pairs of bit blocks: fingerprints at most ``max_distance`` apart agree on one pair at
    least, as that many flips leave two of ``max_distance`` + 2 blocks untouched."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    blocks = [sum(1 << int(i) for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def pivot_table(bits: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to fixed reference fingerprints."""
    pivots = np.random.default_rng(7).integers(0, 1 << 63, PIVOTS, np.uint64) * np.uint64(2) + np.uint64(1)
    return np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int8)


def linked_within(bits: np.ndarray, ends: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints at most ``max_distance`` apart.

    Row i is compared with the rows up to ``ends[i]``.  By the triangle inequality a pair
    whose distances to any pivot differ by more than ``max_distance`` is too far apart; the
    rest is verified.  Pairs that are already connected are skipped, so a dense group
    yields a link per member, not per pair.
    """
    table, parent, links = pivot_table(bits), np.arange(len(bits)), []
    low, step = np.arange(len(bits)), 0
    while True:
        step += 1
        low = low[low + step < ends[low]]
        if not len(low):
            return links
        a = low[parent[low] != parent[low + step]]
        a = a[np.abs(table[a] - table[a + step]).max(1, initial=0) <= max_distance]
        a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= max_distance]
        if not len(a):
            continue
        for x in a.tolist():
            i, j = x, x + step
            while parent[i] != i:
                i = parent[i]
            while parent[j] != j:
                j = parent[j]
            if i != j:
                parent[max(i, j)] = min(i, j)
                links.append((x, x + step))
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _find_links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch, last in _with_last(batches):
            columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("bucket", "id", "bits")]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            bucket = columns[0]
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
            cut = len(bucket) if last else (int(starts[-1]) if len(starts) else 0)
            rest = [c[cut:] for c in columns]
            bounds = np.r_[starts[starts < cut], cut]
            ends = np.repeat(bounds[1:], np.diff(bounds))
            ids = columns[1][:cut]
            pairs = np.array(linked_within(columns[2][:cut].view(np.uint64), ends, max_distance), int).reshape(-1, 2)
            yield pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

    return run


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    held = None
    for batch in batches:
        if held is not None:
            yield held, False
        held = batch
    if held is not None:
        yield held, True


def near_links(points: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect the fingerprints at most ``max_distance`` bits apart.

    ``points`` has distinct fingerprints: ``id, bits``.  Fingerprints meet in the buckets
    of :func:`_masks`.  A bucket of more than ``CHUNK`` fingerprints is dealt into chunks,
    and every pair of chunks is a bucket of its own, so no task holds a hot bucket whole
    and no pair is lost.
    """
    keyed = points.select("id", "bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("part"))
        for i, m in enumerate(_masks(max_distance))])).alias("key")).select("id", "bits", "key.*")
    sizes = keyed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("bits"), chunks).cast("int")
    met = (keyed.join(sizes, ["band", "part"])
           .select("id", "bits", "band", "part", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
           .select("id", "bits", F.xxhash64("band", "part", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    return (met.repartition("bucket").sortWithinPartitions("bucket", "id")
            .mapInArrow(_find_links(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, a document's own included.
    NULL texts and texts without words have fingerprint 0 and link like any other.  Rows
    that repeat an id or a text are returned one by one; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    points = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    roots = connected_components(near_links(points, max_distance))
    classes = points.join(roots, points["id"] == roots["node"], "left").select(
        "bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of near-duplicates."""
    groups = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
