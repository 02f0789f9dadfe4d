"""Removal of long strings that occur more than once, found with suffix arrays.

Sorting the suffixes of a text puts equal strings next to each other.  A corpus has too many
suffixes to sort in one place, so texts are first cut where equal strings must be cut alike:

1. Of the short strings inside a window, the one with the smallest hash is its *anchor*.
   Equal windows have equal anchors, so only the surroundings of repeated anchors matter.
2. The surroundings of one anchor meet in one task, which sorts their suffixes in two stages
   and compares neighbours.
3. An anchor with very many surroundings would be too much for a task.  Its windows are
   grouped one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.substring import rolled, sliding
from pitchline.llm.tables import rows_of, stored

BYTES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)  # a random number for each byte
BASE, MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
TEXT_AT_ONCE = 1 << 20  # bytes of text that are hashed or sorted together
SURROUNDINGS = 10_000  # of one anchor that a task sorts


def anchor_size(width: int) -> int:
    """Bytes in an anchor: with long ones, few windows share one and its surroundings are short."""
    return 3 * width // 4


def anchors(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows of ``width`` bytes."""
    size = anchor_size(width)
    if len(text) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = rolled(BYTES[text], size, BASE)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    lowest = sliding(np.minimum, hashes, width - size + 1)
    reached = sliding(np.maximum, np.pad(lowest, width - size), width - size + 1)
    places = np.flatnonzero(reached == hashes)
    return places, hashes[places]


def sorted_suffixes(text: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """The places marked in ``starts`` in the order of their suffixes, as far as ``width`` bytes tell.

    Suffixes smaller than their successor are sorted directly.  All others follow from a scan
    of the buckets of first bytes, in ascending order: the successors of a bucket's larger
    suffixes have come before them, and in the same order.
    """
    codes = np.frombuffer(text + b"\0", np.uint8)
    n = len(codes)
    step = np.diff(codes.astype(np.int16), append=1)
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    smaller = step[turn] > 0
    smaller[-1] = True
    # A larger suffix needs its successor, up to the next one that is sorted directly.
    runs = np.append(starts, False)
    final = np.flatnonzero(runs & ~np.append(runs[1:], False))
    until = np.minimum.accumulate(np.where(smaller, np.arange(n), n)[::-1])[::-1][final]
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, final, 1)
    np.add.at(edge, until + 1, -1)
    needed = runs | (np.cumsum(edge[:-1]) > 0)

    direct = np.flatnonzero(needed & smaller)
    pair = codes[direct].astype(np.int32) * 256 + codes[np.minimum(direct + 1, n - 1)]
    direct = direct[np.argsort(pair, kind="stable")]
    groups = np.split(direct, np.flatnonzero(np.diff(np.sort(pair))) + 1)

    def in_order(group: np.ndarray) -> list[int]:
        held: dict[bytes, bytes] = {}  # equal strings are held once
        return sorted(group.tolist(), key=lambda i: held.setdefault(own := text[i:i + width], own))

    direct = np.concatenate([in_order(g) for g in groups]).astype(np.int64)
    bounds = np.searchsorted(codes[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(found: np.ndarray, code: int) -> np.ndarray:
        """Put the larger predecessors into their buckets; return those of this one."""
        out.append(found)
        before = found[found > 0] - 1
        before = before[needed[before] & ~smaller[before]]
        first = codes[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        same = before[:0]
        for part in np.split(before, cuts) if len(before) else []:
            if codes[part[0]] == code:
                same = part
            else:
                buckets[codes[part[0]]].append(part)
        return same

    for code in range(256):
        wave = np.concatenate(buckets[code]) if buckets[code] else direct[:0]
        while len(wave):
            wave = induce(wave, code)
        if bounds[code] < bounds[code + 1]:
            induce(direct[bounds[code]:bounds[code + 1]], code)
    order = np.concatenate(out)
    return order[runs[order]]


def common_prefixes(text: bytes, order: np.ndarray, width: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the next one, ``width`` at most."""
    views = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), width)
    out = np.empty(max(0, len(order) - 1), np.int64)
    for at in range(0, len(out), 1 << 14):
        here, after = order[at:at + (1 << 14)], order[at + 1:at + 1 + (1 << 14)]
        differ = views[here[:len(after)]] != views[after]
        out[at:at + len(after)] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return out


def repeated_windows(fragments: list[bytes], places: np.ndarray, copied: np.ndarray, width: int) -> list[list[tuple[int, int]]]:
    """For each fragment the stretches covered by windows that also occur at another place.

    ``places`` numbers the place of each fragment's first byte, so that overlapping fragments
    of one text don't count as repeats of each other; ``copied`` tells which fragments have
    copies elsewhere.
    """
    lengths = np.fromiter(map(len, fragments), np.int64, len(fragments))
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(fragments)), lengths)
    offset = np.arange(ends[-1]) - (ends - lengths)[owner]
    text = b"".join(fragments)
    order = sorted_suffixes(text, offset + width <= lengths[owner], width)
    first = np.flatnonzero(np.append(True, common_prefixes(text, order, width) < width))
    place = places[owner[order]] + offset[order]
    repeated = ((np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first))
                | np.logical_or.reduceat(copied[owner[order]], first))
    hits = np.sort(order[np.repeat(repeated, np.diff(first, append=len(order)))])
    of, at = owner[hits], offset[hits]
    opens = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(at) > width))[:len(hits)])
    closes = np.append(opens[1:], len(hits))[:len(opens)] - 1
    runs: list[list[tuple[int, int]]] = [[] for _ in fragments]
    for fragment, start, end in zip(of[opens].tolist(), at[opens].tolist(), (at[closes] + width).tolist()):
        runs[fragment].append((start, end))
    return runs


SPANS = "key long, size long, spans array<struct<first: long, after: long>>"


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    keys, sizes, spans = zip(*rows) if rows else ((), (), ())
    kind = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(
        [[{"first": a, "after": b} for a, b in own] for own in spans], kind)], ["key", "size", "spans"])


def _find_anchors(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sizes, texts in rows_of(batches, "key", "size", "text"):
            for key, size, text in zip(keys, sizes, texts):
                codes, seen = np.frombuffer(text, np.uint8), np.zeros(0, np.int64)
                for at in range(0, max(1, size - width + 1), TEXT_AT_ONCE):
                    places, hashes = anchors(codes[at:at + TEXT_AT_ONCE + width - 1], width)
                    new = ~np.isin(places + at, seen)
                    seen = places + at
                    n = int(new.sum())
                    yield pa.record_batch([pa.array(hashes[new].view(np.int64)), pa.array(np.full(n, key)), pa.array(
                        np.full(n, size)), pa.array(seen[new])], ["anchor", "key", "size", "place"])

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in find(batches):
            waiting.append(batch)
            rows += len(batch)
            if rows >= 50_000:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, rows = [], 0
        if rows:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    return in_batches


def _surroundings(width: int):
    """Cut out the text around each anchor: all windows that can hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for columns in rows_of(batches, "key", "size", "copies", "text", "anchors"):
            for key, size, copies, text, found in zip(*columns):
                for anchor in found:
                    first = max(0, anchor["place"] - width + anchor_size(width))
                    out.append((anchor["anchor"], key, size, copies > 1, first, text[first:anchor["place"] + width]))
                    if len(out) == 2_000:
                        yield pa.record_batch(list(map(pa.array, zip(*out))), ["anchor", "key", "size", "copied", "first", "text"])
                        out = []
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out))), ["anchor", "key", "size", "copied", "first", "text"])

    return cut


def _compare(width: int):
    """Find the repeated windows around each anchor, several anchors at a time."""
    def spans(texts: dict[bytes, list[tuple]]) -> pa.RecordBatch:
        # A place is numbered by its text's key and its offset; equal fragments are sorted once.
        number = lambda p: (p[0] + p[3] + 2**63) % 2**64 - 2**63
        places = np.array([number(own[0]) for own in texts.values()], np.int64)
        copied = np.array([any(p[2] for p in own) or len({number(p) for p in own}) > 1 for own in texts.values()])
        out = []
        for own, runs in zip(texts.values(), repeated_windows(list(texts), places, copied, width)):
            out += [(key, size, [(a + first, b + first) for a, b in runs]) for key, size, _, first in own if runs]
        return _spans(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, texts, held = None, {}, 0
        for columns in rows_of(batches, "anchor", "key", "size", "copied", "first", "text"):
            for anchor, key, size, copied, first, text in zip(*columns):
                if anchor != current and held >= TEXT_AT_ONCE:
                    yield spans(texts)
                    texts, held = {}, 0
                current = anchor
                if text not in texts:
                    texts[text] = []
                    held += len(text)
                texts[text].append((key, size, copied, first))
        if texts:
            yield spans(texts)

    return compare


def _single_windows(width: int):
    """The digest of each window around the given anchors, one by one."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in rows_of(batches, "key", "size", "copies", "text", "anchors"):
            for key, size, copies, text, found in zip(*columns):
                places = np.unique(np.concatenate([np.arange(max(0, a["place"] - width + anchor_size(width)), min(
                    a["place"], size - width) + 1) for a in found]))
                for part in np.array_split(places, len(places) // 50_000 + 1):
                    digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[i:i + width]) for i in part.tolist()), np.int64)
                    yield pa.record_batch([digests[::2], digests[1::2], np.full(len(part), key), np.full(len(part), size),
                                           np.full(len(part), copies > 1), part], ["h1", "h2", "key", "size", "copied", "first"])

    return windows


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            texts = batch.column("text")
            for text, found in zip(texts.cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, at, gone, count, pieces = text or b"", 0, 0, 0, []
                for first, after in sorted((s["first"], s["after"]) for own in found or [] for s in own):
                    if first > at or not count:
                        pieces.append(text[at:first])
                        count += 1
                        at = first
                    gone, at = gone + max(0, after - at), max(at, after)
                kept.append(b"".join([*pieces, text[at:]]))
                removed.append(gone)
                runs.append(count)
            yield pa.record_batch([batch.column("row"), texts, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                   pa.array(runs, pa.int64())], ["row", "text", "kept", "n_removed", "n_spans"])

    return cut


def drop_repeated_strings(docs: DataFrame, width: int = 400, text_col: str = "text") -> DataFrame:
    """``docs`` with what is left of each text when repeated strings are removed everywhere.

    A byte goes if it lies in a string of ``width`` bytes (UTF-8) that also starts at another
    place, in the same text or any other.  No occurrence stays, and strings are judged on the
    input, not on what is left.  Adds ``kept`` (the remaining bytes, which may begin or end
    inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (stretches removed), in
    place of input columns of these names.  NULL texts count as empty, and repeated rows are
    copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    identity = [F.xxhash64(text).alias("key"), F.octet_length(text).cast("long").alias("size")]
    texts = docs.select(*identity, text.cast("binary").alias("text"))
    long = texts.where(F.col("size") >= width)
    found = stored(long.mapInArrow(_find_anchors(width), "anchor long, key long, size long, place long"), "anchors")
    often = stored(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    wanted = (found.join(often, "anchor").groupBy("key", "size")
              .agg(F.collect_set(F.struct("anchor", "place", (F.col("n") > SURROUNDINGS).alias("hot"))).alias("anchors")))
    # Copies of a whole text are one text from here on.
    different = long.groupBy("key", "size").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    # Written out, as both ways below read it; texts without repeated anchors are gone by now.
    around = stored(different.join(wanted, ["key", "size"]), "texts-with-anchors")
    some = lambda hot: around.withColumn("anchors", F.filter("anchors", lambda a: a["hot"] == hot)).where("size(anchors) > 0")
    compared = (some(False).mapInArrow(_surroundings(width), "anchor long, key long, size long, copied boolean, first long, text binary")
                .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(width), SPANS))
    spans = compared
    if often.where(F.col("n") > SURROUNDINGS).head(1):
        windows = stored(some(True).mapInArrow(
            _single_windows(width), "h1 long, h2 long, key long, size long, copied boolean, first long"), "windows")
        place = F.struct("key", "size", "first")
        repeated = stored(windows.groupBy("h1", "h2").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.max("copied").alias("copied"))
                          .where("copied or low != high").select("h1", "h2"), "repeated-windows")
        spans = spans.unionByName(windows.join(repeated, ["h1", "h2"]).select("key", "size", F.array(
            F.struct("first", (F.col("first") + width).alias("after"))).alias("spans")))
    gone = stored(spans.groupBy("key", "size").agg(F.collect_list("spans").alias("spans")), "repeated-spans")

    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    others = F.struct(F.octet_length(text).cast("long").alias("n_bytes"), *[c for c in names if c != text_col])
    rows = docs.select(others.alias("row"), *identity, F.col(text_col).alias("text"))
    joined = rows.join(gone, ["key", "size"], "left").select("row", "text", "spans")
    kind = rows.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(_cut(width), f"row {kind}, text string, kept binary, n_removed long, n_spans long")
    return out.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
                      "kept", F.col("row.n_bytes").alias("n_bytes"), "n_removed", "n_spans")
