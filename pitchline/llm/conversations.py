"""The prefix trie of conversations: which openings they share, and what sharing saves.

Conversations are sorted by their turns, so those that start alike stand together, and a node
of the trie is an interval of the sorted rows.  The rows are cut into blocks.  In a block the
common prefixes of neighbours are known, and a sparse table gives the shortest one in any
interval.  With it every prefix finds the left and the right end of its interval by two
binary searches of its own.

Nodes that reach beyond their block are few: they are prefixes of its first or last row.
Their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.tables import rows_of, stored

BLOCK_TURNS = 500_000  # turns in a block of conversations; the last one may exceed it
IDS_AT_ONCE = 500  # conversation ids in a row on the way to their digest
WIDTH = 32  # characters of a turn's digest
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# Nodes that reach beyond their block have a key in ``node``, and so have parents that do in ``parent``.
NODE = ("block long, node string, parent string, depth long, conv_id long, parent_conv_id long, "
        + "".join(f"{m} long, " for m in SUMS) + "ends_sha256 string, first_end long, ends string")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as the digests of its turns in order, joined, and their text lengths in bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    one = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.md5(F.concat_ws(":", F.octet_length(role), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("length")).alias("t"))
    if conversations is not None:
        one = one.unionByName(conversations.select("conv_id", F.lit(None).cast(one.schema["t"].dataType).alias("t")))
    ordered = one.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return ordered.select(F.array_join("turns.digest", "").alias("sequence"), F.col("turns.length").alias("lengths"), "conv_id")


def _number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of a task's sorted rows; numbers ascend over tasks as well."""
    block, turns = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        numbers = []
        for length in pa.compute.list_value_length(batch.column("lengths")).to_pylist():
            if turns >= BLOCK_TURNS:
                block, turns = block + 1, 0
            turns += length + 1
            numbers.append(block)
        yield batch.append_column("block", pa.array(numbers, pa.int64()))


class Sparse:
    """Minimum of any interval of some values, from the minima of intervals of 2, 4, 8, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 1 << len(self.levels) <= len(values):
            half, below = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = level == k
            out[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can walk from the gap before (``step`` -1) or after (1) each row
        while no value on the way is below ``least``: a binary search for each."""
        row = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            gap = row if step > 0 else row - (1 << k)
            fits = (gap >= 0) & (gap < len(values))
            fits[fits] = values[gap[fits]] >= least[fits]
            row = np.where(fits, row + step * (1 << k), row)
        return row


def _common(one: str, other: str) -> int:
    """Number of leading turns that two sequences share."""
    low, high = 0, min(len(one), len(other)) // WIDTH
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if one[:mid * WIDTH] == other[:mid * WIDTH] else (low, mid - 1)
    return low


def _node_keys(sequence: str, depth: int) -> list[str]:
    """Keys of the first ``depth`` + 1 prefixes, the empty one included."""
    digest, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(f"{d}:{digest.hexdigest()}")
        digest.update(sequence[d * WIDTH:(d + 1) * WIDTH].encode())
    return keys


def _block_nodes(block: int, rows: list[tuple], before: str | None, after: str | None) -> Iterator[pa.RecordBatch]:
    """The nodes of a block's conversations; ``before`` and ``after`` are the sequences next to it."""
    sequences, lengths, ids = zip(*rows)
    n, size = len(rows), np.fromiter(map(len, lengths), np.int64, len(rows))
    offset = np.concatenate([[0], np.cumsum(size + 1)])
    running = np.concatenate([np.cumsum([0, *own]) for own in lengths])  # bytes of the first 0, 1, 2, ... turns
    total = running[offset[1:] - 1]
    shared = np.fromiter(map(_common, sequences, sequences[1:]), np.int64, n - 1)
    left_edge = -1 if before is None else _common(before, sequences[0])
    right_edge = -1 if after is None else _common(sequences[-1], after)
    gaps, least_id = Sparse(shared), Sparse(np.array(ids, np.int64))

    # Candidates: the prefixes that each row is the first in its block to have.
    known = np.concatenate([[-1], shared])
    base = np.concatenate([[0], np.cumsum(size - known)])
    row = np.repeat(np.arange(n), size - known)
    depth = np.arange(base[-1]) - base[row] + known[row] + 1
    left, right = gaps.reach(row, depth, -1), gaps.reach(row, depth, 1)
    upper = np.maximum(depth - 1, 0)
    parent_row = gaps.reach(row, upper, -1)
    parent = base[parent_row] + upper - known[parent_row] - 1
    continued = (left == 0) & (depth <= left_edge)  # starts in an earlier block
    open_ = continued | ((right == n - 1) & (depth <= right_edge))

    def total_of(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    # Every member pays for the turns from this node on; with sharing each different turn is paid once.
    earlier = np.concatenate([[left_edge], shared])
    own = total - running[offset[:-1] + np.maximum(earlier, 0)]  # bytes of the turns that are a row's own
    outside, members = running[offset[row] + upper], right - left + 1
    once = total_of(own) + np.where(continued, 0, total[left] - outside - own[left])
    sums = {
        "n_convs": members,
        "n_children": np.bincount(parent[(depth > 0) & ~continued], minlength=len(row)),
        "n_leaves": total_of(np.concatenate([shared, [right_edge]]) < size),
        "saved_tokens": total_of(total) - members * outside - once,
    }
    lowest = least_id.least(left, right)

    # Conversations that end at a node come first in its interval, by ascending id.
    copy = (shared == size[:-1]) & (shared == size[1:])
    run_end = np.append(np.flatnonzero(~copy), n - 1)[np.concatenate([[0], np.cumsum(~copy)])]
    ends = [",".join(map(str, ids[a:b])) for a, b in zip(left.tolist(), np.where(size[left] == depth, run_end[left] + 1, left).tolist())]
    first_keys, last_keys = _node_keys(sequences[0], left_edge), _node_keys(sequences[-1], right_edge)
    keys = [(first_keys[d] if d <= left_edge and at == 0 else last_keys[d]) if o else None
            for o, d, at in zip(open_.tolist(), depth.tolist(), left.tolist())]
    nodes = {
        "block": np.full(len(row), block), "node": keys,
        "parent": [keys[p] if d else None for p, d in zip(parent.tolist(), depth.tolist())],
        "depth": depth, "conv_id": lowest,
        "parent_conv_id": pa.array(lowest[parent], mask=(depth == 0) | open_[parent]), **sums,
        "ends_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in ends],
    }
    yield pa.table(nodes)
    for i in np.flatnonzero(open_ & (size[left] == depth)).tolist():
        for at in range(left[i], run_end[left[i]] + 1, IDS_AT_ONCE):
            some = ids[at:min(at + IDS_AT_ONCE, run_end[left[i]] + 1)]
            yield pa.table({"node": [keys[i]], "first_end": [some[0]], "ends": [",".join(map(str, some))]})


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every block, whose rows come together, between those of its neighbours."""
    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in NODE.split(", "))])

    def finished() -> Iterator[pa.RecordBatch]:
        for table in _block_nodes(current, rows, *beside):
            columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
            yield from pa.table(columns, schema=schema).to_batches(10_000)

    current, rows, beside = None, [], [None, None]
    for columns in rows_of(batches, "block", "side", "sequence", "lengths", "conv_id"):
        for block, side, *row in zip(*columns):
            if block != current:
                if rows:
                    yield from finished()
                current, rows, beside = block, [], [None, None]
            if side:
                beside[side > 0] = row[0]
            else:
                rows.append(tuple(row))
    if rows:
        yield from finished()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each node, read in order, a few at a time."""
    current, digest = None, None
    done = lambda: pa.record_batch([[current], [digest.hexdigest()]], ["node", "ends_sha256"])
    for nodes, parts in rows_of(batches, "node", "ends"):
        for node, ends in zip(nodes, parts):
            if node != current:
                if current is not None:
                    yield done()
                current, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if current is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken by ``turn``, NULL first, then
    by role.  ``conversations`` may add the ``conv_id`` of conversations without turns.  An
    opening is a sequence of 0, 1, 2, ... first turns, told apart by role and text.

    Returns ``conv_id`` (smallest of the conversations that start this way), ``depth`` (number
    of turns), ``parent_conv_id`` (that of the opening without its last turn), ``n_convs``,
    ``n_children`` and ``n_leaves`` (openings one turn longer, and those of the subtree that
    nobody continues), ``saved_tokens`` (bytes of text saved in the subtree if each opening is
    stored once) and ``ends_sha256`` (digest of the ascending ids of the conversations that end
    here).  NULL roles and texts count as empty, rows without ``conv_id`` take no part, repeated
    rows are turns of their own, and without conversations there are no rows.

    The digests of one conversation's turns have to fit in a task.
    """
    known = None if conversations is None else conversations.where("conv_id is not null")
    ordered = (turn_sequences(turns.where("conv_id is not null"), known).repartitionByRange("sequence", "conv_id")
               .sortWithinPartitions("sequence", "conv_id"))
    rows = stored(ordered.mapInArrow(_number_blocks, "sequence string, lengths array<long>, conv_id long, block long"), "conversations")
    # The window sees one row for each block.
    borders = Window.orderBy("block")
    beside = rows.groupBy("block").agg(F.min("sequence").alias("low"), F.max("sequence").alias("high")).select(
        "block", F.lag("high").over(borders).alias("before"), F.lead("low").over(borders).alias("after"))
    edges = beside.select("block", F.lit(-1).alias("side"), F.col("before").alias("sequence")).unionByName(
        beside.select("block", F.lit(1).alias("side"), F.col("after").alias("sequence"))).where("sequence is not null")
    nodes = stored(rows.withColumn("side", F.lit(0)).unionByName(edges, allowMissingColumns=True)
                   .select("block", "side", "sequence", "lengths", "conv_id")
                   .repartition("block").sortWithinPartitions("block", "side", "sequence", "conv_id")
                   .mapInArrow(_nodes, NODE), "trie-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    parts = nodes.where("node is not null and first_end is null")
    ends = (nodes.where("first_end is not null").select("node", "first_end", "ends").repartition("node")
            .sortWithinPartitions("node", "first_end").mapInArrow(_digest_ends, "node string, ends_sha256 string"))
    whole = stored(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
                   .join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "wide-nodes")
    tops = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("node is null")
    # Children look their parent up within their block, so a node with very many is no hot key.
    tops_here = parts.select("block", F.col("node").alias("parent")).join(tops, "parent")
    return (inner.where("parent is null").select(*columns)
            .unionByName(inner.where("parent is not null").drop("parent_conv_id").join(tops_here, ["block", "parent"]).select(*columns))
            .unionByName(whole.join(tops, "parent", "left").select(*columns)))
