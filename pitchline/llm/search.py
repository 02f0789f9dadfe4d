"""Exact search for the largest inner products, by branch and bound in ball trees.

The vectors are dealt into shards and each shard gets a ball tree.  A query walks a tree
from the node with the highest possible inner product to the lowest and stops once no node
can reach its k-th best score.  Queries first search one shard; the k-th score found there
is a lower bound that they take along to all the other shards.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.tables import stored

LEAF = 256
SHARD_ROWS = 20_000
QUERY_ROWS = 1_000
FOUND_COLUMNS = "length int, block int, query_id long, vec_id long, score long"
FOUND = pa.schema([("length", pa.int32()), ("block", pa.int32()), ("query_id", pa.int64()), ("vec_id", pa.int64()),
                   ("score", pa.int64())])
EXACT = 2**53  # integers up to here are exact as floating-point numbers


@dataclass
class BallTree:
    """Vectors in leaf order; node i covers rows ``first[i]`` to ``last[i]`` and has the
    children ``child[i]`` and ``child[i] + 1``, or 0 if it is a leaf."""

    ids: np.ndarray
    vectors: np.ndarray
    first: list[int]
    last: list[int]
    child: list[int]
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        order, first, last, child, centres, radii = np.arange(len(ids)), [0], [len(ids)], [], [], []
        node = 0
        while node < len(first):
            rows = order[first[node]:last[node]]
            points = vectors[rows].astype(float)
            centres.append(points.mean(0))
            radii.append(np.sqrt(((points - centres[-1]) ** 2).sum(1).max()))
            if len(rows) <= LEAF:
                child.append(0)
            else:
                middle = len(rows) // 2
                widest = np.ptp(points, axis=0).argmax() if points.shape[1] else 0
                if points.shape[1]:
                    order[first[node]:last[node]] = rows[np.argpartition(points[:, widest], middle)]
                child.append(len(first))
                first += [first[node], first[node] + middle]
                last += [first[node] + middle, last[node]]
            node += 1
        largest = max(-int(vectors.min(initial=0)), int(vectors.max(initial=0)))
        kind = next((t for t in (np.int8, np.int16, np.int32) if largest <= np.iinfo(t).max), np.int64)
        return cls(ids[order], vectors[order].astype(kind), first, last, child, np.array(centres), np.array(radii))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        """For each query, ids and scores of its k best vectors that score ``least`` or more."""
        biggest = float(np.abs(self.vectors.astype(float)).max(initial=0)) * float(np.abs(queries).max(initial=0))
        kind = float if biggest * max(1, queries.shape[1]) < EXACT else np.int64
        vectors, asked = self.vectors.astype(kind), queries.astype(kind)
        norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        bounds = queries.astype(float) @ self.centres.T + norms[:, None] * self.radii[None, :]
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # above any rounding
        for own, query, bound, floor in zip(query_ids, asked, bounds, least.tolist()):
            ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            heap, bound = [(-bound[0], 0)], bound.tolist()
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                if self.child[node]:
                    for below in (self.child[node], self.child[node] + 1):
                        if bound[below] >= floor:
                            heapq.heappush(heap, (-bound[below], below))
                    continue
                rows = slice(self.first[node], self.last[node])
                found = (vectors[rows] @ query).astype(np.int64)
                hit = (found >= floor) & (self.ids[rows] != own)
                ids, scores = np.r_[ids, self.ids[rows][hit]], np.r_[scores, found[hit]]
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = max(floor, int(scores[-1]))
            yield ids, scores


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.int64).reshape(len(column), -1)


def _packed(rows: DataFrame, per_group: int, make) -> DataFrame:
    """Rows of equal vector length in groups of about ``per_group``, each packed by ``make``.

    The groups' number follows from the count, and a hash of the id deals rows evenly.
    """
    sizes = {r["length"]: -(-r["count"] // per_group) for r in rows.groupBy(F.size("vector").alias("length")).count().collect()}
    groups = F.create_map(*[F.lit(x) for pair in (sizes or {0: 1}).items() for x in pair])[F.size("vector")]

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        body = pickle.dumps(make(frame["id"].to_numpy(), _matrix(frame["vector"])))
        return pd.DataFrame({"length": [key[0]], "part": [key[1]], "parts": [key[2]], "body": [body]})

    keyed = rows.select("id", "vector", F.size("vector").alias("length"), groups.cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return keyed.groupBy("length", part.alias("part"), "parts").applyInPandas(
        pack, "length int, part int, parts int, body binary")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``id`` and ``vector`` (integers); the rows for which ``is_query`` holds
    ask, and every other row but their own is a candidate.  Ties go to the smaller id.
    Vectors meet only those of equal length; NULL vectors and vectors with a NULL component
    take no part.  Rows that repeat an id count as one query and as several candidates.
    Each shard is sent once for either pass, and blocks of queries follow it one by one.
    """
    rows = stored(vectors.select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .where(F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())), "vectors")
    trees = stored(_packed(rows, SHARD_ROWS, lambda *block: tuple(vars(BallTree.build(*block)).values())), "trees")
    blocks = stored(_packed(rows.where("asks").dropDuplicates(["id"]), QUERY_ROWS, lambda *block: block)
                    .select("length", F.col("part").alias("block"), F.col("body").alias("queries")), "queries")
    visits = (blocks.join(trees.select("length", "parts").distinct(), "length")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    first = F.pmod("block", "parts") == F.col("part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                if row["body"] is not None:
                    shard, tree = (row["length"], row["part"]), BallTree(*pickle.loads(row["body"]))
                if row["queries"] is None or shard != (row["length"], row["part"]):
                    continue  # the shard itself, or queries for a shard without vectors
                ids, queries = pickle.loads(row["queries"])
                known = dict(zip(row["asked"] or [], row["least"] or []))
                least = np.array([known.get(i, -(2**63)) for i in ids.tolist()], np.int64)
                found = list(tree.search(ids, queries, least, k))
                counts = [len(f) for f, _ in found]
                total = sum(counts)
                yield pa.record_batch([
                    pa.array(np.full(total, row["length"], np.int32)), pa.array(np.full(total, row["block"], np.int32)),
                    pa.array(np.repeat(ids, counts)), pa.array(np.concatenate([f for f, _ in found])),
                    pa.array(np.concatenate([s for _, s in found]))], schema=FOUND)

    def searched(asking: DataFrame) -> DataFrame:
        both = trees.select("length", "part", "body").unionByName(
            asking.select("length", "part", "block", "queries", "asked", "least"), allowMissingColumns=True)
        # The shard has no block number and so comes before its queries.
        return (both.repartition("length", "part").sortWithinPartitions("length", "part", F.asc_nulls_first("block"))
                .mapInArrow(search, FOUND_COLUMNS))

    unknown = F.lit(None).cast("array<bigint>")
    nearby = stored(searched(visits.where(first).withColumns({"asked": unknown, "least": unknown})), "nearby")
    bounds = (nearby.groupBy("length", "block", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
              .where(F.col("n") == k).groupBy("length", "block")
              .agg(F.collect_list("query_id").alias("asked"), F.collect_list("least").alias("least")))
    rest = searched(visits.where(~first).join(bounds, ["length", "block"], "left"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (nearby.unionByName(rest).select("query_id", "vec_id", "score", rank.alias("rank")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
