from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.llm import search


def brute_force(vectors, asks, k):
    out = {}
    for i, query in vectors:
        if query is None or None in query or not asks(i):
            continue
        scores = [(-sum(a * b for a, b in zip(query, v)), j) for j, v in vectors
                  if j != i and v is not None and None not in v and len(v) == len(query)]
        out |= {(i, r): (j, -s) for r, (s, j) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [40, 20_000])
def test_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "LEAF", 8)
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "QUERY_ROWS", 10)
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-9, 10, 6).tolist()) for i in range(250)]
    vectors += [(i, [3, 3, 3, 3, 3, 3]) for i in range(250, 330)]  # many ties
    vectors += [(400, None), (402, [1, None, 1, 1, 1, 1]), (404, [1, 2]), (405, [5, 5]), (406, []), (408, [0] * 6)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>").withColumn("score", F.lit("extra"))
    rows = search.top_inner_products(table, F.col("id") % 4 == 0, k=7).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows} == brute_force(vectors, lambda i: i % 4 == 0, 7)


def test_empty_table(spark):
    assert search.top_inner_products(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True)).count() == 0
