"""Versions from spans of equal values equal those from comparing every row."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pitchline.operators import scd2_versions, scd2_versions_of_spans
from pitchline.plans import pipeline, silver
from pitchline.sources import Warehouse

START = dt.datetime(2025, 1, 6)


def _rows(spark):
    """Made-up listings: values change, come back, are NULL, and batches share their time."""
    rng, rows = random.Random(5), []
    for batch in range(60):
        source, day = rng.choice([1, 2, 3]), batch if batch < 40 else batch // 2
        for player in range(30):
            if rng.random() < 0.7:
                value = ["a", None, "b", "c"][day // 20 if player < 20 else rng.randrange(3)]
                rows.append((player, source, START + dt.timedelta(days=day), f"f{batch:02}", value, player % 7 or None))
    return spark.createDataFrame(rows, "player long, source long, ingestion_ts timestamp, file_path string, value string, club long")


def test_spans_give_the_versions_of_a_row_by_row_comparison(spark):
    rows = _rows(spark)
    want = scd2_versions(rows, "player", ["value", "club"], [])
    got = scd2_versions_of_spans(rows, rows, "player", ["value", "club"], "source").select(want.columns)
    assert Counter(got.collect()) == Counter(want.collect())


def test_stored_players_take_no_shuffle_and_no_digests(spark, tiny, tmp_path, monkeypatch):
    plans, write = {}, Warehouse.write_load

    def watched(self, df, name, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write_load", watched)
    wh = Warehouse(spark, str(tmp_path))
    pipeline.ingest(spark, tiny, wh)
    pipeline.refresh_silver(wh)
    assert "Exchange" not in plans["silver_players"] and "sha2" not in plans["silver_players"]
    want = silver.silver_players(spark, tiny)
    assert Counter(pipeline.read_layer(wh, "silver_players").select(want.columns).collect()) == Counter(want.collect())
