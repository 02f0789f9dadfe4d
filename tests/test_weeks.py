"""Small loads merged by week: nothing lost or repeated, stops included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from pitchline.plans import bronze, pipeline
from pitchline.sources import Warehouse, read_feed

MONDAY = dt.datetime(2025, 3, 3)


def add(wh, load, days):
    rows = [(f"{load}-{d}", MONDAY + dt.timedelta(days=d)) for d in days]
    wh.write_load(wh.spark.createDataFrame(rows, "file_path string, ingestion_ts timestamp"), "t", load)


def test_bronze_tables_stay_the_same(spark, tiny, tmp_path):
    found = pipeline.compact_weekly_loads(spark, tiny, str(tmp_path))
    wh, want = Warehouse(spark, str(tmp_path)), bronze.bronze_standings(spark, tiny)
    loaded = pipeline.read_layer(wh, "bronze_standings").select(want.columns)
    assert Counter(loaded.collect()) == Counter(want.collect())
    assert found.where("data_files != 1").count() == 0 and found.select("table_name").distinct().count() == 6
    assert sum(r.row_count for r in found.where("table_name = 'bronze_standings'").collect()) == want.count()
