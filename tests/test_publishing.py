"""The change log of the standings fact, and files laid out for two kinds of lookup."""

from __future__ import annotations

from collections import Counter

from pitchline.plans import pipeline
from pitchline.plans.gold import Gold
from pitchline.sources import Warehouse


def test_lookups_by_club_and_by_time_skip_most_files(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    files = pipeline.cluster_standings_history(spark, root, warehouse=str(tmp_path)).collect()
    wh = Warehouse(spark, str(tmp_path))
    fact, history = wh.read("fact_standings"), wh.read_loads("standings_history", wh.loads("standings_history"))
    rows = fact.select("club_id", "ingestion_ts").collect()
    assert sorted(f.file_number for f in files) == list(range(1, 65)) and len(history.inputFiles()) == 64
    assert sum(f.row_count for f in files) == len(rows) and max(f.row_count for f in files) <= 2 * -(-len(rows) // 64)
    assert Counter(history.select(fact.columns).collect()) == Counter(fact.collect())
    for column in ("club_id", "ingestion_ts"):
        values = {r[column] for r in rows}
        read = sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for v in values for f in files)
        assert read / len(values) <= 64 / 3
