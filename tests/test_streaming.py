"""Streams fed in several landings, with stops, restarts, duplicate and late files, end
equal to the batch answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

import reference
from pitchline import streaming
from pitchline.plans import reference_sql, reports
from pitchline.plans.gold import Gold

FEEDS = {"standings": "standing_docs", "teams": "team_docs", "scorers": "scorer_docs"}


def _land(src_root: str, landing: str, feed: str, parts: list[list[int]]) -> None:
    """Write chosen rows of a document table as landed files, one file per part."""
    table = pq.read_table(os.path.join(src_root, f"{FEEDS[feed]}.parquet"))
    os.makedirs(landing, exist_ok=True)
    for i, idx in enumerate(parts):
        pq.write_table(table.take(idx), os.path.join(landing, f"part-{len(os.listdir(landing)):04d}-{i}.parquet"))


def _order(src_root: str, feed: str) -> list[int]:
    table = pq.read_table(os.path.join(src_root, f"{FEEDS[feed]}.parquet"), columns=["landed_at", "fetched_at"])
    landed = table.column("landed_at").to_pylist()
    return sorted(range(len(landed)), key=lambda i: landed[i])


def test_latest_standings_stream_with_restarts_and_late_files(spark, tiny, tmp_path):
    order = _order(tiny, "standings")
    newest_first = order[::-1]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # First landing: the newest files first, so older files arrive late afterwards.
    _land(tiny, landing, "standings", [newest_first[:5], newest_first[5:9]])
    streaming.stream_latest_standings(spark, landing, state, max_files_per_trigger=1)
    _land(tiny, landing, "standings", [newest_first[9:], newest_first[:3]])  # late files and a duplicate landing
    result = streaming.stream_latest_standings(spark, landing, state, max_files_per_trigger=1)
    reference.compare(result, reference.duck(tiny), reference_sql.STREAM_LATEST_STANDINGS)


def test_scorer_upsert_stream(spark, tiny, tmp_path):
    order = _order(tiny, "scorers")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(tiny, landing, "scorers", [order[10:], order[:4]])
    streaming.stream_scorer_upsert(spark, landing, state)
    _land(tiny, landing, "scorers", [order[4:10], order[:2]])
    result = streaming.stream_scorer_upsert(spark, landing, state, max_files_per_trigger=2)
    reference.compare(result, reference.duck(tiny), reference_sql.STREAM_SCORER_UPSERT)


def test_manager_change_log_is_corrected_by_late_files(spark, tiny, tmp_path):
    order = _order(tiny, "teams")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    odd_first = order[1::2]
    _land(tiny, landing, "teams", [odd_first])
    streaming.stream_manager_changes(spark, landing, state)
    _land(tiny, landing, "teams", [order[0::2]])
    result = streaming.stream_manager_changes(spark, landing, state)
    batch = reports.manager_changes(Gold(spark, tiny).silver_managers())
    assert sorted(result.collect()) == sorted(batch.collect())


def test_raw_to_bronze_loads_each_file_once(spark, tiny, tmp_path):
    root, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for feed, table in FEEDS.items():
        order = _order(tiny, feed)
        _land(tiny, os.path.join(root, table), feed, [order[: len(order) // 2]])
    streaming.stream_raw_to_bronze(spark, root, state, max_files_per_trigger=1)
    for feed, table in FEEDS.items():
        order = _order(tiny, feed)
        _land(tiny, os.path.join(root, table), feed, [order[len(order) // 2:], order[:3]])
    result = streaming.stream_raw_to_bronze(spark, root, state)
    reference.compare(result, reference.duck(tiny), reference_sql.BRONZE_FILE_COUNTS)
