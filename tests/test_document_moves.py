"""Loading reads the fields that each table needs and leaves whole documents where they are."""

from __future__ import annotations

import os
import shutil

import pytest

from pitchline import schemas, streaming
from pitchline.plans import pipeline
from pitchline.sources import Warehouse, read_feed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _load_json(spark, root, path):
    for feed in schemas.FEEDS:
        read_feed(spark, root, feed).write.json(f"{path}-json/{feed}")
    pipeline.load_json(Warehouse(spark, path), f"{path}-json")


JOBS = {
    "stream": lambda spark, root, path: streaming.stream_raw_to_bronze(spark, root, path),
    "weekly": lambda spark, root, path: pipeline.compact_weekly_loads(spark, root, path),
    "refresh": lambda spark, root, path: streaming.incremental_refresh(spark, root, path),
    "batch": lambda spark, root, path: pipeline.weekly_batch_run(spark, root, path),
    "json": _load_json,
}


@pytest.mark.parametrize("job", JOBS)
def test_each_bronze_table_reads_only_its_fields(spark, tiny, tmp_path, monkeypatch, job):
    plans, write = {}, Warehouse.write_load

    def watched(self, df, name, *args, **kwargs):
        plans.setdefault(name, _plan(df))
        write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write_load", watched)
    monkeypatch.setattr(pipeline, "refresh", lambda *args: None)
    JOBS[job](spark, tiny, str(tmp_path / "warehouse"))
    assert "squad" in plans["bronze_players"] and "squad" not in plans["bronze_season"]


def test_stream_takes_paths_as_they_are(spark, tiny, tmp_path):
    folder = tmp_path / "week [1] *" / "team_docs"
    folder.mkdir(parents=True)
    shutil.copy(os.path.join(tiny, "team_docs.parquet"), folder / "a b{1}.parquet")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    streaming.jobs._load_landed(wh, str(tmp_path / "week \\[1\\] \\*" / "team_docs"), "teams", "t", None)
    files = read_feed(spark, tiny, "teams", []).select("file_path").distinct().count()
    assert pipeline.read_layer(wh, "bronze_season").count() == files
