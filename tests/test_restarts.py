"""Jobs that stop before any of their writes and start again lose and double nothing."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pitchline import streaming
from pitchline.plans import pipeline, reports
from pitchline.plans.gold import Gold
from pitchline.sources import Warehouse


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.fixture
def limited_writes(monkeypatch):
    """Let a warehouse make only so many writes; ``limit(None)`` lifts the limit."""
    left = [None]
    for name in ("publish", "write_load"):
        def write(self, *args, _real=getattr(Warehouse, name), **kwargs):
            if left[0] is not None:
                left[0] -= 1
                if left[0] < 0:
                    raise Stopped
            return _real(self, *args, **kwargs)

        monkeypatch.setattr(Warehouse, name, write)
    return lambda n: left.__setitem__(0, n)


def _until_done(job, limit, writes):
    """Run a job that stops after ``writes`` writes, then after more and more, until it ends."""
    for allowed in writes:
        limit(allowed)
        try:
            return job()
        except Exception as error:  # a stream wraps the error of its handler
            assert "Stopped" in repr(error) + str(error) or "failed" in str(error), error
    limit(None)
    return job()


def _tables(wh):
    for name in [*(n for t in pipeline.BRONZE_TABLES.values() for n in t), *pipeline.SILVER_TABLES]:
        yield name, pipeline.read_layer(wh, name)
    yield "rejects", wh.read_loads(pipeline.REJECTS, wh.loads(pipeline.REGISTRY))
    for name in pipeline.GOLD_TABLES:
        yield name, wh.read(name).drop("updated_at")


def _same_tables(spark, one, other):
    expected = dict(_tables(Warehouse(spark, other)))
    for name, rows in _tables(Warehouse(spark, one)):
        columns = sorted(rows.columns)
        same = [Counter(map(str, df.select(columns).collect())) for df in (rows, expected[name])]
        assert same[0] == same[1] and same[0], name


@pytest.fixture(scope="module")
def whole_run(spark, tiny, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("whole") / "warehouse")
    pipeline.run_batch(spark, tiny, path)
    return path


def test_weekly_run_after_stops(spark, tiny, tmp_path, limited_writes, whole_run):
    path = str(tmp_path / "warehouse")
    _until_done(lambda: pipeline.run_batch(spark, tiny, path), limited_writes, range(1, 14, 2))
    _same_tables(spark, path, whole_run)


def test_incremental_refresh_after_stops_and_late_files(spark, tiny, tmp_path, limited_writes, whole_run):
    source, path = tmp_path / "landing", str(tmp_path / "warehouse")
    source.mkdir()
    os.symlink(os.path.join(tiny, "landing_manifest.parquet"), source / "landing_manifest.parquet")
    tables = {t: spark.read.parquet(os.path.join(tiny, f"{t}.parquet")) for t in ("team_docs", "standing_docs", "scorer_docs")}
    for part in (1, 0):  # the later fetches land first
        for table, docs in tables.items():
            newest = docs.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
            chosen = docs.where(docs.fetched_at >= newest) if part else docs
            chosen.coalesce(1).write.mode("append").parquet(str(source / table))
        _until_done(lambda: streaming.incremental_refresh(spark, str(source), path), limited_writes, (3, 9, 17))
    _same_tables(spark, path, whole_run)


def test_manager_change_log_after_stops(spark, tiny, tmp_path, limited_writes):
    result = _until_done(lambda: streaming.stream_manager_changes(spark, tiny, str(tmp_path / "state")), limited_writes, (0, 1, 1))
    assert sorted(result.collect()) == sorted(reports.manager_changes(Gold(spark, tiny).silver_managers()).collect())


def test_more_data_gives_more_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        wh = Warehouse(spark, str(tmp_path))
        files = {}
        for rows in (1_000, 400_000):
            table = spark.range(rows).selectExpr("id", "uuid() as body")
            for cluster in (None, "id"):
                parts = spark.read.parquet(wh.publish(table, "t", cluster_by=cluster))
                files[rows, cluster] = len(parts.inputFiles())
                if cluster:
                    ranges = sorted(tuple(r)[1:] for r in parts.selectExpr("input_file_name() f", "id").groupBy("f").agg(
                        {"id": "min"}).join(parts.selectExpr("input_file_name() f", "id").groupBy("f").agg({"id": "max"}), "f").collect())
                    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        assert files[1_000, None] < files[400_000, None] and files[1_000, "id"] <= files[400_000, "id"]
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
