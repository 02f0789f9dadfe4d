"""Corrections, manager histories and the JSON source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchline.plans import gold, pipeline
from pitchline.plans.gold import Gold
from pitchline.sources import Warehouse, read_feed


def test_season_and_club_corrections(spark, tiny):
    seasons = {r.season_id: r for r in gold.dim_season_scd1(spark, tiny).collect()}
    one, two = sorted(seasons)[:2]
    fixes = [(one, "season_year", 1), (one, "season_year", 2030), (two, "season_name", None), (-5, "season_year", 7)]
    fixed = {r.season_id: r for r in pipeline.apply_season_overrides(spark, tiny, fixes).collect()}
    assert fixed[one].asDict() == seasons[one].asDict() | {"season_year": 2030}
    assert fixed[two].asDict() == seasons[two].asDict() | {"season_name": None}
    assert len(fixed) == len(seasons) and all(fixed[i] == seasons[i] for i in seasons if i not in (one, two))
    clubs = pipeline.apply_attribute_overrides(spark, tiny, [(1, "venue", "new ground")])
    assert clubs.where("club_id = 1 and venue != 'new ground'").count() == 0
    with pytest.raises(ValueError):
        pipeline.apply_season_overrides(spark, tiny, [(one, "created_at", None)])


def test_manager_history_names_what_changed(spark, tiny):
    history = gold.manager_version_history(spark, tiny).toPandas().sort_values(["manager_id", "version_number"])
    versions = {r.manager_sk: r for r in Gold(spark, tiny).dim_managers().collect()}
    last = None
    for row in history.itertuples():
        now = versions[row.manager_sk]
        if row.version_number == 1:
            assert not len(row.changed_columns)
        else:
            assert last.manager_id == now.manager_id and last.valid_from <= now.valid_from
            assert list(row.changed_columns) == sorted(c for c in gold.MANAGER_TRACKED if last[c] != now[c])
        last = now
    assert len(history) == len(versions)


def test_landed_json_reaches_gold(spark, tiny, tmp_path):
    for feed in pipeline.BRONZE_TABLES:
        docs = read_feed(spark, tiny, feed).dropDuplicates(["file_path"])
        docs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "json" / feed))
    path = str(tmp_path / "warehouse")
    pipeline.json_run(spark, str(tmp_path / "json"), path)
    rows = Warehouse(spark, path).read("fact_standings").drop("updated_at")
    expected = gold.fact_standings_query(spark, tiny).drop("updated_at")
    assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))


def test_lists_that_come_back_every_week_take_little_space(spark, tmp_path):
    wh, sizes = Warehouse(spark, str(tmp_path)), []
    for weeks in (1, 20):
        listed = spark.range(weeks * 20_000, numPartitions=1).select(F.xxhash64(F.col("id") % 20_000).alias("player_id"))
        wh.write_load(listed, "lists", str(weeks), in_place=True)
        sizes.append(wh.size(f"{wh.path('lists')}/load={weeks}"))
    assert sizes[1] < 1.5 * sizes[0]
