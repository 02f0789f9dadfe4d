"""Reports on the latest lists leave all earlier documents where they are."""

from __future__ import annotations

import pytest

from pitchline.plans import reports
from pitchline.plans.gold import Gold


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [reports.squad_profile_query, reports.squad_roster_outer_query, reports.scorer_leaderboard_query])
def test_latest_lists_are_found_without_sending_the_others(spark, tiny, report):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [line for line in _plan(report(spark, tiny)).splitlines() if "LeftSemi" in line and "file_path" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def _ids(rows):
    return {r.player_id for r in rows.select("player_id").collect()}


def test_players_are_looked_up_for_the_latest_scorers_only(spark, tiny):
    gold = Gold(spark, tiny)
    wanted = _ids(gold.latest_scorers()) & _ids(gold.silver_players())
    assert _ids(gold.listed_scorers()) == wanted != _ids(gold.silver_players())


def test_versions_are_worked_out_for_the_latest_scorers_only(spark, tiny):
    gold = Gold(spark, tiny)
    wanted = _ids(gold.latest_scorers()) & _ids(gold.silver_players())
    assert _ids(gold.current_scorers()) == wanted != _ids(gold.silver_players())
