"""Player rows are sent once, and without what can be worked out again."""

from __future__ import annotations

from pitchline.plans import gold, silver


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_players_are_not_sent_to_find_repeats(spark, tiny):
    exchanges = [line for line in _plan(silver.silver_players(spark, tiny)).splitlines() if "Exchange hash" in line]
    assert exchanges and not any("player_id" in line for line in exchanges)


def test_digests_are_not_sent_with_player_rows(spark, tiny):
    plan = gold.digested_player_versions(gold.Gold(spark, tiny).silver_players())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 1 and "sha2(" in plan.splitlines()[0]
