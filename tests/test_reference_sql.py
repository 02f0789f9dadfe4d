"""Every query that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

import reference
from pitchline import streaming
from pitchline.plans import (
    bronze,
    gold,
    matches,
    pipeline,
    quality,
    reference_sql,
    reports,
    silver,
    trends,
)

QUERIES = {
    "bronze_clubs": bronze.bronze_clubs,
    "bronze_managers": bronze.bronze_managers,
    "bronze_players": bronze.bronze_players,
    "bronze_season": bronze.bronze_season,
    "bronze_standings": bronze.bronze_standings,
    "bronze_scorers": bronze.bronze_scorers,
    "silver_clubs": silver.silver_clubs,
    "silver_managers": silver.silver_managers,
    "silver_players": silver.silver_players,
    "silver_season": silver.silver_season,
    "silver_standings": silver.silver_standings,
    "silver_scorers": silver.silver_scorers,
    "dim_clubs_scd1": gold.dim_clubs_scd1,
    "dim_season_scd1": gold.dim_season_scd1,
    "dim_players_scd2": gold.dim_players_scd2,
    "dim_managers_scd2": gold.dim_managers_scd2,
    "player_version_history": gold.player_version_history,
    "standing_movement": trends.standing_movement_query,
    "scoring_intensity": trends.scoring_intensity_query,
    "player_consistency": trends.player_consistency_query,
    "manager_win_trend": trends.manager_win_trend_query,
    "season_final_table": reports.season_final_table_query,
    "league_table_as_of": reports.league_table_as_of_query,
    "points_gap_to_leader": reports.points_gap_to_leader_query,
    "club_form_28_days": reports.club_form_28_days_query,
    "scorer_leaderboard": reports.scorer_leaderboard_query,
    "goals_by_section": reports.goals_by_section_query,
    "manager_changes": reports.manager_changes_query,
    "manager_spell_record": reports.manager_spell_record_query,
    "player_transfers": reports.player_transfers_query,
    "squad_profile": reports.squad_profile_query,
    "squad_roster_outer": reports.squad_roster_outer_query,
    "competition_summary": reports.competition_summary_query,
    "first_seen_players": reports.first_seen_players_query,
    "changed_players_between_fetches": reports.changed_players_between_fetches_query,
    "landing_inventory": quality.landing_inventory_query,
    "late_landing_report": quality.late_landing_report_query,
    "validate_standings": quality.validate_standings_query,
    "reject_null_keys": quality.reject_null_keys_query,
    "invalid_dates_report": quality.invalid_dates_report_query,
    "club_name_variants": quality.club_name_variants_query,
    "scorer_squad_reconciliation": quality.scorer_squad_reconciliation_query,
    "scorer_club_name_key": quality.scorer_club_name_key_query,
    "stream_latest_standings": streaming.stream_latest_standings,
    "stream_scorer_upsert": streaming.stream_scorer_upsert,
    "stream_manager_changes": streaming.stream_manager_changes,
    "cluster_dim_players": pipeline.cluster_dim_players,
    "apply_attribute_overrides": pipeline.apply_attribute_overrides,
    "ingest_manifest": pipeline.ingest_manifest,
    "feed_gaps": quality.feed_gaps_query,
    "fact_matches": matches.fact_matches_query,
    "club_head_to_head": matches.club_head_to_head_query,
    "club_match_form": matches.club_match_form_query,
    "reconcile_standings_with_matches": matches.reconcile_standings_with_matches_query,
}
ORDERED = {"scorer_leaderboard"}


@pytest.fixture(scope="module")
def con(tiny):
    return reference.duck(tiny)


@pytest.fixture(scope="module")
def odd_con(odd):
    return reference.duck(odd)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, tiny, con, name):
    reference.compare(QUERIES[name](spark, tiny), con, reference_sql.QUERIES[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["silver_managers", "silver_players", "silver_standings", "dim_managers_scd2",
                                  "competition_summary", "goals_by_section", "reject_null_keys",
                                  "scorer_squad_reconciliation", "manager_spell_record",
                                  "player_consistency", "club_form_28_days", "scoring_intensity",
                                  "standing_movement", "manager_changes", "player_transfers", "validate_standings", "feed_gaps", "league_table_as_of",
                                  "points_gap_to_leader", "season_final_table", "fact_matches", "club_head_to_head", "club_match_form",
                                  "reconcile_standings_with_matches"])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name):
    reference.compare(QUERIES[name](spark, odd), odd_con, reference_sql.QUERIES[name])


def test_weekly_run_counts_match_and_rerun_is_idempotent(spark, tiny, con, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = pipeline.weekly_batch_run(spark, tiny, warehouse)
    reference.compare(first, con, reference_sql.TABLE_ROW_COUNTS)
    before = pipeline.Warehouse(spark, warehouse).read("dim_players_scd2").orderBy("player_sk").collect()
    second = pipeline.weekly_batch_run(spark, tiny, warehouse)
    assert sorted(first.collect()) == sorted(second.collect())
    latest = pipeline.Warehouse(spark, warehouse).read("dim_players_scd2").orderBy("player_sk").collect()
    assert before == latest
    assert spark.sql("SELECT count(*) FROM league_standing").first()[0] > 0
