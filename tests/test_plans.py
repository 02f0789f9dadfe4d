"""Physical plan checks: no Python in relational jobs, pruned scans, pushed filters,
and no unpartitioned window over entity-sized data."""

from __future__ import annotations

import re

import pytest

from pitchline.plans import bronze, gold, reports, silver, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    bronze.bronze_players, silver.silver_players, gold.dim_managers_scd2, gold.fact_standings_query,
    trends.standing_movement_query, reports.manager_spell_record_query,
])
def test_relational_jobs_run_no_python(spark, tiny, build):
    plan = _plan(build(spark, tiny))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_player_extraction_reads_only_needed_nested_fields(spark, tiny):
    plan = _plan(bronze.bronze_players(spark, tiny))
    schema = re.search(r"ReadSchema: (struct<.*?>)(,|\n|$)", plan)
    text = schema.group(1) if schema else plan
    assert "crest" not in text and "address" not in text and "coach" not in text


def test_as_of_filter_reaches_the_scan_side(spark, tiny):
    scans = re.findall(r"PushedFilters: \[(.*?)\]", _plan(reports.league_table_as_of_query(spark, tiny)))
    assert scans and all("LessThanOrEqual(fetched_at" in pushed for pushed in scans)


def test_windows_over_entities_are_partitioned(spark, tiny):
    for build in (gold.dim_players_scd2, trends.scoring_intensity_query, reports.player_transfers_query):
        plan = _plan(build(spark, tiny))
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition" in line:
                spec = line.split("windowspecdefinition(", 1)[1]
                # An entity window names its partition keys before the ordering.
                assert not spec.startswith(("ingestion_ts", "valid_from")), line
