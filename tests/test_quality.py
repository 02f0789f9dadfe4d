"""Data-quality jobs on built landing rows, against brute-force statements."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitchline.plans import quality

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _landings(seed: int):
    # Made-up landing log: weekly fetches, some landing days late, a repeated landing,
    # a file whose landing time precedes its fetch time, and equal fetch times.
    rng = random.Random(seed)
    rows = []
    for comp in (1, 2):
        for week in range(30):
            fetched = T0 + dt.timedelta(days=7 * week, hours=comp)
            delay = dt.timedelta(days=rng.choice([0, 0, 0, 9, 16]), minutes=rng.randint(1, 50))
            rows.append((f"c{comp}/w{week}.json", comp, fetched, fetched + delay))
        rows.append((f"c{comp}/same.json", comp, T0 + dt.timedelta(days=70, hours=comp),
                     T0 + dt.timedelta(days=69)))
    rows.append(rows[3])
    return rows


def _brute(rows):
    files = {r[0]: r for r in rows}
    out = {}
    for f in files.values():
        n = sum(1 for g in files.values() if g[1] == f[1] and g[2] > f[2] and g[3] < f[3])
        if n:
            out[f[0]] = n
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_late_landing_report_counts_newer_files(spark, seed):
    rows = _landings(seed)
    df = spark.createDataFrame(rows, "file_path string, competition_id bigint, fetched_at timestamp, landed_at timestamp")
    got = {r["file_path"]: r["newer_files_before"] for r in quality.late_landing_report({"teams": df}).collect()}
    assert got and got == _brute(rows)


def test_validate_standings_rules(spark):
    rows = [("f", 0, 1, 10, 3, 1, 1, 5, 10, 10, 4, 6),     # consistent
            ("f", 0, 2, None, 3, 1, 1, 5, 10, 10, 4, 6),   # null team
            ("f", 0, 3, 11, 3, 1, 1, 6, 10, 9, 4, 6),      # games and goal difference
            ("f", 0, 4, 12, 3, 1, 1, 5, 7, 10, 4, None)]   # points deduction and null measure
    df = spark.createDataFrame(rows, "file_path string, table_index int, position bigint, team_id bigint, "
                                     "won bigint, draw bigint, lost bigint, played_games bigint, points bigint, "
                                     "goals_for bigint, goals_against bigint, goal_difference bigint")
    got = sorted((r["position"], r["rule"]) for r in quality.validate_standings(df).collect())
    assert got == [(2, "null_team_id"), (3, "games_mismatch"), (3, "goal_difference_mismatch"),
                   (4, "null_measure"), (4, "points_mismatch")]
