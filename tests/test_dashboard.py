"""Weekly sheets, compared with plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pitchline.plans.dashboard import weekly_dashboard
from pitchline.plans.gold import Gold


def ratio(a, b, times=1):
    return float((Decimal(times * a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if a is not None and b else None


def last_files(rows, key):
    """The rows of the last file of each key."""
    last = {}
    for r in rows:
        last[key(r)] = max(last.get(key(r), (r.ingestion_ts, r.file_path)), (r.ingestion_ts, r.file_path))
    return [r for r in rows if last[key(r)][1] == r.file_path]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_dashboard(spark, data_root, folder):
    gold = Gold(spark, f"{data_root}/{folder}")
    managers = gold.dim_managers().persist()
    week = lambda r: r.ingestion_ts.date() - dt.timedelta(days=r.ingestion_ts.weekday())
    top = {}
    for r in last_files(gold.silver_scorers().collect(), lambda r: (r.competition_id, r.season_id, week(r))):
        if r.club_id is not None and r.goals is not None:
            key = (r.competition_id, r.season_id, week(r), r.club_id)
            top[key] = min(top.get(key, (-r.goals, r.player_id)), (-r.goals, r.player_id))
    versions = {}
    for m in managers.collect():
        versions.setdefault(m.club_id, []).append(m)
    tables = {}
    for r in last_files(gold.silver_standings().collect(), lambda r: (r.competition_id, week(r))):
        tables.setdefault((week(r), r.competition_id), []).append(r)
    low = -10**9
    strength = lambda r: tuple(low if v is None else v for v in (r.points, r.goal_difference, r.total_goals_scored))
    want, before = {}, {}
    for (monday, competition), rows in sorted(tables.items()):
        for r in rows:
            rank = 1 + sum(strength(o) > strength(r) for o in rows)
            season = (competition, r.season_id, r.club_id)
            gained = before[season] - rank if season in before else None
            before[season] = rank
            valid = [m for m in versions.get(r.club_id, []) if m.valid_from <= r.ingestion_ts
                     and (m.valid_to is None or r.ingestion_ts < m.valid_to)]
            manager = max(valid, key=lambda m: m.manager_sk).manager_id if valid else None
            goals, player = top.get((competition, r.season_id, monday, r.club_id), (None, None))
            want[competition, monday, r.club_id] = (
                r.season_id, r.points, rank, gained, manager, ratio(r.won, r.total_games_played, 100),
                ratio(r.total_goals_scored, r.total_games_played), player, None if goals is None else -goals)
    found = weekly_dashboard(gold.silver_standings(), managers, gold.silver_scorers()).collect()
    managers.unpersist()
    assert len(found) == len(want) > 0
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want
