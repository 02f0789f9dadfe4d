"""Shares of top scorers and changes of manager, compared with plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest

from pitchline.plans import trends
from pitchline.plans.gold import Gold


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def gold(request, spark, data_root):
    return Gold(spark, f"{data_root}/{request.param}")


def ratio(a, b, times=1):
    if a is None or not b:
        return None
    return float((Decimal(times * a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def minus(a, b):
    return None if a is None or b is None else a - b


def test_scorer_share_trend(gold):
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    key = lambda r: (r.club_id, r.competition_id, r.season_id)
    standings = {}
    for r in gold.silver_standings().collect():
        standings.setdefault(key(r), []).append(r)
    top = {}
    for r in gold.silver_scorers().where("club_id is not null and goals is not null").collect():
        best = top.get((r.file_path, r.club_id))
        if best is None or (-r.goals, r.player_id) < (-best.goals, best.player_id):
            top[r.file_path, r.club_id] = r
    want, past = {}, {}
    for r in sorted(top.values(), key=lambda r: (r.ingestion_ts, r.file_path)):
        near = sorted(standings.get(key(r), []), key=lambda s: s.file_path, reverse=True)
        near = min(near, key=lambda s: (abs(s.ingestion_ts - r.ingestion_ts), s.ingestion_ts), default=None)
        goals = near and near.total_goals_scored
        share = ratio(r.goals, goals, 100)
        earlier = [s for week, s in past.setdefault(key(r), []) if week < monday(r.ingestion_ts)]
        want[r.file_path, r.club_id] = (r.player_id, r.goals, goals, share, minus(share, earlier[-1]) if earlier else None)
        past[key(r)].append((monday(r.ingestion_ts), share))
    found = trends.scorer_share_trend(gold.silver_scorers(), gold.silver_standings()).collect()
    assert len(found) == len(want) > 0
    assert {(r.file_path, r.club_id): tuple(r)[5:] for r in found} == want


def test_manager_bounce(gold, spark):
    fact, managers = gold.fact_standings().persist(), gold.dim_managers().persist()
    name = {r.manager_sk: r.manager_id for r in managers.collect()}
    rows = [r for r in fact.collect() if r.manager_sk is not None]
    season = lambda r: (r.club_id, r.season_id is None, r.season_id or 0)
    want = {}
    for _, snaps in groupby(sorted(rows, key=lambda r: (*season(r), r.ingestion_ts, r.file_path)), season):
        snaps = list(snaps)
        ids = [name[r.manager_sk] for r in snaps]
        total = lambda i, c: getattr(snaps[i], c) if i >= 0 else 0
        for i in range(1, len(snaps)):
            if ids[i] != ids[i - 1]:
                end = i
                while end + 1 < min(i + 5, len(snaps)) and ids[end + 1] == ids[i]:
                    end += 1
                before, after = (ratio(minus(total(b, "points"), total(a, "points")),
                                       minus(total(b, "total_games_played"), total(a, "total_games_played")))
                                 for a, b in ((i - 6, i - 1), (i - 1, end)))
                want[snaps[i].club_id, snaps[i].file_path] = (ids[i - 1], ids[i], before, after, minus(after, before))
    found = trends.manager_bounce(fact, managers).collect()
    assert {(r.club_id, r.file_path): tuple(r)[4:] for r in found} == want and len(found) == len(want)
    fact.unpersist(), managers.unpersist()
