"""Phases of a season, compared with all splits and with a plain reading of the snapshots."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from pitchline.plans.gold import Gold
from pitchline.plans.trends import phases, season_trajectory


def best_split(games, points, penalty):
    n = len(games)
    splits = [[0, *cut] for k in range(n) for cut in combinations(range(1, n), k)]

    def value(starts):
        return sum(Fraction(sum(points[a:b]) ** 2, sum(games[a:b])) - penalty for a, b in zip(starts, [*starts[1:], n]))

    return min(splits, key=lambda s: (-value(s), len(s), s))


def test_phases_match_the_best_of_all_splits():
    random.seed(3)
    for penalty in (0, 2, 6):
        for _ in range(60):
            games = [random.randint(1, 3) for _ in range(random.randint(1, 8))]
            points = [random.randint(-3, 3 * g) for g in games]
            assert phases(games, points, penalty) == best_split(games, points, penalty)


def test_weeks_of_the_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        silver = Gold(spark, f"{data_root}/{folder}").silver_standings().persist()
        last = {}
        for r in sorted(silver.collect(), key=lambda r: (r.ingestion_ts, r.file_path)):
            if r.points is not None and r.total_games_played is not None:
                monday = r.ingestion_ts.date() - dt.timedelta(days=r.ingestion_ts.weekday())
                last.setdefault((r.club_id, r.season_id), {})[monday] = r
        want = {}
        for key, weeks in last.items():
            games = points = 0
            for monday, r in sorted(weeks.items()):
                if r.total_games_played > games:
                    want[*key, monday] = (r.total_games_played - games, r.points - points)
                    games, points = r.total_games_played, r.points
        found = season_trajectory(silver).collect()
        assert {(r.club_id, r.season_id, r.week_start): (r.games, r.points_gained) for r in found} == want
        assert len(found) == len(want) and {r.turn for r in found} <= {None, "up", "down"}
        silver.unpersist()
