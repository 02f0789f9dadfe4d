"""Strengths against their defining equations, and chances against all possible results."""

from __future__ import annotations

import datetime as dt
from itertools import product
from math import exp, factorial

import pytest

from pitchline.plans import outlook
from pitchline.plans.gold import Gold
from pitchline.plans.matches import fact_matches
from pitchline.sources import read_table

MATCH = ("competition_id long, season_id long, status string, kickoff_at timestamp, home_club_id long, away_club_id long, "
         "home_goals long, away_goals long")
TABLE = ("competition_id long, season_id long, file_path string, ingestion_ts timestamp, club_id long, points long, "
         "goal_difference long, total_goals_scored long")
NOW = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strengths_solve_their_equations(spark, data_root, folder):
    matches = fact_matches(read_table(spark, f"{data_root}/{folder}", "match_docs")).persist()
    found = {}
    for r in outlook.club_strengths(matches).collect():
        found.setdefault((r.competition_id, r.season_id), {})[r.club_id] = r
    played = {}
    for m in matches.collect():
        if m.status == "FINISHED" and None not in (m.home_goals, m.away_goals) and min(m.home_goals, m.away_goals) >= 0:
            played.setdefault((m.competition_id, m.season_id), []).append(m)
    matches.unpersist()
    assert found.keys() == played.keys() and found
    for season, games in played.items():
        clubs = found[season]
        assert clubs.keys() == {c for m in games for c in (m.home_club_id, m.away_club_id)}
        attack, defence, count = (dict.fromkeys(clubs, x) for x in (1.0, 1.0, 0))
        at_home = on_tour = 0
        for m in games:
            home, away = clubs[m.home_club_id], clubs[m.away_club_id]
            more = m.home_goals - home.home_rate * home.attack * away.defence
            less = m.away_goals - home.away_rate * away.attack * home.defence
            at_home, on_tour = at_home + more, on_tour + less
            for club, scored, conceded in ((m.home_club_id, more, less), (m.away_club_id, less, more)):
                attack[club] += scored
                defence[club] += conceded
                count[club] += 1
        assert (at_home, on_tour) == pytest.approx((0, 0), abs=1e-4)
        for club, row in clubs.items():
            assert (row.attack, row.defence, row.matches) == pytest.approx((attack[club], defence[club], count[club]), abs=1e-4)


def test_chances_match_all_possible_results(spark):
    """A made-up season of three clubs with three matches left; club 4's season has no result yet."""
    game = lambda home, away, a, b, day=1, status="FINISHED": (1, None, status, dt.datetime(2025, 2, day), home, away, a, b)
    games = [game(1, 2, 2, 1), game(2, 1, 0, 0), game(3, 1, 1, 3), game(1, 3, None, None, 9, "TIMED"),
             (1, None, "FINISHED", NOW, 3, 2, 4, 0), (1, 7, "FINISHED", dt.datetime(2025, 2, 1), 2, 3, 1, 1)]
    table = [(1, None, "new", NOW, 1, 7, 3, 5), (1, None, "new", NOW, 2, 4, None, 1), (1, None, "new", NOW, 3, 4, -2, 1),
             (1, None, "old", dt.datetime(2025, 1, 1), 9, 0, 0, 0), (2, 5, "other", NOW, 4, 0, 0, 0)]
    matches = spark.createDataFrame(games, MATCH)
    found = outlook.season_outlook(spark.createDataFrame(table, TABLE), matches).collect()
    rated = {r.club_id: r for r in outlook.club_strengths(matches.where("season_id is null")).collect()}
    likely = lambda mean, goals: exp(-mean) * mean**goals / factorial(goals)
    fixtures = [(1, 3), (3, 2), (2, 3)]
    results = []
    for home, away in fixtures:
        a, b = rated[home], rated[away]
        ends = {}
        for x, y in product(range(12), repeat=2):
            p = likely(a.home_rate * a.attack * b.defence, x) * likely(a.away_rate * b.attack * a.defence, y)
            if p > 1e-4:
                ends[x, y] = p
        results.append(ends)
    want = dict.fromkeys(product((1, 2, 3), repeat=2), 0.0)
    for scores in product(*results):
        rows = {1: [7, 3, 5], 2: [4, 0, 1], 3: [4, -2, 1]}
        p = 1.0
        for (home, away), (x, y), ends in zip(fixtures, scores, results):
            p *= ends[x, y]
            for club, own, other in ((home, x, y), (away, y, x)):
                rows[club] = [rows[club][0] + (3 if own > other else own == other), rows[club][1] + own - other, rows[club][2] + own]
        for place, club in enumerate(sorted(rows, key=lambda c: ([-v for v in rows[c]], c)), 1):
            want[club, place] += p
    assert {(r.competition_id, r.season_id) for r in found} == {(1, None)}
    assert {(r.club_id, r.final_position): r.chance for r in found} == pytest.approx(want, abs=0.02)


def test_chances_sum_to_one(spark, tiny):
    found = outlook.season_outlook_query(spark, tiny).collect()
    assert found
    sums = {}
    for r in found:
        for key in ((r.competition_id, "club", r.club_id), (r.competition_id, "position", r.final_position)):
            sums[key] = sums.get(key, 0) + r.chance
    assert list(sums.values()) == pytest.approx([1] * len(sums))
    latest = Gold(spark, tiny).silver_standings().groupBy("competition_id").count().count()
    assert len({r.competition_id for r in found}) <= latest
