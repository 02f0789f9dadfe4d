"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitchline.plans import reports
from pitchline.sources import read_feed


def test_distinct_players_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    est = dict(reports.approx_distinct_players_query(spark, root).collect())
    squads = read_feed(spark, root, "teams", ["teams.squad.id"]).select(
        "competition_id", F.explode("teams").alias("t")).select("competition_id", F.explode("t.squad.id").alias("p"))
    exact = dict(squads.where("p IS NOT NULL").groupBy("competition_id").agg(F.countDistinct("p")).collect())
    assert set(est) == set(exact)
    for comp, n in exact.items():
        assert abs(est[comp] - n) <= (1 if n < 20 else 0.05 * n), comp


def test_goal_quantiles_within_one_percent_of_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r["season_year"]: r for r in reports.approx_goal_quantiles_query(spark, root).collect()}
    docs = read_feed(spark, root, "scorers", ["filters.season", "season.id", "scorers.goals"]).toPandas()
    docs = docs.drop_duplicates("file_path")
    docs["season_id"] = docs["season"].map(lambda s: s["id"] if s is not None else None)
    latest = docs.sort_values(["fetched_at", "file_path"]).groupby(["competition_id", "season_id"], dropna=False).tail(1)
    by_year: dict = {}
    for _, row in latest.iterrows():
        year = int(row["filters"]["season"]) if row["filters"] and str(row["filters"]["season"]).strip().isdigit() else None
        goals = [s["goals"] for s in (row["scorers"] if row["scorers"] is not None else []) if s["goals"] is not None]
        by_year.setdefault(year, []).extend(goals)
    for year, goals in by_year.items():
        if not goals:
            continue
        r, goals = got[year], sorted(goals)
        n = len(goals)
        assert r["scorers"] == n
        for q, value in ((0.5, r["goals_p50"]), (0.9, r["goals_p90"])):
            lo, hi = goals.index(value), n - 1 - goals[::-1].index(value)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
