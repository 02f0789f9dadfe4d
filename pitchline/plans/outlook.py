"""Strength of clubs from match results, and the chances of every final league position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.plans.gold import Gold, latest_file_per
from pitchline.plans.matches import fact_matches
from pitchline.session import ensure_utc
from pitchline.sources import read_table

SEASONS_AT_ONCE = 1000
TABLE = ["points", "goal_difference", "total_goals_scored"]


def _same_season(left: DataFrame, right: DataFrame) -> Column:
    """NULL is a season of its own."""
    return (left["competition_id"] == right["competition_id"]) & left["season_id"].eqNullSafe(right["season_id"])


def strengths(home: np.ndarray, away: np.ndarray, matches: np.ndarray, home_goals: np.ndarray,
              away_goals: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Attack and defence of clubs 0, 1, ... and the goal rates at home and away.

    Expected goals are rate x attack x the opponent's defence.  Each strength in turn is set to
    what the others imply, until nothing moves.  One goal and one expected goal are added to
    every club, which keeps clubs with few matches near 1.
    """
    clubs = int(max(home.max(), away.max())) + 1
    total = lambda club, values: np.bincount(club, values, clubs)
    scored = total(home, home_goals) + total(away, away_goals)
    conceded = total(home, away_goals) + total(away, home_goals)
    attack = defence = np.ones(clubs)
    while True:
        before = np.r_[attack, defence]
        at_home = home_goals.sum() / (matches * attack[home] * defence[away]).sum()
        on_tour = away_goals.sum() / (matches * attack[away] * defence[home]).sum()
        attack = (1 + scored) / (1 + total(home, at_home * matches * defence[away]) + total(away, on_tour * matches * defence[home]))
        attack = attack / attack.mean()  # as in the solution; without this, all clubs would drift there together
        defence = (1 + conceded) / (1 + total(away, at_home * matches * attack[home]) + total(home, on_tour * matches * attack[away]))
        defence = defence / defence.mean()
        if np.abs(np.r_[attack, defence] - before).max() < 1e-9:
            return attack, defence, at_home, on_tour


def club_strengths(matches: DataFrame) -> DataFrame:
    """How well each club attacks and defends in a season, given its opponents and where it played.

    Both average 1 over a season's clubs; a low defence is a good one.  Results are added up for
    each pair of clubs first, so a season comes to its task as one row per fixture.
    """
    known = matches.where("status = 'FINISHED' and home_goals >= 0 and away_goals >= 0")
    fixtures = known.groupBy("competition_id", "season_id", "home_club_id", "away_club_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals"))

    def fit(season: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that sums don't depend on the order in which rows arrive.
        season = season.sort_values(["home_club_id", "away_club_id"])
        clubs, numbers = np.unique(season[["home_club_id", "away_club_id"]].to_numpy(), return_inverse=True)
        home, away = numbers.reshape(-1, 2).T
        counts = season["matches"].to_numpy()
        attack, defence, at_home, on_tour = strengths(
            home, away, counts, season["home_goals"].to_numpy(), season["away_goals"].to_numpy())
        return pd.DataFrame({
            "competition_id": season["competition_id"].iloc[0], "season_id": pd.array([season["season_id"].iloc[0]] * len(clubs), "Int64"),
            "club_id": clubs, "matches": np.bincount(np.r_[home, away], np.r_[counts, counts]).astype(np.int64),
            "attack": attack, "defence": defence, "home_rate": at_home, "away_rate": on_tour})

    return fixtures.groupBy("competition_id", "season_id").applyInPandas(
        fit, "competition_id long, season_id long, club_id long, matches long, attack double, defence double, "
             "home_rate double, away_rate double")


def final_positions(table: np.ndarray, home: np.ndarray, away: np.ndarray, home_mean: np.ndarray, away_mean: np.ndarray,
                    seasons: int, random: np.random.Generator) -> np.ndarray:
    """How often each club (row) ends in each position (column) if the season is played out.

    ``table`` has points, goal difference and goals of each club, clubs in the order that
    decides full ties.
    """
    clubs = len(table)
    ours, theirs = random.poisson(home_mean, (seasons, len(home))), random.poisson(away_mean, (seasons, len(away)))
    of = lambda club: np.equal.outer(club, np.arange(clubs)).astype(float)
    at_home, on_tour = of(home), of(away)
    draw = ours == theirs
    points = (3 * (ours > theirs) + draw) @ at_home + (3 * (ours < theirs) + draw) @ on_tour + table[:, 0]
    difference = (ours - theirs) @ (at_home - on_tour) + table[:, 1]
    goals = ours @ at_home + theirs @ on_tour + table[:, 2]
    order = np.lexsort((-goals, -difference, -points), axis=-1)  # stable: full ties stay in the given order
    return np.stack([np.bincount(place, minlength=clubs) for place in order.T], axis=1)


def season_outlook(standings: DataFrame, matches: DataFrame, seasons: int = 20_000) -> DataFrame:
    """Chance of every final position for every club of each competition's latest table.

    The matches still to play are drawn ``seasons`` times from the strengths of the clubs; the
    standard error of a chance is at most 0.5 / sqrt(``seasons``).  The draws of one competition
    are spread over tasks and their counts added up.  Seeds follow from the competition, so equal
    tables give equal chances.  Competitions without a known result in the season are left out.
    """
    latest = latest_file_per(standings, ["competition_id"])
    table = standings.join(latest, ["competition_id", "file_path"], "left_semi")
    rated = club_strengths(matches)
    rates = rated.groupBy("competition_id", "season_id").agg(
        F.first("home_rate").alias("home_rate"), F.first("away_rate").alias("away_rate"),
        F.map_from_entries(F.collect_list(F.struct("club_id", F.struct("attack", "defence")))).alias("strengths"))
    club = F.struct("club_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in TABLE])
    leagues = table.groupBy("competition_id", "season_id").agg(
        F.max("ingestion_ts").alias("as_of"), F.sort_array(F.collect_list(club)).alias("clubs"))
    finished = matches.where("status = 'FINISHED' and kickoff_at is not null")
    done = (finished.join(leagues.select("competition_id", "season_id", "as_of"), _same_season(finished, leagues))
            .where("kickoff_at < as_of").groupBy(finished["competition_id"], finished["season_id"])
            .agg(F.collect_set(F.struct("home_club_id", "away_club_id")).alias("played")))
    open_leagues = leagues.join(rates, _same_season(leagues, rates)).join(done, _same_season(leagues, done), "left").select(
        leagues["competition_id"], leagues["season_id"], "home_rate", "away_rate",
        F.transform("clubs", lambda c: F.struct(
            c["club_id"].alias("club_id"), F.array(*[c[x] for x in TABLE]).alias("table"),
            F.coalesce(F.try_element_at("strengths", c["club_id"])["attack"], F.lit(1.0)).alias("attack"),
            F.coalesce(F.try_element_at("strengths", c["club_id"])["defence"], F.lit(1.0)).alias("defence"))).alias("clubs"),
        F.transform("played", lambda m: F.array(m["home_club_id"], m["away_club_id"])).alias("played"))
    parts = -(-seasons // SEASONS_AT_ONCE)
    draws = open_leagues.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts)))).repartition("competition_id", "part")

    def play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for league in batch.itertuples():
                ids = np.array([c["club_id"] for c in league.clubs])
                attack, defence = (np.array([c[x] for c in league.clubs]) for x in ("attack", "defence"))
                played = set() if league.played is None else {tuple(m) for m in league.played}
                left = [(i, j) for i, a in enumerate(ids) for j, b in enumerate(ids) if i != j and (a, b) not in played]
                home, away = np.array(left, int).reshape(-1, 2).T
                counts = final_positions(
                    np.array([c["table"] for c in league.clubs]), home, away, league.home_rate * attack[home] * defence[away],
                    league.away_rate * attack[away] * defence[home], SEASONS_AT_ONCE,
                    np.random.default_rng([abs(league.competition_id), league.part]))
                yield pd.DataFrame({
                    "competition_id": league.competition_id, "club_id": np.repeat(ids, len(ids)),
                    "final_position": np.tile(np.arange(1, len(ids) + 1), len(ids)), "n": counts.ravel()})

    counts = draws.drop("season_id").mapInPandas(play, "competition_id long, club_id long, final_position int, n long")
    chances = counts.groupBy("competition_id", "club_id", "final_position").agg(
        (F.sum("n") / (parts * SEASONS_AT_ONCE)).alias("chance"))
    return chances.join(leagues.select("competition_id", "season_id"), "competition_id").select(
        "competition_id", "season_id", "club_id", "final_position", "chance")


# -- queries over a folder of landed document tables --

def club_strengths_query(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence of every club and season."""
    ensure_utc(spark)
    return club_strengths(fact_matches(read_table(spark, root, "match_docs")))


def season_outlook_query(spark: SparkSession, root: str) -> DataFrame:
    """Chances of all final positions, from the latest tables and the matches still to play."""
    ensure_utc(spark)
    return season_outlook(Gold(spark, root).silver_standings(), fact_matches(read_table(spark, root, "match_docs")))
