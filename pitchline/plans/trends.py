"""Week-by-week trend tables over standings and scorer snapshot history.

All of them compare a row with the same entity's previous snapshot in
``(ingestion_ts, file_path)`` order (see :func:`~pitchline.operators.with_neighbours`).
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import percent, ratio_2dp
from pitchline.operators import latest_per_key, with_nearest_mark, with_neighbours
from pitchline.plans.gold import Gold

ORDER = ["ingestion_ts", "file_path"]


def standing_movement(standings: DataFrame) -> DataFrame:
    """Rank per snapshot (points, goal difference, goals scored) and places gained since
    the club's previous snapshot of the season."""
    per_file = Window.partitionBy("file_path").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("total_goals_scored").desc())
    ranked = standings.withColumn("rank", F.rank().over(per_file).cast("int"))
    nb = with_neighbours(ranked, ["club_id", "season_id"], ORDER, previous=["rank"])
    return nb.select(
        "file_path", "ingestion_ts", "competition_id", "season_id", "club_id", "points", "rank",
        F.col("prev_rank").cast("int").alias("previous_rank"),
    ).withColumn("places_gained", (F.col("previous_rank") - F.col("rank")).cast("int"))


def manager_win_trend(fact: DataFrame, managers: DataFrame) -> DataFrame:
    """Club win rate at each snapshot under the manager in post, and its change."""
    rows = fact.where(F.col("manager_sk").isNotNull()).join(
        managers.select("manager_sk", "manager_id"), "manager_sk")
    rate = percent(F.col("won"), F.col("total_games_played"))
    rated = rows.select("manager_sk", "manager_id", "club_id", "season_id", "file_path", "ingestion_ts",
                        rate.alias("win_rate_percent"))
    nb = with_neighbours(rated, ["manager_sk", "season_id"], ORDER, previous=["win_rate_percent"])
    return nb.select(*rated.columns,
                     (F.col("win_rate_percent") - F.col("prev_win_rate_percent")).alias("win_rate_change"))


def player_consistency(scorers: DataFrame) -> DataFrame:
    """Share of a season's scorer snapshots in which a player's goals plus assists rose."""
    snapshots = scorers.groupBy("competition_id", "season_id").agg(
        F.countDistinct("file_path").alias("snapshots"))
    contribution = F.coalesce(F.col("goals"), F.lit(0)) + F.coalesce(F.col("assists"), F.lit(0))
    rows = scorers.select("competition_id", "season_id", "player_id", *ORDER, contribution.alias("c"))
    nb = with_neighbours(rows, ["competition_id", "season_id", "player_id"], ORDER, previous=["c"])
    rises = nb.withColumn("_rose", (F.col("c") > F.coalesce(F.col("prev_c"), F.lit(0))).cast("int"))
    per_player = rises.groupBy("competition_id", "season_id", "player_id").agg(
        F.count(F.lit(1)).alias("appearances"), F.sum("_rose").cast("bigint").alias("rises"))
    snapshots = snapshots.select(F.col("competition_id").alias("_competition"), F.col("season_id").alias("_season"), "snapshots")
    same = F.col("competition_id").eqNullSafe(F.col("_competition")) & F.col("season_id").eqNullSafe(F.col("_season"))
    return per_player.join(snapshots, same).select(
        "competition_id", "season_id", "player_id", "appearances", "rises", "snapshots",
        (F.col("rises") / F.col("snapshots")).alias("consistency"))


def scoring_intensity(standings: DataFrame) -> DataFrame:
    """Goals per game season to date and since the club's previous snapshot."""
    nb = with_neighbours(standings, ["club_id", "season_id"], ORDER,
                         previous=["total_goals_scored", "total_games_played"])
    # Before the first snapshot both counts are 0; a NULL in a real snapshot stays unknown.
    goals_since, games_since = (F.col(c) - F.when(F.col("_first"), 0).otherwise(F.col(f"prev_{c}"))
                                for c in ("total_goals_scored", "total_games_played"))
    return nb.select(
        "file_path", "club_id", "season_id", "ingestion_ts",
        ratio_2dp(F.col("total_goals_scored"), F.col("total_games_played")).alias("goals_per_game"),
        goals_since.alias("goals_since_previous"), games_since.alias("games_since_previous"),
    ).withColumn("recent_goals_per_game", ratio_2dp(F.col("goals_since_previous"), F.col("games_since_previous")))


def scorer_share_trend(scorers: DataFrame, standings: DataFrame) -> DataFrame:
    """Share of a club's goals that its top scorer has at every scorer snapshot, and its change
    since the last snapshot of an earlier week.

    The club's goals come from its standings row that was fetched nearest in time, before or
    after.  Both neighbours are found by sorting the two feeds together.
    """
    top = latest_per_key(scorers.where("club_id is not null and goals is not null"), ["file_path", "club_id"],
                         [F.col("goals").desc(), F.col("player_id")])
    rows = top.select("file_path", "club_id", "ingestion_ts", "competition_id", "season_id",
                      F.col("player_id").alias("top_scorer_id"), F.col("goals").alias("top_scorer_goals"))
    keys, time = ["club_id", "competition_id", "season_id"], "ingestion_ts"
    goals = standings.select(*keys, time, "file_path", F.col("total_goals_scored").alias("club_goals"))
    both = with_nearest_mark(with_nearest_mark(rows, goals, keys, time, "_before"), goals, keys, time, "_after", later=True)
    micros = lambda c: F.unix_micros(F.col(c))
    after = F.col("_before").isNull() | (micros(f"_after.{time}") - micros(time) < micros(time) - micros(f"_before.{time}"))
    shared = both.withColumn("club_goals", F.when(after, F.col("_after.club_goals")).otherwise(F.col("_before.club_goals")))
    shared = shared.withColumn("share_percent", percent(F.col("top_scorer_goals"), F.col("club_goals"))).drop("_before", "_after")
    # A snapshot can be compared with from the Monday after it.
    week = F.date_trunc("week", time)
    marks = shared.select(*keys, (week + F.expr("interval 7 days")).alias("_week"), time, "file_path", "share_percent")
    trend = with_nearest_mark(shared.withColumn("_week", week), marks, keys, "_week", "_earlier")
    return trend.select("file_path", "club_id", time, "competition_id", "season_id", "top_scorer_id", "top_scorer_goals", "club_goals",
                        "share_percent", (F.col("share_percent") - F.col("_earlier.share_percent")).alias("share_change"))


def manager_bounce(fact: DataFrame, managers: DataFrame, length: int = 5) -> DataFrame:
    """Points per game around every change of manager: the new manager's first ``length``
    snapshots against as many before the change, within a club's season.

    Snapshots without a manager are skipped.  Windows are shorter where there are fewer
    snapshots, and totals count from 0 before a season's first one.
    """
    rows = fact.where("manager_sk is not null").join(managers.select("manager_sk", "manager_id"), "manager_sk")
    season = Window.partitionBy("club_id", "season_id").orderBy(*ORDER)
    totals = F.struct("points", F.col("total_games_played").alias("games"))
    none = F.struct(F.lit(0).cast("long").alias("points"), F.lit(0).cast("long").alias("games"))
    previous = F.lag("manager_id").over(season)
    seen = rows.select("club_id", "season_id", *ORDER, "manager_id", previous.alias("previous"), totals.alias("_now"),
                       F.lag(totals).over(season).alias("_last"),
                       F.coalesce(F.lag(totals, length + 1).over(season), none).alias("_start"))
    seen = seen.withColumn("_changed", F.col("previous").isNotNull() & (F.col("previous") != F.col("manager_id")))
    spells = seen.withColumn("_spell", F.count(F.when(F.col("_changed"), 1)).over(season))
    first = Window.partitionBy("club_id", "season_id", "_spell").orderBy(*ORDER).rowsBetween(0, length - 1)
    ended = spells.withColumn("_end", F.last("_now").over(first)).where("_changed")
    rate = lambda end, start: ratio_2dp(F.col(f"{end}.points") - F.col(f"{start}.points"), F.col(f"{end}.games") - F.col(f"{start}.games"))
    return ended.select(
        "club_id", "file_path", "season_id", F.col("ingestion_ts").alias("changed_at"), F.col("previous").alias("previous_manager_id"),
        F.col("manager_id").alias("new_manager_id"), rate("_last", "_start").alias("ppg_before"), rate("_end", "_last").alias("ppg_after"),
    ).withColumn("bounce", F.col("ppg_after") - F.col("ppg_before"))


def phases(games: list[int], points: list[int], penalty: int | str) -> list[int]:
    """Starts of the phases into which a season's weeks fall.

    The split makes the sum of (points² / games - ``penalty``) over all phases greatest, which
    is where the points rates within phases vary least.  Of equal splits the one with fewer
    phases counts, then the one whose first different phase starts earlier.
    """
    n, cost = len(games), Fraction(penalty)
    best: list[tuple] = [(Fraction(0), 0, n)] * (n + 1)  # value, minus the number of phases, end of the first one
    for start in range(n - 1, -1, -1):
        g = p = 0
        found = None
        for end in range(start + 1, n + 1):
            g, p = g + games[end - 1], p + points[end - 1]
            value = (Fraction(p * p, g) - cost + best[end][0], best[end][1] - 1)
            if found is None or value > found[:2]:
                found = (*value, end)
        best[start] = found
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def season_trajectory(standings: DataFrame, penalty: int | str = 6) -> DataFrame:
    """Each club's points rate over a season, smoothed into phases, with its turning points.

    Every week with new games counts once, with its last snapshot.  A club's season is then a
    few dozen rows, whose phases are found together.  A higher ``penalty`` gives fewer phases.
    """
    week = F.to_date(F.date_trunc("week", "ingestion_ts"))
    known = standings.where("points is not null and total_games_played is not null").withColumn("week_start", week)
    weekly = latest_per_key(known, ["club_id", "season_id", "week_start"], ORDER)
    before = Window.partitionBy("club_id", "season_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    kept = (weekly.withColumn("_most", F.coalesce(F.max("total_games_played").over(before), F.lit(0)))
            .where("total_games_played > greatest(_most, 0)").select("club_id", "season_id", "week_start", "total_games_played", "points"))

    def split(season: pd.DataFrame) -> pd.DataFrame:
        season = season.sort_values("week_start").reset_index(drop=True)
        out = season[["club_id", "season_id", "week_start"]].astype({"season_id": "Int64"})
        out["games"] = season["total_games_played"].diff().fillna(season["total_games_played"]).astype("int64")
        out["points_gained"] = season["points"].diff().fillna(season["points"]).astype("int64")
        starts = phases(out["games"].tolist(), out["points_gained"].tolist(), penalty)
        phase = pd.Series(0, out.index)
        phase[starts[1:]] = 1
        sums = out.groupby(phase.cumsum())[["points_gained", "games"]].sum()
        rates = (sums["points_gained"] / sums["games"]).tolist()
        out["smoothed_rate"] = [rates[i] for i in phase.cumsum()]
        out["turn"] = None
        for i, start in enumerate(starts[1:], 1):
            out.loc[start, "turn"] = "up" if rates[i] > rates[i - 1] else "down" if rates[i] < rates[i - 1] else None
        return out

    return kept.groupBy("club_id", "season_id").applyInPandas(
        split, "club_id long, season_id long, week_start date, games long, points_gained long, smoothed_rate double, turn string")


# -- queries over a folder of landed document tables --

def standing_movement_query(spark: SparkSession, root: str) -> DataFrame:
    """Places gained or lost between consecutive standings snapshots."""
    return standing_movement(Gold(spark, root).silver_standings())


def manager_win_trend_query(spark: SparkSession, root: str) -> DataFrame:
    """Win rate trend per manager version and season."""
    g = Gold(spark, root)
    return manager_win_trend(g.fact_standings(), g.dim_managers())


def player_consistency_query(spark: SparkSession, root: str) -> DataFrame:
    """Scoring consistency per player and season."""
    return player_consistency(Gold(spark, root).silver_scorers())


def scoring_intensity_query(spark: SparkSession, root: str) -> DataFrame:
    """Goals per game, season to date and recent, for every club snapshot."""
    return scoring_intensity(Gold(spark, root).silver_standings())


def scorer_share_trend_query(spark: SparkSession, root: str) -> DataFrame:
    """Top scorers' shares of their clubs' goals at every scorer snapshot."""
    g = Gold(spark, root)
    return scorer_share_trend(g.silver_scorers(), g.silver_standings())


def manager_bounce_query(spark: SparkSession, root: str) -> DataFrame:
    """Points per game before and after every change of manager."""
    g = Gold(spark, root)
    return manager_bounce(g.fact_standings(), g.dim_managers())


def club_season_trajectory_query(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed weekly points rates of every club and season, with turning points."""
    return season_trajectory(Gold(spark, root).silver_standings())
