"""One weekly sheet per club, put together from standings, managers and scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import percent, ratio_2dp
from pitchline.operators import latest_per_key
from pitchline.plans.gold import Gold, latest_file_per, with_manager_in_post


def _with_week(rows: DataFrame) -> DataFrame:
    return rows.withColumn("week_start", F.to_date(F.date_trunc("week", "ingestion_ts")))


def weekly_tables(standings: DataFrame) -> DataFrame:
    """The last league table of every competition and week, with ranks and places gained since
    the club's previous weekly table of the season."""
    rows = _with_week(standings)
    last = latest_file_per(rows, ["competition_id", "week_start"])
    in_table = Window.partitionBy("file_path").orderBy(*[F.desc(c) for c in ("points", "goal_difference", "total_goals_scored")])
    season = Window.partitionBy("club_id", "competition_id", "season_id").orderBy("week_start")
    return rows.join(last.select("file_path"), "file_path", "left_semi").withColumn(
        "rank", F.rank().over(in_table)).withColumn("places_gained", F.lag("rank").over(season) - F.col("rank"))


def weekly_top_scorers(scorers: DataFrame) -> DataFrame:
    """Each club's top scorer in the last scorer list of every competition, season and week."""
    rows = _with_week(scorers)
    last = latest_file_per(rows, ["competition_id", "season_id", "week_start"])
    known = rows.join(last.select("file_path"), "file_path", "left_semi").where("club_id is not null and goals is not null")
    return latest_per_key(known, ["competition_id", "season_id", "week_start", "club_id"], [F.desc("goals"), F.asc("player_id")])


def weekly_dashboard(standings: DataFrame, managers: DataFrame, scorers: DataFrame) -> DataFrame:
    """One row per competition, week and club: rank and movement, the manager in post with the
    club's win rate, goals per game and the top scorer.

    Tables and scorer lists are cut down to the last ones of each week before anything else is
    joined with them.
    """
    sheet = with_manager_in_post(weekly_tables(standings), managers, "_post").withColumn("manager_sk", F.col("_post.manager_sk"))
    named = sheet.join(managers.select("manager_sk", "manager_id"), "manager_sk", "left")
    top = weekly_top_scorers(scorers).select(
        *[F.col(c).alias(f"_{c}") for c in ("competition_id", "season_id", "week_start", "club_id")],
        F.col("player_id").alias("top_scorer_id"), F.col("goals").alias("top_scorer_goals"))
    same = F.col("season_id").eqNullSafe(F.col("_season_id"))
    for key in ("competition_id", "week_start", "club_id"):
        same = same & (F.col(key) == F.col(f"_{key}"))
    return named.join(top, same, "left").select(
        "competition_id", "week_start", "club_id", "season_id", "points", "rank", "places_gained", "manager_id",
        percent(F.col("won"), F.col("total_games_played")).alias("win_rate_percent"),
        ratio_2dp(F.col("total_goals_scored"), F.col("total_games_played")).alias("goals_per_game"),
        "top_scorer_id", "top_scorer_goals")


def weekly_dashboard_query(spark: SparkSession, root: str) -> DataFrame:
    """The weekly sheets of all clubs in a folder of landed document tables."""
    g = Gold(spark, root)
    return weekly_dashboard(g.silver_standings(), g.dim_managers(), g.silver_scorers())
