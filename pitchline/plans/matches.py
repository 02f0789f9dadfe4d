"""Match facts and what follows from exact results: form, head-to-head records and checks of
the league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.plans.gold import Gold
from pitchline.session import ensure_utc, scratch_path
from pitchline.sources import Warehouse, read_table

MATCH_COLUMNS = ["match_id", "competition_id", "season_id", "matchday", "kickoff_at", "status", "home_club_id",
                 "away_club_id", "home_goals", "away_goals", "file_path", "ingestion_ts"]


def listings(match_docs: DataFrame) -> DataFrame:
    """One row per landed file and listed match, with ``valid`` and the place in the list.

    A listing is valid if it names its match and two different clubs.  Copies of a file give
    equal rows.
    """
    rows = match_docs.select("competition_id", F.col("season.id").alias("season_id"), "file_path",
                             F.col("fetched_at").alias("ingestion_ts"), F.posexplode("matches").alias("place", "m"))
    written = F.col("m.utcDate").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$")
    ids = F.col("m.id").isNotNull() & (F.col("m.homeTeam.id") != F.col("m.awayTeam.id"))
    return rows.select(
        F.col("m.id").alias("match_id"), "competition_id", "season_id", F.col("m.matchday").alias("matchday"),
        F.when(written, F.try_to_timestamp("m.utcDate", F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias("kickoff_at"),
        F.col("m.status").alias("status"), F.col("m.homeTeam.id").alias("home_club_id"),
        F.col("m.awayTeam.id").alias("away_club_id"), F.col("m.score.fullTime.home").alias("home_goals"),
        F.col("m.score.fullTime.away").alias("away_goals"), "file_path", "ingestion_ts", "place",
        F.coalesce(ids, F.lit(False)).alias("valid"))


def fact_matches(match_docs: DataFrame) -> DataFrame:
    """One row per match: its latest valid listing by fetch time.

    Every fetch lists the season's matches again, so listings are reduced to the latest one
    before the shuffle.
    """
    order = F.struct("ingestion_ts", "file_path", -F.col("place"))
    latest = listings(match_docs).where("valid").groupBy("match_id").agg(
        F.max_by(F.struct(*MATCH_COLUMNS[1:]), order).alias("m"))
    return latest.select("match_id", "m.*")


def results(matches: DataFrame) -> DataFrame:
    """Two rows per finished match with a known score, one for each club."""
    known = matches.where("status = 'FINISHED' and home_goals is not null and away_goals is not null")
    side = lambda own, other: F.struct(F.col(f"{own}_club_id").alias("club_id"), F.col(f"{own}_goals").alias("scored"),
                                       F.col(f"{other}_goals").alias("conceded"))
    rows = known.select("match_id", "competition_id", "season_id", "kickoff_at",
                        F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s"))
    points = F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
    return rows.select("match_id", "competition_id", "season_id", "kickoff_at", "s.*").withColumn("points", points)


def club_head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of clubs that met in a competition, the smaller id first."""
    known = matches.where("status = 'FINISHED' and home_goals is not null and away_goals is not null")
    first = F.col("home_club_id") < F.col("away_club_id")
    pairs = known.select(
        "competition_id", F.least("home_club_id", "away_club_id").alias("club_a_id"),
        F.greatest("home_club_id", "away_club_id").alias("club_b_id"),
        F.when(first, F.col("home_goals")).otherwise(F.col("away_goals")).alias("a"),
        F.when(first, F.col("away_goals")).otherwise(F.col("home_goals")).alias("b"))
    record = pairs.groupBy("competition_id", "club_a_id", "club_b_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("a") > F.col("b")).alias("wins_a"),
        F.count_if(F.col("a") == F.col("b")).alias("draws"), F.count_if(F.col("a") < F.col("b")).alias("wins_b"),
        F.sum("a").alias("goals_a"), F.sum("b").alias("goals_b"))
    return record.select("competition_id", "club_a_id", "club_b_id", "matches", "wins_a", "draws", "wins_b",
                         (3 * F.col("wins_a") + F.col("draws")).alias("points_a"),
                         (3 * F.col("wins_b") + F.col("draws")).alias("points_b"), "goals_a", "goals_b")


def club_match_form(matches: DataFrame, last: int = 5) -> DataFrame:
    """Points and goals of each club over its last matches of the season, as of every match."""
    window = (Window.partitionBy("club_id", "competition_id", "season_id").orderBy("kickoff_at", "match_id")
              .rowsBetween(1 - last, Window.currentRow))
    total = lambda c: F.sum(c).over(window).cast("bigint")
    return results(matches).where("kickoff_at is not null").select(
        "match_id", "club_id", "competition_id", "season_id", "kickoff_at",
        F.count(F.lit(1)).over(window).alias("matches_in_window"), total("points").alias("points_in_window"),
        total("scored").alias("goals_scored"), total("conceded").alias("goals_conceded"))


def reconcile_standings(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Each season's latest table against the results behind it, club by club."""
    latest = (standings.where("season_id is not null").groupBy("season_id")
              .agg(F.max(F.struct("ingestion_ts", "file_path")).alias("l")).select("season_id", "l.*"))
    table = standings.join(latest, ["season_id", "ingestion_ts", "file_path"], "left_semi")
    times = latest.select("season_id", F.col("ingestion_ts").alias("until"))
    sums = (results(matches).join(times, "season_id").where("kickoff_at < until").groupBy("season_id", "club_id").agg(
        F.count(F.lit(1)).alias("games"), *[F.sum(c).cast("bigint").alias(c) for c in ("points", "scored", "conceded")])
        .select("season_id", "club_id", *[F.col(c).alias(f"_{c}") for c in ("games", "points", "scored", "conceded")]))
    found = lambda c: F.coalesce(F.col(f"_{c}"), F.lit(0))
    return table.join(sums, ["season_id", "club_id"], "left").select(
        "season_id", "club_id", "competition_id", F.col("total_games_played").alias("table_games"),
        found("games").alias("match_games"), F.col("points").alias("table_points"), found("points").alias("match_points"),
        (F.col("total_games_played") - found("games")).alias("games_difference"),
        (F.col("points") - found("points")).alias("points_difference"),
        (F.col("total_goals_scored") - found("scored")).alias("goals_scored_difference"),
        (F.col("total_goals_conceded") - found("conceded")).alias("goals_conceded_difference"))


# -- queries over a folder of landed document tables --

def _matches(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return fact_matches(read_table(spark, root, "match_docs"))


def fact_matches_query(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The match fact, written to the warehouse together with the rejected listings."""
    ensure_utc(spark)
    wh, docs = Warehouse(spark, warehouse or scratch_path(spark, "warehouse")), read_table(spark, root, "match_docs")
    wh.publish(listings(docs).where("not valid").drop("valid").distinct(), "rejected_matches")
    wh.publish(fact_matches(docs), "fact_matches")
    return wh.read("fact_matches")


def club_head_to_head_query(spark: SparkSession, root: str) -> DataFrame:
    """Points each club took from every club it met."""
    return club_head_to_head(_matches(spark, root))


def club_match_form_query(spark: SparkSession, root: str) -> DataFrame:
    """Form over the last five matches."""
    return club_match_form(_matches(spark, root))


def reconcile_standings_with_matches_query(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the latest tables and the match results."""
    return reconcile_standings(Gold(spark, root).silver_standings(), _matches(spark, root))
