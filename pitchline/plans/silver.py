"""Silver cleaners: normalise, type, hash and deduplicate bronze rows per landed file.

Each job keeps the bronze ``ingestion_ts`` (one batch time per file in every layer) and
deduplicates within a file only, so the history of every entity stays available for
the dimension builders.  Rows whose business key is NULL never reach silver; they are
reported by the rejects job instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import (
    hyphens_to_spaces,
    normalize_text,
    parse_loose_date,
    record_hash,
    strip_chars,
    whole_number,
)
from pitchline.operators import earliest_per_key
from pitchline.plans import bronze
from pitchline.sources import read_feed, without_copies


def clubs(bronze_clubs: DataFrame) -> DataFrame:
    """Lower-case short name, address and venue; trim code, logo and site; strip ' and - from venues."""
    return bronze_clubs.select(
        "file_path", "ingestion_ts", "competition_id", "club_id",
        normalize_text(F.col("short_name")).alias("football_club"),
        normalize_text(F.col("tla"), lower=False).alias("club_abbreviation"),
        normalize_text(F.col("crest"), lower=False).alias("club_logo"),
        normalize_text(F.col("address")).alias("club_address"),
        normalize_text(F.col("website"), lower=False).alias("club_website"),
        "founded",
        strip_chars(normalize_text(F.col("venue")), "'-").alias("venue"),
        F.lit("teams").alias("data_source"),
    )


def managers(bronze_managers: DataFrame) -> DataFrame:
    """Open SCD2 candidate rows: one per file and manager, the smallest club_id on repeats."""
    typed = bronze_managers.where(F.col("manager_id").isNotNull()).select(
        "file_path", "ingestion_ts", "competition_id", "manager_id", "club_id",
        normalize_text(F.col("manager_name")).alias("manager_name"),
        parse_loose_date(F.col("date_of_birth")).alias("date_of_birth"),
        normalize_text(F.col("nationality")).alias("manager_nationality"),
        parse_loose_date(F.col("contract_start_date")).alias("contract_start_date"),
        parse_loose_date(F.col("contract_end_date")).alias("contract_end_date"),
    )
    one = earliest_per_key(typed, ["file_path", "manager_id"], ["club_id"])
    return one.select(
        "*",
        F.col("ingestion_ts").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit("teams").alias("source"),
        record_hash(
            F.col("manager_id"), F.col("manager_name"), F.col("manager_nationality"),
            F.col("date_of_birth"), F.col("contract_start_date"), F.col("contract_end_date"),
            F.col("club_id"),
        ).alias("record_hash"),
    )


def players(bronze_players: DataFrame) -> DataFrame:
    """Open SCD2 candidate rows: one per file and player, the smallest club_id on repeats."""
    named = bronze_players.where(F.col("player_id").isNotNull())
    return typed_players(earliest_per_key(named, ["file_path", "player_id"], ["club_id"]))


def first_listed_players(bronze_players: DataFrame) -> DataFrame:
    """The rows of :func:`players` where bronze tells which of them are ``repeated``."""
    return typed_players(bronze_players.where("player_id is not null and not repeated"))


def typed_players(one: DataFrame) -> DataFrame:
    """Clean and hash bronze rows that list a player once per file."""
    typed = one.select(
        "file_path", "ingestion_ts", "competition_id", "player_id", "club_id",
        normalize_text(F.col("player_name")).alias("player_name"),
        normalize_text(hyphens_to_spaces(F.col("position"))).alias("position"),
        parse_loose_date(F.col("date_of_birth")).alias("date_of_birth"),
        normalize_text(F.col("nationality")).alias("player_nationality"),
    )
    return typed.select(
        "*",
        F.col("ingestion_ts").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit("teams").alias("source"),
        player_hash().alias("record_hash"),
    )


def player_hash() -> Column:
    """Digest of a player's tracked values."""
    return record_hash(*map(F.col, ["player_id", "club_id", "player_name", "position", "date_of_birth", "player_nationality"]))


def season(bronze_season: DataFrame) -> DataFrame:
    """Parse the season dates and read the year text as an integer."""
    return bronze_season.select(
        "file_path", "ingestion_ts", "competition_id", "season_id", "season_name",
        whole_number(F.col("season_year")).alias("season_year"),
        parse_loose_date(F.col("season_start_date")).alias("season_start_date"),
        parse_loose_date(F.col("season_end_date")).alias("season_end_date"),
        "current_matchday", "winner_id",
        F.lit("teams").alias("source"),
    )


def standings(bronze_standings: DataFrame) -> DataFrame:
    """First standings group per file as season-to-date club totals (lower position on repeats)."""
    first = bronze_standings.where((F.col("table_index") == 0) & F.col("team_id").isNotNull())
    one = earliest_per_key(first, ["file_path", "team_id"], ["position"])
    return one.select(
        "file_path", "ingestion_ts", "competition_id", "season_id",
        whole_number(F.col("season_year")).alias("season_year"),
        F.col("team_id").alias("club_id"),
        F.col("played_games").alias("total_games_played"),
        "won", "draw", "lost",
        F.col("goals_for").alias("total_goals_scored"),
        F.col("goals_against").alias("total_goals_conceded"),
        "goal_difference", "points",
        F.lit("standings").alias("source"),
    )


def scorers(bronze_scorers_indexed: DataFrame) -> DataFrame:
    """One row per file and player (earlier list element on repeats), zero-filled assists/penalties."""
    keyed = bronze_scorers_indexed.where(F.col("player_id").isNotNull())
    one = earliest_per_key(keyed, ["file_path", "player_id"], ["item_index"])
    return one.select(
        "file_path", "ingestion_ts", "competition_id", "season_id", "player_id", "club_id",
        F.col("played_matches").alias("total_matches_played"),
        "goals",
        F.coalesce(F.col("assists"), F.lit(0).cast("bigint")).alias("assists"),
        F.coalesce(F.col("penalties"), F.lit(0).cast("bigint")).alias("penalties"),
    )


# -- built straight from the landed documents --
#
# The per-(file, key) deduplication of managers, players, standings and scorers also
# removes copies of a landed file, so those skip the file-level shuffle.  Clubs and
# seasons keep one row per bronze row and therefore deduplicate files first, unless the
# caller only folds them (``dedupe=False``), where copies cannot change the result.

def clubs_from_docs(team_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    return clubs(bronze.clubs(team_docs, dedupe))


def managers_from_docs(team_docs: DataFrame) -> DataFrame:
    return managers(bronze.managers(team_docs, dedupe=False))


def players_from_docs(team_docs: DataFrame) -> DataFrame:
    """Silver players, with copies of a landed file as copies of its rows.

    A document lists a player once, for the smallest ``club_id`` on repeats.  They are removed
    inside each document, so no row is sent anywhere for it.
    """
    names = ["player_id", "club_id", "player_name", "position", "date_of_birth", "nationality"]
    listed = F.flatten(F.transform(F.coalesce("teams", F.array()), lambda team: F.transform(
        F.coalesce(team["squad"], F.array()), lambda p: F.struct(*[value.alias(name) for name, value in zip(names, [
            p["id"], team["id"], p["name"], p["position"], p["dateOfBirth"], p["nationality"]])]))))
    landing = ["file_path", F.col("fetched_at").alias("ingestion_ts"), "competition_id"]
    sorted_players = F.sort_array(F.filter(listed, lambda p: p["player_id"].isNotNull())).alias("players")
    first = F.filter("players", lambda p, i: (i == 0) | (F.get("players", i - 1)["player_id"] != p["player_id"]))
    return typed_players(team_docs.select(*landing, sorted_players).select(
        "file_path", "ingestion_ts", "competition_id", F.inline(first)))


def clubs_with_players(team_docs: DataFrame) -> DataFrame:
    """The ``club_id`` of every club in the silver player rows.

    A document lists a player once, for the smallest ``club_id`` on repeats.  Repeats are
    removed inside each document, so only its clubs are shuffled and not its squads.
    """
    listed = F.flatten(F.transform(F.coalesce("teams", F.array()), lambda team: F.transform(
        F.coalesce(team["squad"], F.array()), lambda p: F.struct(p["id"].alias("player"), team["id"].alias("club")))))
    players = F.array_sort(F.filter(listed, lambda p: p["player"].isNotNull()))
    first = F.filter("players", lambda p, i: (i == 0) | (F.get("players", i - 1)["player"] != p["player"]))
    return (team_docs.select(players.alias("players"))
            .select(F.explode(F.array_distinct(F.transform(first, lambda p: p["club"]))).alias("club_id"))
            .where("club_id is not null").distinct())


def season_from_docs(team_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    return season(bronze.season(team_docs, dedupe))


def standings_from_docs(standing_docs: DataFrame) -> DataFrame:
    return standings(bronze.standings(standing_docs, dedupe=False))


def scorers_from_docs(scorer_docs: DataFrame) -> DataFrame:
    return scorers(bronze.scorers(scorer_docs, with_index=True, dedupe=False))


# -- queries over a folder of landed document tables --

def silver_clubs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned club rows, one per landed file and club."""
    return clubs_from_docs(read_feed(spark, root, "teams", bronze.CLUB_FIELDS))


def silver_managers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, hashed manager candidates, one per landed file and manager."""
    return managers_from_docs(read_feed(spark, root, "teams", bronze.MANAGER_FIELDS))


def silver_players(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, hashed player candidates, one per landed file and player."""
    return players_from_docs(without_copies(read_feed(spark, root, "teams", bronze.PLAYER_FIELDS)))


def silver_season(spark: SparkSession, root: str) -> DataFrame:
    """Typed season rows, one per landed team document."""
    return season_from_docs(read_feed(spark, root, "teams", bronze.SEASON_FIELDS))


def silver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season-to-date club totals from the first standings group of every file."""
    return standings_from_docs(read_feed(spark, root, "standings", bronze.STANDING_FIELDS))


def silver_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Scorer lines, one per landed scorer file and player."""
    return scorers_from_docs(read_feed(spark, root, "scorers", bronze.SCORER_FIELDS))
