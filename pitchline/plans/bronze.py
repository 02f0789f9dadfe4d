"""Bronze extractors: nested feed documents -> flat, timestamped rows.

Every extractor works on distinct landed files (copies of one landing share a
``file_path``) and stamps ``ingestion_ts = fetched_at``: the time the document
describes, which is also the batch time in every later layer.  Field values are copied
as sent.  ``batch_id`` (the week of the fetch) partitions the append tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.sources import distinct_files, read_feed



def batch_id():
    """Partition value of a batch: the weekly load that covers its ``ingestion_ts``, as the
    yyyymmdd of that week's Monday (UTC).  Feeds are loaded weekly, so one partition
    holds one week's files and partitions stay large."""
    return F.date_format(F.date_trunc("week", "ingestion_ts"), "yyyyMMdd").cast("int").alias("batch_id")


# Nested fields each extractor reads; pass them to ``read_feed`` to prune the scan.
CLUB_FIELDS = ["teams.id", "teams.name", "teams.shortName", "teams.tla", "teams.crest", "teams.address",
               "teams.website", "teams.founded", "teams.clubColors", "teams.venue",
               "teams.runningCompetitions.name"]
MANAGER_FIELDS = ["teams.id", "teams.coach"]
PLAYER_FIELDS = ["teams.id", "teams.name", "teams.squad"]
SEASON_FIELDS = ["filters.season", "competition.name", "season"]
STANDING_FIELDS = ["filters.season", "season.id", "standings.type", "standings.table"]
SCORER_FIELDS = ["season.id", "scorers.player.id", "scorers.player.name", "scorers.player.section",
                 "scorers.team", "scorers.playedMatches", "scorers.goals", "scorers.assists",
                 "scorers.penalties"]


def _files(docs: DataFrame, *fields: str, dedupe: bool = True) -> DataFrame:
    """Landing columns plus ``fields``, one row per landed file unless ``dedupe`` is off.

    Jobs that deduplicate per (file, key) anyway, or whose result cannot change with
    copies (latest picks, distinct counts), skip the file-level shuffle.
    """
    base = docs.select("file_path", "competition_id", "fetched_at", *fields)
    return (distinct_files(base) if dedupe else base).withColumnRenamed("fetched_at", "ingestion_ts")


def _teams(docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per (file, teams element) with its 0-based index; NULL/empty lists give none."""
    files = _files(docs, "teams", dedupe=dedupe)
    return files.select(
        "file_path", "ingestion_ts", "competition_id",
        F.posexplode("teams").alias("team_index", "team"),
    )


def clubs(team_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per file and club with the sorted distinct running competition names."""
    names = F.transform(F.coalesce(F.col("team.runningCompetitions"), F.array()), lambda x: x["name"])
    return _teams(team_docs, dedupe).select(
        "file_path", "ingestion_ts", "competition_id",
        F.col("team.id").alias("club_id"),
        F.col("team.name").alias("name"),
        F.col("team.shortName").alias("short_name"),
        F.col("team.tla").alias("tla"),
        F.col("team.crest").alias("crest"),
        F.col("team.address").alias("address"),
        F.col("team.website").alias("website"),
        F.col("team.founded").alias("founded"),
        F.col("team.clubColors").alias("club_colors"),
        F.col("team.venue").alias("venue"),
        F.array_sort(F.array_distinct(F.filter(names, lambda x: x.isNotNull())))
        .cast("array<string>").alias("running_competitions"),
    )


def managers(team_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per file and club with its coach and contract; a NULL coach keeps the row."""
    return _teams(team_docs, dedupe).select(
        "file_path", "ingestion_ts", "competition_id",
        F.col("team.id").alias("club_id"),
        F.col("team.coach.id").alias("manager_id"),
        F.col("team.coach.name").alias("manager_name"),
        F.col("team.coach.dateOfBirth").alias("date_of_birth"),
        F.col("team.coach.nationality").alias("nationality"),
        F.col("team.coach.contract.start").alias("contract_start_date"),
        F.col("team.coach.contract.until").alias("contract_end_date"),
    )


def players(team_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per file, club and squad member; a NULL or empty squad gives no rows."""
    teams = _teams(team_docs, dedupe)
    return teams.select(
        "file_path", "ingestion_ts", "competition_id",
        F.col("team.id").alias("club_id"),
        F.col("team.name").alias("club_name"),
        F.explode("team.squad").alias("p"),
    ).select(
        "file_path", "ingestion_ts", "competition_id", "club_id", "club_name",
        F.col("p.id").alias("player_id"),
        F.col("p.name").alias("player_name"),
        F.col("p.position").alias("position"),
        F.col("p.dateOfBirth").alias("date_of_birth"),
        F.col("p.nationality").alias("nationality"),
    )


def players_with_repeats(team_docs: DataFrame) -> DataFrame:
    """The rows of :func:`players` for documents without copies, and whether each is ``repeated``:
    the document lists the player before, for a smaller ``club_id``.

    A document is sorted on its own, so no row is sent anywhere to find repeats.
    """
    listed = F.flatten(F.transform(F.coalesce("teams", F.array()), lambda team: F.transform(
        F.coalesce(team["squad"], F.array()), lambda p: F.struct(
            p["id"].alias("player_id"), team["id"].alias("club_id"), p["name"].alias("player_name"),
            p["position"].alias("position"), p["dateOfBirth"].alias("date_of_birth"),
            p["nationality"].alias("nationality"), team["name"].alias("club_name")))))
    flagged = F.transform("players", lambda p, i: F.struct(p.alias("p"), (
        (i > 0) & F.get("players", i - 1)["player_id"].eqNullSafe(p["player_id"])).alias("repeated")))
    files = _files(team_docs, F.sort_array(listed).alias("players"), dedupe=False)
    return files.select("file_path", "ingestion_ts", "competition_id", F.inline(flagged)).select(
        "file_path", "ingestion_ts", "competition_id", "p.club_id", "p.club_name", "p.player_id", "p.player_name",
        "p.position", "p.date_of_birth", "p.nationality", "repeated")


def season(team_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per team document: season id, competition name, year text, dates, winner."""
    files = _files(team_docs, "filters", "competition", "season", dedupe=dedupe)
    return files.select(
        "file_path", "ingestion_ts", "competition_id",
        F.col("season.id").alias("season_id"),
        F.col("competition.name").alias("season_name"),
        F.col("filters.season").alias("season_year"),
        F.col("season.startDate").alias("season_start_date"),
        F.col("season.endDate").alias("season_end_date"),
        F.col("season.currentMatchday").alias("current_matchday"),
        F.col("season.winner.id").alias("winner_id"),
    )


def standings(standing_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per file, standings group and table entry; the group index is kept."""
    files = _files(standing_docs, "filters", "season", "standings", dedupe=dedupe)
    groups = files.select(
        "file_path", "ingestion_ts", "competition_id",
        F.col("season.id").alias("season_id"),
        F.col("filters.season").alias("season_year"),
        F.posexplode("standings").alias("table_index", "g"),
    )
    return groups.select(
        "file_path", "ingestion_ts", "competition_id", "season_id", "season_year",
        F.col("table_index").cast("int").alias("table_index"),
        F.col("g.type").alias("table_type"),
        F.explode("g.table").alias("e"),
    ).select(
        "file_path", "ingestion_ts", "competition_id", "season_id", "season_year",
        "table_index", "table_type",
        F.col("e.position").alias("position"),
        F.col("e.team.id").alias("team_id"),
        F.col("e.team.name").alias("team_name"),
        F.col("e.team.shortName").alias("team_short_name"),
        F.col("e.team.tla").alias("team_tla"),
        F.col("e.team.crest").alias("team_crest"),
        F.col("e.playedGames").alias("played_games"),
        F.col("e.won").alias("won"),
        F.col("e.draw").alias("draw"),
        F.col("e.lost").alias("lost"),
        F.col("e.points").alias("points"),
        F.col("e.goalsFor").alias("goals_for"),
        F.col("e.goalsAgainst").alias("goals_against"),
        F.col("e.goalDifference").alias("goal_difference"),
    )


def scorers(scorer_docs: DataFrame, with_index: bool = False, dedupe: bool = True) -> DataFrame:
    """One row per file and listed scorer; ``item_index`` keeps the list position."""
    files = _files(scorer_docs, "season", "scorers", dedupe=dedupe)
    items = files.select(
        "file_path", "ingestion_ts", "competition_id",
        F.col("season.id").alias("season_id"),
        F.posexplode("scorers").alias("item_index", "s"),
    )
    cols = [
        "file_path", "ingestion_ts", "competition_id", "season_id",
        F.col("s.player.id").alias("player_id"),
        F.col("s.player.name").alias("player_name"),
        F.col("s.player.section").alias("section"),
        F.col("s.team.id").alias("club_id"),
        F.col("s.team.name").alias("football_club"),
        F.col("s.playedMatches").alias("played_matches"),
        F.col("s.goals").alias("goals"),
        F.col("s.assists").alias("assists"),
        F.col("s.penalties").alias("penalties"),
    ]
    if with_index:
        cols.append(F.col("item_index").cast("int").alias("item_index"))
    return items.select(*cols)


# -- queries over a folder of landed document tables --

def bronze_clubs(spark: SparkSession, root: str) -> DataFrame:
    """Bronze clubs: one row per landed team document and club."""
    return clubs(read_feed(spark, root, "teams", CLUB_FIELDS))


def bronze_managers(spark: SparkSession, root: str) -> DataFrame:
    """Bronze managers: one row per landed team document and club, coach or not."""
    return managers(read_feed(spark, root, "teams", MANAGER_FIELDS))


def bronze_players(spark: SparkSession, root: str) -> DataFrame:
    """Bronze players: one row per landed team document, club and squad member."""
    return players(read_feed(spark, root, "teams", PLAYER_FIELDS))


def bronze_season(spark: SparkSession, root: str) -> DataFrame:
    """Bronze season: one row per landed team document."""
    return season(read_feed(spark, root, "teams", SEASON_FIELDS))


def bronze_standings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze standings: one row per landed file, standings group and table entry."""
    return standings(read_feed(spark, root, "standings", STANDING_FIELDS))


def bronze_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Bronze scorers: one row per landed scorer file and listed scorer."""
    return scorers(read_feed(spark, root, "scorers", SCORER_FIELDS))
