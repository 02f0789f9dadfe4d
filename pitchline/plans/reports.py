"""League reports over the snapshot history: final tables, point-in-time tables,
form, leaderboards, manager and player movement, squads and competition summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import normalize_text, parse_loose_date, percent, ratio_2dp, whole_number
from pitchline.operators import (
    changed_columns,
    earliest_per_key,
    latest_per_key,
    top_n,
    with_neighbours,
)
from pitchline.plans import bronze, silver
from pitchline.plans.gold import PLAYER_TRACKED, Gold, changes_of_players, files_of, latest_file_per

ORDER = ["ingestion_ts", "file_path"]


def table_order() -> list:
    """League table order: points, goal difference, goals scored (all descending), club id."""
    return [F.col("points").desc_nulls_last(), F.col("goal_difference").desc_nulls_last(),
            F.col("total_goals_scored").desc_nulls_last(), F.col("club_id").asc()]


def _rows_of_files(rows: DataFrame, files: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the chosen files; ``files`` holds one small row per key and goes to every
    task, so that the rows of all other files stay where they are.  Keys match null-safely:
    a NULL season is a group of its own."""
    f = files.select(*[F.col(c).alias(f"_f_{c}") for c in [*keys, "file_path"]])
    cond = [rows[c].eqNullSafe(f[f"_f_{c}"]) for c in [*keys, "file_path"]]
    return rows.join(F.broadcast(f), cond, "left_semi")


def _numbered(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*table_order())))


def season_final_table(standings: DataFrame, seasons: DataFrame) -> DataFrame:
    """Final table of every finished season, with positions and the champion."""
    latest = standings.groupBy("season_id").agg(F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_l"))
    finished = (latest.join(seasons.select("season_id", "season_end_date"), "season_id")
                .where(F.col("season_end_date") < F.to_date(F.col("_l.ingestion_ts")))
                .select("season_id", F.col("_l.file_path").alias("file_path")))
    rows = _rows_of_files(standings, finished, ["season_id"])
    ranked = _numbered(rows, ["season_id"], "final_position")
    return ranked.select(
        "competition_id", "season_id", "club_id", F.col("final_position").cast("int"), "points",
        "goal_difference", "total_goals_scored", (F.col("final_position") == 1).alias("is_champion"))


def league_table_as_of(standings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every competition's table as it stood at ``as_of`` (by fetch time, not landing)."""
    before = standings.where(F.col("ingestion_ts") <= F.lit(as_of))
    files = latest_file_per(before.select("competition_id", *ORDER), ["competition_id"])
    rows = _rows_of_files(before, files, ["competition_id"])
    return _numbered(rows, ["competition_id"], "position").select(
        "competition_id", "season_id", "club_id", F.col("position").cast("int"), "points",
        "total_games_played", "goal_difference", F.col("ingestion_ts").alias("snapshot_at"))


def points_gap_to_leader(standings: DataFrame) -> DataFrame:
    """Points behind the leader for every club of each competition's latest table."""
    files = latest_file_per(standings.select("competition_id", *ORDER), ["competition_id"])
    rows = _numbered(_rows_of_files(standings, files, ["competition_id"]), ["competition_id"], "_pos")
    leaders = rows.where("_pos = 1").select(
        "competition_id", F.col("club_id").alias("leader_club_id"), F.col("points").alias("_lp"))
    return rows.join(leaders, "competition_id").select(
        "competition_id", "season_id", "club_id", "points",
        (F.col("_lp") - F.col("points")).alias("points_behind"), "leader_club_id")


def club_form_28_days(standings: DataFrame) -> DataFrame:
    """Points gained over the 28 days before each club's latest snapshot of a season."""
    key = ["club_id", "season_id"]
    latest = latest_per_key(standings, key, ORDER).select(*key, "points", F.col("ingestion_ts").alias("_at"))
    ends = latest.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("_at").alias("_end"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    earlier = (standings.select(*key, *ORDER, F.col("points").alias("points_28_days_before")).join(ends, same)
               .where(F.col("ingestion_ts") <= F.col("_end") - F.expr("INTERVAL 28 DAYS")))
    before = latest_per_key(earlier, key, ORDER).select(
        *[F.col(c).alias(f"_{c}") for c in key], "points_28_days_before")
    return latest.join(before, same, "left").select(
        *key, "points", "points_28_days_before",
        (F.col("points") - F.col("points_28_days_before")).alias("form_points"))


def scorer_leaderboard(scorers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` leading scorers of the current scorer fact."""
    order = [F.col("goals").desc_nulls_last(), F.col("assists").desc_nulls_last(),
             F.col("total_matches_played").asc_nulls_last(), F.col("player_id").asc(),
             F.col("competition_id").asc()]
    return top_n(scorers, n, order).select(
        F.col("rank").cast("int"), "player_id", "competition_id", "club_id", "goals", "assists",
        "total_matches_played")


def goals_by_section(scorer_docs: DataFrame) -> DataFrame:
    """Goals and scorer counts by section in each season's latest scorer list."""
    files = (scorer_docs.select("file_path", "competition_id", F.col("season.id").alias("season_id"),
                                F.col("fetched_at").alias("ingestion_ts")))
    latest = latest_file_per(files, ["competition_id", "season_id"])
    rows = _rows_of_files(bronze.scorers(scorer_docs), latest, ["competition_id", "season_id"])
    return rows.groupBy("competition_id", "season_id", normalize_text(F.col("section")).alias("section")).agg(
        F.count(F.lit(1)).alias("scorers"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"))


def manager_changes(managers: DataFrame) -> DataFrame:
    """Every change of manager at every club, in fetch order."""
    rows = managers.where(F.col("club_id").isNotNull()).select("club_id", "file_path", "ingestion_ts", "manager_id")
    nb = with_neighbours(rows, ["club_id"], ORDER, previous=["manager_id"])
    return (nb.select("club_id", "file_path", F.col("ingestion_ts").alias("changed_at"),
                      F.col("prev_manager_id").alias("previous_manager_id"),
                      F.col("manager_id").alias("new_manager_id"))
            .where(F.col("previous_manager_id").isNotNull()
                   & (F.col("previous_manager_id") != F.col("new_manager_id"))))


def manager_spell_record(fact: DataFrame, managers: DataFrame) -> DataFrame:
    """Each manager's own record during every spell at a club in a season."""
    measures = ["total_games_played", "won", "draw", "lost"]
    rows = fact.join(managers.select("manager_sk", "manager_id"), "manager_sk", "left").select(
        "club_id", "season_id", "manager_id", *ORDER, *measures, F.struct(*measures).alias("_m"))
    key = ["club_id", "season_id"]
    nb = with_neighbours(rows, key, ORDER, previous=["manager_id", "_m"], following=["manager_id", "club_id"])
    # A spell is told by its first and its last row; between them nothing is needed.
    ends = nb.withColumns({
        "_starts": F.col("_first") | ~F.col("manager_id").eqNullSafe(F.col("prev_manager_id")),
        "_ends": F.col("next_club_id").isNull() | ~F.col("manager_id").eqNullSafe(F.col("next_manager_id")),
    }).where("_starts or _ends")
    own_end = F.struct("ingestion_ts", "_m")
    later = Window.partitionBy(*key).orderBy(*ORDER)
    spells = ends.withColumn("_end", F.when(F.col("_ends"), own_end).otherwise(F.lead(own_end).over(later))).where(
        "_starts and manager_id is not null")
    # Before a club's first snapshot of the season every count is 0.
    delta = {m: F.col(f"_end._m.{m}") - F.when(F.col("_first"), 0).otherwise(F.col(f"prev__m.{m}")) for m in measures}
    return spells.select(
        "manager_id", "club_id", "season_id", F.col("ingestion_ts").alias("spell_start"),
        F.col("_end.ingestion_ts").alias("spell_end"),
        delta["total_games_played"].alias("games"), delta["won"].alias("wins"),
        delta["draw"].alias("draws"), delta["lost"].alias("losses"),
    ).withColumn("win_rate_percent", percent(F.col("wins"), F.col("games")))


def _player_changes(players: DataFrame, files: DataFrame | None, tracked: list[str]) -> DataFrame:
    """Player rows that differ from the player's previous listing, with its ``prev_`` values."""
    order = Window.partitionBy("player_id").orderBy("valid_from", "_open_batch")
    return changes_of_players(players, files, tracked).withColumns({
        "_number": F.row_number().over(order), **{f"prev_{c}": F.lag(c).over(order) for c in tracked}}).where("_number > 1")


def player_transfers(players: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every club change of every player across successive squad lists."""
    return _player_changes(players, files, ["club_id"]).select(
        "player_id", F.col("_open_batch").alias("file_path"), F.col("valid_from").alias("moved_at"),
        F.col("prev_club_id").alias("from_club_id"), F.col("club_id").alias("to_club_id"))


def _latest_team_docs(team_docs: DataFrame) -> DataFrame:
    """The latest squad list of every competition: only these documents are sent anywhere."""
    files = team_docs.select("file_path", "competition_id", F.col("fetched_at").alias("ingestion_ts"))
    latest = latest_file_per(files, ["competition_id"])
    return team_docs.join(F.broadcast(latest), ["competition_id", "file_path"], "left_semi").dropDuplicates(["file_path"])


def squad_profile(team_docs: DataFrame) -> DataFrame:
    """Squad size, nationalities and average age per club of each competition's latest list."""
    docs = _latest_team_docs(team_docs.select("file_path", "competition_id", "fetched_at", "teams"))
    teams = docs.select("competition_id", "fetched_at", F.explode("teams").alias("t"))
    squad = F.coalesce(F.col("t.squad"), F.array())
    ids = F.array_distinct(F.filter(F.transform(squad, lambda p: p["id"]), lambda x: x.isNotNull()))
    nats = F.array_distinct(F.filter(F.transform(squad, lambda p: F.lower(F.trim(p["nationality"]))),
                                     lambda x: x.isNotNull()))
    ages = F.filter(F.transform(squad, lambda p: F.datediff(F.to_date(F.col("fetched_at")),
                                                            parse_loose_date(p["dateOfBirth"])) / 365.25),
                    lambda x: x.isNotNull())
    mean_age = F.when(F.size(ages) > 0,
                      F.aggregate(ages, F.lit(0.0), lambda acc, x: acc + x) / F.size(ages))
    return teams.select("competition_id", F.col("t.id").alias("club_id"),
                        F.size(ids).cast("bigint").alias("squad_size"),
                        F.size(nats).cast("bigint").alias("nationalities"),
                        mean_age.alias("avg_age_years"))


def squad_roster_outer(team_docs: DataFrame) -> DataFrame:
    """Roster of each competition's latest squad list, keeping clubs without a squad."""
    docs = _latest_team_docs(team_docs.select("file_path", "competition_id", "fetched_at", "teams"))
    teams = docs.select("competition_id", F.explode("teams").alias("t"))
    return teams.select("competition_id", F.col("t.id").alias("club_id"),
                        F.explode_outer("t.squad").alias("p")).select(
        "competition_id", "club_id", F.col("p.id").alias("player_id"),
        F.col("p.name").alias("player_name"), F.col("p.position").alias("position"))


def competition_summary(standings: DataFrame) -> DataFrame:
    """Clubs, matches, goals and goals per match of each season's latest table."""
    files = latest_file_per(standings.select("competition_id", "season_id", *ORDER),
                            ["competition_id", "season_id"])
    rows = _rows_of_files(standings, files, ["competition_id", "season_id"])
    agg = rows.groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("clubs"),
        F.floor(F.sum("total_games_played") / 2).cast("bigint").alias("matches"),
        F.sum("total_goals_scored").cast("bigint").alias("goals"))
    return agg.withColumn("goals_per_match", ratio_2dp(F.col("goals"), F.col("matches")))


def first_seen_players(bronze_players: DataFrame) -> DataFrame:
    """When and where each player was first listed in any squad."""
    rows = bronze_players.where(F.col("player_id").isNotNull())
    first = earliest_per_key(rows, ["player_id"], ["ingestion_ts", "file_path", "club_id"])
    return first.select("player_id", F.col("ingestion_ts").alias("first_seen_at"), "competition_id", "club_id")


def changed_players_between_fetches(players: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Player rows that differ from the player's previous squad listing, with the columns."""
    prev = {c: F.col(f"prev_{c}") for c in PLAYER_TRACKED}
    return _player_changes(players, files, PLAYER_TRACKED).select(
        "player_id", F.col("_open_batch").alias("file_path"), F.col("valid_from").alias("changed_at"),
        changed_columns(prev, {c: F.col(c) for c in PLAYER_TRACKED}).alias("changed_columns"))


def approx_distinct_players(team_docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct squad players per competition.

    Copies of a landed file cannot change a distinct count, so no file deduplication
    (and no shuffle of documents) is needed: sketches merge map-side.
    """
    players = team_docs.select("competition_id", F.explode("teams").alias("t")).select(
        "competition_id", F.explode("t.squad").alias("p"))
    return players.groupBy("competition_id").agg(F.approx_count_distinct("p.id", rsd).alias("players_estimate"))


def approx_goal_quantiles(scorer_docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of goals per season year."""
    files = scorer_docs.select("file_path", "competition_id", F.col("season.id").alias("season_id"),
                               F.col("fetched_at").alias("ingestion_ts"))
    latest = latest_file_per(files, ["competition_id", "season_id"])
    docs = _rows_of_files(
        scorer_docs.select("file_path", "competition_id", F.col("season.id").alias("season_id"),
                           "filters", "scorers"), latest, ["competition_id", "season_id"]).dropDuplicates(["file_path"])
    goals = docs.select(whole_number(F.col("filters.season")).alias("season_year"),
                        F.explode("scorers.goals").alias("goals")).where(F.col("goals").isNotNull())
    q = F.percentile_approx("goals", [0.5, 0.9], accuracy)
    return goals.groupBy("season_year").agg(F.count(F.lit(1)).alias("scorers"), q.alias("_q")).select(
        "season_year", "scorers", F.col("_q")[0].alias("goals_p50"), F.col("_q")[1].alias("goals_p90"))


def tables_of_latest_files(standing_docs: DataFrame, keys: list[str]) -> DataFrame:
    """Silver standings of each key's latest file only.

    Files are picked from the documents before their tables are flattened and cleaned; one
    whose first group names no club gives no rows, so it can't be the latest.
    """
    docs = standing_docs.withColumn("season_id", F.col("season.id")).where(
        F.exists(F.get("standings", F.lit(0))["table"], lambda entry: entry["team"]["id"].isNotNull()))
    latest = docs.groupBy(*keys).agg(F.max(F.struct("fetched_at", "file_path")).alias("_l")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_l.file_path").alias("_file"))
    same = [F.col("file_path") == F.col("_file"), *[F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]]
    return silver.standings_from_docs(docs.join(F.broadcast(latest), same, "left_semi").drop("season_id"))


# -- queries over a folder of landed document tables --

def _standing_docs(spark: SparkSession, root: str) -> DataFrame:
    return Gold(spark, root).docs("standings", bronze.STANDING_FIELDS)


def season_final_table_query(spark: SparkSession, root: str) -> DataFrame:
    """Final league table of every finished season."""
    return season_final_table(tables_of_latest_files(_standing_docs(spark, root), ["season_id"]), Gold(spark, root).dim_season())


def league_table_as_of_query(spark: SparkSession, root: str,
                             as_of: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """League tables as they stood at ``as_of``."""
    before = _standing_docs(spark, root).where(F.col("fetched_at") <= F.lit(as_of))
    return league_table_as_of(tables_of_latest_files(before, ["competition_id"]), as_of)


def points_gap_to_leader_query(spark: SparkSession, root: str) -> DataFrame:
    """Points gap to the leader in every competition's latest table."""
    return points_gap_to_leader(tables_of_latest_files(_standing_docs(spark, root), ["competition_id"]))


def club_form_28_days_query(spark: SparkSession, root: str) -> DataFrame:
    """Four-week form of every club in every season."""
    return club_form_28_days(Gold(spark, root).silver_standings())


def scorer_leaderboard_query(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 scorers of the current scorer fact."""
    return scorer_leaderboard(Gold(spark, root).scorer_lines())


def goals_by_section_query(spark: SparkSession, root: str) -> DataFrame:
    """Goals by playing section in each season's latest scorer list."""
    return goals_by_section(Gold(spark, root).docs("scorers", bronze.SCORER_FIELDS))


def manager_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """Change log of managers at every club."""
    return manager_changes(Gold(spark, root).silver_managers())


def manager_spell_record_query(spark: SparkSession, root: str) -> DataFrame:
    """Record of every manager spell."""
    g = Gold(spark, root)
    return manager_spell_record(g.fact_standings(), g.dim_managers())


def player_transfers_query(spark: SparkSession, root: str) -> DataFrame:
    """Club changes seen in successive squad lists."""
    g = Gold(spark, root)
    return player_transfers(g.silver_players(), files_of(g.docs("teams", [])))


def squad_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Squad profile of every club in its competition's latest squad list."""
    return squad_profile(Gold(spark, root).docs("teams", ["teams.id", "teams.squad"]))


def squad_roster_outer_query(spark: SparkSession, root: str) -> DataFrame:
    """Current rosters, keeping clubs whose squad is missing."""
    return squad_roster_outer(Gold(spark, root).docs("teams", ["teams.id", "teams.squad"]))


def competition_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Per competition and season summary of the latest table."""
    return competition_summary(tables_of_latest_files(_standing_docs(spark, root), ["competition_id", "season_id"]))


def first_seen_players_query(spark: SparkSession, root: str) -> DataFrame:
    """First listing of every player."""
    return first_seen_players(bronze.players(Gold(spark, root).docs("teams", bronze.PLAYER_FIELDS), dedupe=False))


def changed_players_between_fetches_query(spark: SparkSession, root: str) -> DataFrame:
    """Player attribute changes between consecutive squad listings."""
    g = Gold(spark, root)
    return changed_players_between_fetches(g.silver_players(), files_of(g.docs("teams", [])))


def approx_distinct_players_query(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct squad players per competition."""
    return approx_distinct_players(Gold(spark, root).docs("teams", ["teams.squad.id"]))


def approx_goal_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate goal quantiles per season year."""
    return approx_goal_quantiles(Gold(spark, root).docs("scorers", ["filters.season", "season.id", "scorers.goals"]))
