"""Data-quality jobs over the landed feeds: landing inventory, late landings, standings
arithmetic checks, rejected keys, unreadable dates, club-name drift and scorers that no
squad lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions import club_name_key, normalize_text, parse_loose_date
from pitchline.operators.relational import count_later_below, least_of_later, with_sequence_number
from pitchline.plans import bronze
from pitchline.session import scratch_path
from pitchline.sources import Warehouse, distinct_files, read_feed, read_table

FEED_NAMES = ("teams", "standings", "scorers")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def landing_inventory(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct files and exact duplicate landings per feed and competition."""
    parts = []
    for feed, docs in feeds.items():
        parts.append(docs.groupBy("competition_id").agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.countDistinct("file_path").alias("distinct_files"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        ).select(F.lit(feed).alias("feed"), "competition_id", "landed_rows", "distinct_files",
                 (F.col("landed_rows") - F.col("distinct_files")).alias("duplicate_rows"),
                 "first_fetched_at", "last_fetched_at"))
    return _union(parts)


def late_landing_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Files that landed after a newer fetch of the same feed and competition had landed.

    A file is late when the earliest landing among strictly newer fetches precedes its own.
    The newer files that landed before it are counted without pairing files, so a competition
    that is fetched all the time costs no more than many quiet ones.
    """
    files = _union([
        distinct_files(docs.select("file_path", "competition_id", "fetched_at", "landed_at"))
        .withColumn("feed", F.lit(feed)) for feed, docs in feeds.items()])
    fetch = ["feed", "competition_id", "fetched_at"]
    per_fetch = with_sequence_number(files.groupBy(*fetch).agg(F.min("landed_at").alias("_landed")), fetch, "_number")
    highest = per_fetch.agg(F.max("_number")).first()[0] or 0
    newer = least_of_later(per_fetch, fetch[:2], "fetched_at", "_landed", "_newer").drop("_landed")
    late = count_later_below(files.join(newer, fetch), F.col("_newer") < F.col("landed_at"), fetch[:2],
                             "_number", highest, "landed_at", "newer_files_before")
    return late.select("feed", "file_path", "competition_id", "fetched_at", "landed_at", "newer_files_before")


def feed_gaps(manifest: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Longest runs of weeks, within the span of a competition's files, without a file of an
    enabled feed.  Weeks start on Monday; each feed is first reduced to its weeks."""
    weeks = _union([docs.select("competition_id", F.lit(feed).alias("folder"),
                                F.date_trunc("week", "fetched_at").cast("date").alias("week")).distinct()
                    for feed, docs in feeds.items()])
    spans = weeks.groupBy("competition_id").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    wanted = manifest.where(F.col("enabled") & F.col("folder").isin(*feeds)).select("competition_id", "folder").distinct()
    due = wanted.join(spans, "competition_id").select(
        "competition_id", "folder", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week"))
    missing = due.join(weeks, ["competition_id", "folder", "week"], "left_anti")
    # Within a run of weeks, the week less its place in the order is always the same day.
    place = F.row_number().over(Window.partitionBy("competition_id", "folder").orderBy("week"))
    runs = missing.withColumn("run", F.date_sub("week", (7 * place).cast("int")))
    return runs.groupBy("competition_id", "folder", "run").agg(
        F.min("week").alias("gap_start"), F.max("week").alias("gap_end"), F.count(F.lit(1)).alias("weeks_missing")).drop("run")


STANDING_RULES = {
    "null_team_id": lambda: F.col("team_id").isNull(),
    "games_mismatch": lambda: F.col("won") + F.col("draw") + F.col("lost") != F.col("played_games"),
    "goal_difference_mismatch": lambda: F.col("goals_for") - F.col("goals_against") != F.col("goal_difference"),
    "points_mismatch": lambda: 3 * F.col("won") + F.col("draw") != F.col("points"),
    "null_measure": lambda: reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (
        "played_games", "won", "draw", "lost", "points", "goals_for", "goals_against", "goal_difference")]),
}


def validate_standings(bronze_standings: DataFrame) -> DataFrame:
    """One row per standings entry and broken rule (league arithmetic and the key rule)."""
    checks = F.array(*[F.when(rule(), F.lit(name)) for name, rule in STANDING_RULES.items()])
    return bronze_standings.select(
        "file_path", "table_index", "position", "team_id",
        F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("rule"))


def reject_null_keys(team_docs: DataFrame, standing_docs: DataFrame, scorer_docs: DataFrame,
                     dedupe: bool = True) -> DataFrame:
    """Feed items whose business key is missing, with the reason; they never reach gold.

    Documents without copies need no ``dedupe``.
    """
    files = distinct_files if dedupe else lambda docs: docs
    teams = files(team_docs.select("file_path", "teams")).select(
        "file_path", F.posexplode("teams").alias("i", "t"))
    coach = teams.select(
        F.lit("teams").alias("feed"), "file_path", F.col("t.id").alias("club_id"),
        F.col("i").cast("int").alias("item_index"),
        F.when(F.col("t.coach").isNull(), F.lit("null_coach"))
        .when(F.col("t.coach.id").isNull(), F.lit("null_manager_id")).alias("reason"))
    squad = teams.select("file_path", F.col("t.id").alias("club_id"),
                         F.posexplode("t.squad").alias("j", "p")).where(F.col("p.id").isNull()).select(
        F.lit("teams").alias("feed"), "file_path", "club_id", F.col("j").cast("int").alias("item_index"),
        F.lit("null_player_id").alias("reason"))
    table_pos = files(standing_docs.select("file_path", "standings")).select(
        "file_path", F.posexplode("standings").alias("g_i", "g")).select(
        "file_path", "g_i", F.posexplode("g.table").alias("e_i", "e")).where(F.col("e.team.id").isNull())
    standing = table_pos.select(
        F.lit("standings").alias("feed"), "file_path", F.lit(None).cast("bigint").alias("club_id"),
        F.col("e_i").cast("int").alias("item_index"), F.lit("null_team_id").alias("reason"))
    scorer = files(scorer_docs.select("file_path", "scorers")).select(
        "file_path", F.posexplode("scorers").alias("i", "s")).where(
        F.col("s.player.id").isNull() | F.col("s.team.id").isNull()).select(
        F.lit("scorers").alias("feed"), "file_path", F.col("s.team.id").alias("club_id"),
        F.col("i").cast("int").alias("item_index"), F.lit("null_scorer_key").alias("reason"))
    return _union([coach.where(F.col("reason").isNotNull()), squad, standing, scorer])


def invalid_dates_report(team_docs: DataFrame, scorer_docs: DataFrame) -> DataFrame:
    """Raw date strings that cannot be read as dates, per field, with their frequency."""
    teams = distinct_files(team_docs.select("file_path", "teams")).select(F.explode("teams").alias("t"))
    squad = teams.select(F.explode("t.squad.dateOfBirth").alias("v")).select(
        F.lit("player_dob").alias("field"), "v")
    coach = teams.select(F.inline(F.array(
        F.struct(F.lit("manager_dob").alias("field"), F.col("t.coach.dateOfBirth").alias("v")),
        F.struct(F.lit("contract_start").alias("field"), F.col("t.coach.contract.start").alias("v")),
        F.struct(F.lit("contract_until").alias("field"), F.col("t.coach.contract.until").alias("v")))))
    scorer = distinct_files(scorer_docs.select("file_path", "scorers")).select(
        F.lit("scorer_dob").alias("field"), F.explode("scorers.player.dateOfBirth").alias("v"))
    values = _union([squad, coach, scorer]).where(F.col("v").isNotNull())
    bad = values.where(parse_loose_date(F.trim(F.col("v"))).isNull())
    return bad.groupBy("field", F.col("v").alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def club_name_variants(team_docs: DataFrame, standing_docs: DataFrame, scorer_docs: DataFrame) -> DataFrame:
    """Distinct raw spellings of each club's name across the three feeds."""
    team_names = team_docs.select(F.explode("teams").alias("t")).select(
        F.col("t.id").alias("club_id"), F.col("t.name").alias("name"))
    standing_names = standing_docs.select(F.explode("standings").alias("g")).select(
        F.explode("g.table.team").alias("t")).select(F.col("t.id").alias("club_id"), F.col("t.name").alias("name"))
    scorer_names = scorer_docs.select(F.explode("scorers.team").alias("t")).select(
        F.col("t.id").alias("club_id"), F.col("t.name").alias("name"))
    names = _union([team_names, standing_names, scorer_names]).where(
        F.col("club_id").isNotNull() & F.col("name").isNotNull())
    # Copies of a file repeat names only, so distinct spellings are unaffected by them.
    spellings = names.distinct()
    return spellings.groupBy("club_id").agg(
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.countDistinct(normalize_text(F.col("name"))).alias("n_normalized"),
    ).select("club_id", F.size("variants").cast("bigint").alias("n_variants"), "n_normalized", "variants")


def scorer_squad_reconciliation(scorer_docs: DataFrame, team_docs: DataFrame) -> DataFrame:
    """Listed scorers absent from every squad of their competition and season."""
    entries = bronze.scorers(scorer_docs).where(F.col("player_id").isNotNull())
    squads = (team_docs.select("competition_id", F.col("season.id").alias("season_id"),
                               F.explode("teams.squad").alias("sq"))
              .select("competition_id", "season_id", F.explode("sq.id").alias("player_id"))
              .where(F.col("player_id").isNotNull()).distinct())
    unmatched = entries.join(squads, ["competition_id", "season_id", "player_id"], "left_anti")
    key = ["competition_id", "season_id", "player_id"]
    return unmatched.groupBy(*key).agg(
        F.max_by(F.col("club_id"), F.struct(F.col("ingestion_ts"), F.col("file_path"))).alias("club_id"),
        F.min("ingestion_ts").alias("first_listed_at"))


def scorer_club_name_key(scorer_docs: DataFrame) -> DataFrame:
    """A comparable key for every raw club name of the scorer feed."""
    names = scorer_docs.select(F.explode("scorers.team").alias("t")).select(
        F.col("t.name").alias("raw_name"), F.col("t.id").alias("club_id")).where(F.col("raw_name").isNotNull())
    return names.groupBy("raw_name").agg(F.countDistinct("club_id").alias("clubs")).select(
        "raw_name", club_name_key(F.col("raw_name")).alias("name_key"), "clubs")


# -- queries over a folder of landed document tables --

def _feeds(spark: SparkSession, root: str, fields: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, root, feed, (fields or {}).get(feed, [])) for feed in FEED_NAMES}


def landing_inventory_query(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of landed files per feed and competition."""
    return landing_inventory(_feeds(spark, root))


def late_landing_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after newer fetches."""
    return late_landing_report(_feeds(spark, root))


def validate_standings_query(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Standings entries failing a league rule, written to the warehouse's quarantine table."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    failing = validate_standings(bronze.standings(read_feed(spark, root, "standings", bronze.STANDING_FIELDS)))
    return spark.read.parquet(wh.publish(failing, "quarantined_standings"))


def feed_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    """Runs of weeks in which an enabled feed of a competition was not fetched."""
    return feed_gaps(read_table(spark, root, "landing_manifest"), _feeds(spark, root))


def reject_null_keys_query(spark: SparkSession, root: str) -> DataFrame:
    """Feed items with a missing business key."""
    f = _feeds(spark, root, {"teams": ["teams.id", "teams.coach.id", "teams.squad.id"],
                             "standings": ["standings.table.team.id"],
                             "scorers": ["scorers.player.id", "scorers.team.id"]})
    return reject_null_keys(f["teams"], f["standings"], f["scorers"])


def invalid_dates_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable raw date strings."""
    f = _feeds(spark, root, {"teams": ["teams.squad.dateOfBirth", "teams.coach.dateOfBirth", "teams.coach.contract"],
                             "scorers": ["scorers.player.dateOfBirth"]})
    return invalid_dates_report(f["teams"], f["scorers"])


def club_name_variants_query(spark: SparkSession, root: str) -> DataFrame:
    """Naming drift of clubs across feeds."""
    f = _feeds(spark, root, {"teams": ["teams.id", "teams.name"], "standings": ["standings.table.team"],
                             "scorers": ["scorers.team"]})
    return club_name_variants(f["teams"], f["standings"], f["scorers"])


def scorer_squad_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Scorers who appear in no squad of their competition and season."""
    f = _feeds(spark, root, {"teams": ["season.id", "teams.squad.id"], "scorers": bronze.SCORER_FIELDS})
    return scorer_squad_reconciliation(f["scorers"], f["teams"])


def scorer_club_name_key_query(spark: SparkSession, root: str) -> DataFrame:
    """Comparable keys of raw scorer-feed club names."""
    return scorer_club_name_key(read_feed(spark, root, "scorers", ["scorers.team"]))
