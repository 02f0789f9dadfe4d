"""Gold dimensions and facts.

Dimensions are computed from the whole silver history in one shuffle on the business
key (see :mod:`pitchline.operators.scd`), which equals applying every landed file as a
batch in ``(ingestion_ts, file_path)`` order.  Surrogate keys number each batch's new
versions after all earlier batches' versions, in business-key order, with a
distributed exact numbering instead of a single-task global row number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.operators import (
    changed_columns,
    scd1_fold,
    scd2_versions,
    scd2_versions_of_spans,
    with_nearest_mark,
    with_sequence_number,
)
from pitchline.operators.scd import highest_valid_version, next_batch_of_group
from pitchline.plans import bronze, silver
from pitchline.sources import read_feed

CLUB_ATTRS = ["football_club", "club_abbreviation", "club_logo", "club_address",
              "club_website", "founded", "venue", "data_source"]
SEASON_ATTRS = ["competition_id", "season_name", "season_year", "season_start_date",
                "season_end_date", "current_matchday", "winner_id", "source"]
PLAYER_TRACKED = ["club_id", "player_name", "position", "date_of_birth", "player_nationality"]
MANAGER_TRACKED = ["club_id", "manager_name", "date_of_birth", "manager_nationality",
                   "contract_start_date", "contract_end_date"]
DIM_PLAYER_COLS = ["player_sk", "player_id", *PLAYER_TRACKED, "valid_from", "valid_to",
                   "is_current", "ingestion_ts", "source", "record_hash"]
DIM_MANAGER_COLS = ["manager_sk", "manager_id", *MANAGER_TRACKED, "valid_from", "valid_to",
                    "is_current", "ingestion_ts", "source", "record_hash"]


def dim_clubs(silver_clubs: DataFrame) -> DataFrame:
    """Type 1 club dimension: latest cleaned attributes, first and last batch times."""
    rows = silver_clubs.where(F.col("club_id").isNotNull())
    return scd1_fold(rows, "club_id", CLUB_ATTRS)


def dim_season(silver_season: DataFrame) -> DataFrame:
    """Type 1 season dimension: latest typed attributes, first and last batch times."""
    rows = silver_season.where(F.col("season_id").isNotNull())
    return scd1_fold(rows, "season_id", SEASON_ATTRS)


def player_versions(silver_players: DataFrame) -> DataFrame:
    """A version of a player for every change of a tracked attribute."""
    return scd2_versions(silver_players, "player_id", PLAYER_TRACKED, ["source", "record_hash"])


def changes_of_players(silver_players: DataFrame, files: DataFrame | None = None,
                       tracked: list[str] = PLAYER_TRACKED) -> DataFrame:
    """The versions of players without source and digest, one for every change of ``tracked``
    values.  ``files`` has the landed files, which are looked up in the rows if not given."""
    files = silver_players if files is None else files
    return scd2_versions_of_spans(silver_players, files.select("competition_id", "ingestion_ts", "file_path"),
                                  "player_id", tracked, "competition_id")


def digested_player_versions(silver_players: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The versions of :func:`player_versions` for rows whose digests are those of their values.

    Copies of a row never differ from it, so they open no version.  Digests, by far the longest
    values, are worked out again for the versions instead of being sent with every row.
    """
    return changes_of_players(silver_players, files).withColumns({"source": F.lit("teams"), "record_hash": silver.player_hash()})


def numbered_players(versions: DataFrame, sk_offset: int = 0) -> DataFrame:
    """The player dimension: versions with surrogate keys in the order they opened."""
    order = ["valid_from", "_open_batch", "player_id"]
    return with_sequence_number(versions, order, "player_sk", offset=sk_offset).select(*DIM_PLAYER_COLS)


def dim_players(silver_players: DataFrame, sk_offset: int = 0) -> DataFrame:
    """Type 2 player dimension: a new version whenever a tracked attribute changes."""
    return numbered_players(player_versions(silver_players), sk_offset)


def manager_versions(silver_managers: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Versions of managers; replaced managers of clubs in a batch are closed.

    A manager's version is closed by the first later batch that lists the manager's club
    but not the manager.  Every batch strictly between two rows of one manager lacks
    that manager, so the closing batch is simply the club's next batch, if it comes
    before the manager's own next row.  ``batches`` has all manager rows of the clubs
    involved, where ``silver_managers`` has only some managers.
    """
    nxt = next_batch_of_group(silver_managers if batches is None else batches, "club_id")
    rows = silver_managers.join(nxt, ["club_id", "ingestion_ts", "file_path"], "left")
    return scd2_versions(rows, "manager_id", MANAGER_TRACKED, ["source", "record_hash"],
                         closed_by=("_group_next_ts", "_group_next_batch"))


def numbered_managers(versions: DataFrame, sk_offset: int = 0) -> DataFrame:
    """The manager dimension: versions with surrogate keys in the order they opened."""
    order = ["valid_from", "_open_batch", "manager_id"]
    return with_sequence_number(versions, order, "manager_sk", offset=sk_offset).select(*DIM_MANAGER_COLS)


def dim_managers(silver_managers: DataFrame, sk_offset: int = 0) -> DataFrame:
    """Type 2 manager dimension."""
    return numbered_managers(manager_versions(silver_managers), sk_offset)


def latest_file_per(files: DataFrame, keys: list[str], ts: str = "ingestion_ts") -> DataFrame:
    """The latest landed file (greatest ``ts``, then ``file_path``) of each key.

    A grouped max with partial aggregation: one small row per key leaves each task.
    """
    return (files.groupBy(*keys).agg(F.max(F.struct(F.col(ts), F.col("file_path"))).alias("_l"))
            .select(*keys, F.col("_l.file_path").alias("file_path")))


def snapshots_with_players(silver_standings: DataFrame, players: DataFrame) -> DataFrame:
    """Standings snapshots of clubs with at least one player (any version or listing).

    The club list is one small row per club, so Spark may broadcast it once its
    measured size allows, and otherwise runs a shuffled semi-join.
    """
    with_players = players.where(F.col("club_id").isNotNull()).select("club_id").distinct()
    return silver_standings.join(with_players, "club_id", "left_semi")


def with_manager_in_post(snapshots: DataFrame, managers: DataFrame, name: str) -> DataFrame:
    """Add the manager version of each snapshot's club valid at that time (highest key if
    several) as a struct ``name`` with ``manager_sk``.

    Changes of the manager in post are marks on a club's time line, and a snapshot takes the
    latest one, so it is never paired with all managers that its club ever had.
    """
    in_post = highest_valid_version(managers, "club_id", "manager_sk").withColumnRenamed("valid_from", "ingestion_ts")
    return with_nearest_mark(snapshots, in_post, ["club_id"], "ingestion_ts", name)


def fact_standings(silver_standings: DataFrame, players: DataFrame, managers: DataFrame,
                   build_ts: Column | None = None) -> DataFrame:
    """Periodic snapshot fact: one row per standings snapshot of a club that has players.

    ``players`` is anything with the ``club_id`` of every club that has players.
    """
    snaps = snapshots_with_players(silver_standings, players)
    return with_manager_in_post(snaps, managers, "_in_post").select(
        "file_path", "ingestion_ts", "competition_id", "season_id", "season_year", "club_id",
        F.col("_in_post.manager_sk").alias("manager_sk"), "total_games_played", "won", "draw", "lost", "total_goals_scored",
        "total_goals_conceded", "goal_difference", "points", "source",
        (build_ts if build_ts is not None else F.current_timestamp()).alias("updated_at"),
    )


def current_players(silver_players: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Each player's current version without its surrogate key."""
    return changes_of_players(silver_players, files).where("is_current").select("player_id", *PLAYER_TRACKED, "is_current")


def scorer_lines(silver_scorers: DataFrame, scorer_files: DataFrame, players: DataFrame) -> DataFrame:
    """Rows of each competition's latest scorer list whose player has a current version."""
    latest = latest_file_per(scorer_files, ["competition_id"])
    rows = silver_scorers.join(F.broadcast(latest), ["competition_id", "file_path"], "left_semi")
    current = players.where("is_current").select("player_id", *([c for c in ["player_sk"] if c in players.columns]))
    return rows.join(current, "player_id")


def fact_scorers(silver_scorers: DataFrame, scorer_files: DataFrame, players: DataFrame,
                 build_ts: Column | None = None) -> DataFrame:
    """Current-state scorer fact: each competition's latest scorer list, keyed to the
    player's current version; scorers without one drop out."""
    return scorer_lines(silver_scorers, scorer_files, players).select(
        "player_sk", "player_id", "club_id", "competition_id", "season_id",
        "total_matches_played", "goals", "assists", "penalties",
        (build_ts if build_ts is not None else F.current_timestamp()).alias("updated_at"),
    )


def files_of(docs: DataFrame) -> DataFrame:
    """Distinct landed files of a feed with their batch time."""
    return (docs.select("file_path", "competition_id", F.col("fetched_at").alias("ingestion_ts"))
            .dropDuplicates(["file_path"]))


class Gold:
    """The gold tables of one folder of landed documents, built lazily on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def docs(self, feed: str, fields: list[str] | None = None) -> DataFrame:
        """Landed documents of a feed, read with only ``fields`` (all when None)."""
        key = f"docs_{feed}_{','.join(fields) if fields is not None else '*'}"
        return self._get(key, lambda: read_feed(self.spark, self.root, feed, fields))

    def silver_standings(self) -> DataFrame:
        return self._get("s_standings", lambda: silver.standings_from_docs(
            self.docs("standings", bronze.STANDING_FIELDS)))

    def silver_scorers(self) -> DataFrame:
        return self._get("s_scorers", lambda: silver.scorers_from_docs(self.docs("scorers", bronze.SCORER_FIELDS)))

    def silver_managers(self) -> DataFrame:
        return self._get("s_managers", lambda: silver.managers_from_docs(
            self.docs("teams", bronze.MANAGER_FIELDS)))

    def silver_players(self) -> DataFrame:
        return self._get("s_players", lambda: silver.players_from_docs(self.docs("teams", bronze.PLAYER_FIELDS)))

    def dim_clubs(self) -> DataFrame:
        # Copies of a file cannot change a type 1 fold, so no file-level deduplication.
        return self._get("clubs", lambda: dim_clubs(
            silver.clubs_from_docs(self.docs("teams", bronze.CLUB_FIELDS), dedupe=False)))

    def dim_season(self) -> DataFrame:
        return self._get("season", lambda: dim_season(
            silver.season_from_docs(self.docs("teams", bronze.SEASON_FIELDS), dedupe=False)))

    def current_scorers(self) -> DataFrame:
        """The current versions of the players in the latest scorer lists."""
        return self._get("current_scorers", lambda: current_players(
            self.of_scorers(self.silver_players()), files_of(self.docs("teams", []))))

    def of_scorers(self, rows: DataFrame) -> DataFrame:
        """The rows of players in the latest scorer lists.

        These lists name few of all players.  Their ids go to every task, so that nothing is sent
        or kept for the others.
        """
        return rows.join(F.broadcast(self.latest_scorers().select("player_id").distinct()), "player_id", "left_semi")

    def scorer_lines(self) -> DataFrame:
        """The scorer fact's rows without surrogate key and build time."""
        return self._get("scorer_lines", lambda: scorer_lines(
            self.latest_scorers(), files_of(self.docs("scorers", [])), self.listed_scorers()))

    def latest_scorers(self) -> DataFrame:
        """Silver scorers of each competition's latest list, chosen before lists are flattened."""
        docs = self.docs("scorers", bronze.SCORER_FIELDS)
        latest = latest_file_per(files_of(self.docs("scorers", [])), ["competition_id"])
        return self._get("latest_scorers", lambda: silver.scorers_from_docs(
            docs.join(F.broadcast(latest), ["competition_id", "file_path"], "left_semi")))

    def listed_scorers(self) -> DataFrame:
        """The ids of the latest scorers that are in any squad.  Each has a current version: nothing
        from outside closes one."""
        ids = F.flatten(F.transform("teams", lambda team: F.transform(F.coalesce(team["squad"], F.array()), lambda p: p["id"])))
        return self._get("listed_scorers", lambda: self.of_scorers(
            self.docs("teams", ["teams.squad.id"]).select(F.explode(ids).alias("player_id")))
            .distinct().withColumn("is_current", F.lit(True)))

    def club_snapshots(self) -> DataFrame:
        """Standings snapshots of clubs that have players: the fact's rows without the
        manager key, for readers that need only the measures."""
        return self._get("snapshots", lambda: snapshots_with_players(
            self.silver_standings(), self.player_clubs()))

    def player_clubs(self) -> DataFrame:
        return self._get("player_clubs", lambda: silver.clubs_with_players(
            self.docs("teams", ["teams.id", "teams.squad.id"])))

    def dim_players(self) -> DataFrame:
        return self._get("players", lambda: numbered_players(
            digested_player_versions(self.silver_players(), files_of(self.docs("teams", [])))))

    def dim_managers(self) -> DataFrame:
        return self._get("managers", lambda: dim_managers(self.silver_managers()))

    def fact_standings(self) -> DataFrame:
        # The clubs of all player versions are those of all squads, so the club filter does not
        # wait for the versioned dimension.
        return self._get("f_standings", lambda: fact_standings(
            self.silver_standings(), self.player_clubs(), self.dim_managers()))

    def fact_scorers(self) -> DataFrame:
        return self._get("f_scorers", lambda: fact_scorers(
            self.latest_scorers(), files_of(self.docs("scorers", [])), self.dim_players()))


# -- queries over a folder of landed document tables --

def dim_clubs_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 club dimension over every landed team document."""
    return Gold(spark, root).dim_clubs()


def dim_season_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 season dimension over every landed team document."""
    return Gold(spark, root).dim_season()


def dim_players_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 player dimension over every landed team document."""
    return Gold(spark, root).dim_players()


def dim_managers_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 manager dimension over every landed team document."""
    return Gold(spark, root).dim_managers()


def fact_standings_query(spark: SparkSession, root: str) -> DataFrame:
    """Periodic snapshot fact of league standings."""
    return Gold(spark, root).fact_standings()


def fact_scorers_query(spark: SparkSession, root: str) -> DataFrame:
    """Current-state scorer fact."""
    return Gold(spark, root).fact_scorers()


def player_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each player who changed at least once, numbered in validity order."""
    dim = Gold(spark, root).dim_players()
    w = Window.partitionBy("player_id")
    multi = dim.withColumn("_n", F.count(F.lit(1)).over(w)).where("_n >= 2")
    ordered = w.orderBy("valid_from", "player_sk")
    return multi.select(
        "player_id", F.row_number().over(ordered).alias("version_number"), "player_sk",
        "club_id", "position", "player_nationality", "valid_from", "valid_to", "is_current",
    )


def manager_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each manager in validity order, with the attributes that changed."""
    order = Window.partitionBy("manager_id").orderBy("valid_from", "manager_sk")
    before = {c: F.lag(c).over(order) for c in MANAGER_TRACKED}
    number = F.row_number().over(order)
    changed = F.when(number == 1, F.array().cast("array<string>")).otherwise(
        changed_columns(before, {c: F.col(c) for c in MANAGER_TRACKED}))
    return Gold(spark, root).dim_managers().select(
        "manager_id", number.alias("version_number"), "manager_sk", "club_id", "manager_name", "contract_start_date",
        "contract_end_date", "valid_from", "valid_to", "is_current", changed.alias("changed_columns"))
