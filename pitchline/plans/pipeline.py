"""The warehouse run: landed documents -> bronze -> silver -> gold -> views.

Files are loaded in *loads*: the not-yet-loaded files of one feed.  A load writes its rows
to every bronze table of the feed and is registered last, and nobody reads the rows of a
load that isn't registered.  Silver cleans load by load.  Gold recomputes the clubs,
seasons, players and managers that new loads touch, from all their silver rows, and then
marks the loads as done.  Each layer therefore knows what it still has to do: a job that
stopped anywhere goes on where it was, and the result equals one run over all files,
whatever order they landed in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline import schemas
from pitchline.operators import with_sequence_number
from pitchline.plans import bronze, fact_changes, gold, quality, silver, views
from pitchline.session import scratch_folder, scratch_path
from pitchline.sources import (
    Warehouse,
    changed_fields,
    numbered_copies,
    place,
    read_feed,
    read_json_lines,
    read_table,
    whole_documents,
)
from pitchline.sources.json_lines import ISSUES
from pitchline.sources.warehouse import LAYOUT
from pitchline.sources.weeks import ARRIVED, merge_loads, merged_weeks, read_weeks

BRONZE_TABLES = {
    "teams": ["bronze_clubs", "bronze_managers", "bronze_players", "bronze_season"],
    "standings": ["bronze_standings"],
    "scorers": ["bronze_scorers"],
}
# Each silver table with its bronze source and the function that cleans it, file by file.
SILVER_TABLES = {
    "silver_clubs": ("bronze_clubs", silver.clubs),
    "silver_managers": ("bronze_managers", silver.managers),
    "silver_players": ("bronze_players", silver.first_listed_players),
    "silver_season": ("bronze_season", silver.season),
    "silver_standings": ("bronze_standings", silver.standings),
    "silver_scorers": ("bronze_scorers", silver.scorers),
}
GOLD_TABLES = {
    "dim_clubs_scd1": schemas.DIM_CLUBS, "dim_season_scd1": schemas.DIM_SEASON,
    "dim_managers_scd2": schemas.DIM_MANAGERS, "dim_players_scd2": schemas.DIM_PLAYERS,
    "fact_standings": None, "fact_scorers": None,
}
REGISTRY = "loaded_files"
REJECTS = "rejected_items"
REFRESHED = "refreshed_loads"
QUARANTINE = "quarantined_lines"
CHANGES = "changed_fields"


def _extract(feed: str, docs: DataFrame) -> dict[str, DataFrame]:
    """The bronze tables of documents without copies."""
    if feed == "teams":
        return {"bronze_clubs": bronze.clubs(docs, dedupe=False), "bronze_managers": bronze.managers(docs, dedupe=False),
                "bronze_players": bronze.players_with_repeats(docs), "bronze_season": bronze.season(docs, dedupe=False)}
    if feed == "standings":
        return {"bronze_standings": bronze.standings(docs, dedupe=False)}
    return {"bronze_scorers": bronze.scorers(docs, with_index=True, dedupe=False)}


def _feed_of(name: str) -> str:
    source = SILVER_TABLES[name][0] if name in SILVER_TABLES else name
    return next(feed for feed, tables in BRONZE_TABLES.items() if source in tables)


def registered(wh: Warehouse, feed: str) -> list[str]:
    """The loads of a feed that are complete in all bronze tables."""
    return [load for load in wh.loads(REGISTRY) if load.endswith(f"-{feed}")]


@contextmanager
def new_files(wh: Warehouse, feed: str, docs: DataFrame, only: DataFrame | None = None) -> Iterator[tuple[DataFrame, int]]:
    """Documents of files not yet loaded for ``feed``, one row per file, and their number.

    ``only`` names the competitions to load (all by default).  ``docs`` is read straight from Parquet.  Only paths are compared; the documents are neither
    sent nor kept, so each table made from them reads just the fields that it needs.
    """
    listed, loads = numbered_copies(docs).withColumn("_new", F.col("_copy") == 1), registered(wh, feed)
    if loads:
        known = wh.read_loads(REGISTRY, loads).select("file_path", F.lit(True).alias("_known"))
        listed = listed.join(known, "file_path", "left").withColumn("_new", F.col("_new") & F.col("_known").isNull())
    if only is not None:
        chosen = F.broadcast(only.withColumn("_chosen", F.lit(True)))
        listed = listed.join(chosen, "competition_id", "left").withColumn("_new", F.col("_new") & F.col("_chosen").isNotNull())
    listed = listed.select("_place", "_new").persist()
    rows, files = listed.agg(F.count(F.lit(1)), F.count_if("_new")).first()
    # The shorter of two lists tells the new documents from the others.
    few = files <= rows - files
    chosen = F.broadcast(listed.where("_new" if few else "not _new").select("_place"))
    try:
        yield docs.withColumn("_place", place()).join(chosen, "_place", "left_semi" if few else "left_anti").drop("_place"), files
    finally:
        listed.unpersist()


def load_bronze(wh: Warehouse, feed: str, docs: DataFrame,
                reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None, only: DataFrame | None = None) -> int:
    """Load the not-yet-loaded files of ``docs``, which is read straight from Parquet, into the
    feed's bronze tables, with the items that lack a business key going to the rejects; returns
    the number of files.

    ``reports`` names further tables that get a load made from the new documents, ``only`` the
    competitions to load.
    """
    with new_files(wh, feed, docs, only) as (fresh, files):
        if files:
            load = wh.new_load(feed)
            for name, rows in _extract(feed, fresh).items():
                wh.write_load(rows, name, load, in_place=True)
            nothing = {f: wh.spark.createDataFrame([], schema) for f, (_, schema) in schemas.FEEDS.items()}
            rejects = quality.reject_null_keys(*({**nothing, feed: fresh}[f] for f in BRONZE_TABLES), dedupe=False)
            wh.write_load(rejects, REJECTS, load)
            for name, report in (reports or {}).items():
                wh.write_load(report(fresh), name, load)
            _register(wh, feed, fresh, load)
    return files


def _register(wh: Warehouse, feed: str, docs: DataFrame, load: str) -> None:
    wh.write_load(docs.select(F.lit(feed).alias("feed"), "file_path", "competition_id",
                              F.col("fetched_at").alias("ingestion_ts"), "landed_at"), REGISTRY, load)


def has_rows(wh: Warehouse, name: str) -> bool:
    """Whether a bronze or silver table has any load."""
    return bool(registered(wh, _feed_of(name)))


def read_layer(wh: Warehouse, name: str, loads: Iterable[str] | None = None) -> DataFrame:
    """A bronze or silver table, or only some loads of it."""
    rows = read_weeks(wh, name, registered(wh, _feed_of(name))) if loads is None else wh.read_loads(name, loads)
    return rows.withColumn("record_hash", silver.player_hash()) if name == "silver_players" else rows.drop("repeated")


def merge_bronze(wh: Warehouse) -> DataFrame:
    """Merge the registered loads of every bronze table into few files for each week."""
    names = [name for tables in BRONZE_TABLES.values() for name in tables]
    for name in names:
        merge_loads(wh, name, registered(wh, _feed_of(name)))
    return merged_weeks(wh, names)


def refresh_silver(wh: Warehouse) -> None:
    """Clean the loads that silver doesn't have yet.

    The digests of players would take most of the space on disk.  They follow from the other
    columns, so they are left out there and come back when the table is read.
    """
    for name, (source, clean) in SILVER_TABLES.items():
        for load in sorted({*registered(wh, _feed_of(name))} - {*wh.loads(name)}):
            rows = clean(wh.read_loads(source, [load]))
            wh.write_load(rows.drop("record_hash") if name == "silver_players" else rows, name, load, in_place=True)


def _rebuilt(wh: Warehouse, name: str, key: str, touched: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows of untouched keys and the new rows of the touched ones."""
    return wh.read(name).join(touched, key, "left_anti").unionByName(new) if wh.has(name) else new


def refresh_gold(wh: Warehouse, build_ts: dt.datetime | None = None) -> None:
    """Bring the dimensions and facts up to date with the loads that are new to them.

    Type 1 rows and type 2 versions are recomputed for touched keys only.  Surrogate keys
    follow the order of all versions, so a late file renumbers them, and the facts, which
    carry them, are written anew.
    """
    loads = {feed: sorted({*registered(wh, feed)} - {*wh.loads(REFRESHED)}) for feed in BRONZE_TABLES}
    for name, schema in GOLD_TABLES.items():
        if schema is not None:
            wh.ensure(name, schema)
    if not any(loads.values()):
        return
    ts = F.lit(build_ts or dt.datetime.now(dt.timezone.utc))

    def touched(name: str, key: str) -> DataFrame:
        return read_layer(wh, name, loads["teams"]).where(F.col(key).isNotNull()).select(key).distinct()

    if loads["teams"]:
        for name, source, key, build in (("dim_clubs_scd1", "silver_clubs", "club_id", gold.dim_clubs),
                                         ("dim_season_scd1", "silver_season", "season_id", gold.dim_season)):
            keys = touched(source, key)
            wh.publish(_rebuilt(wh, name, key, keys, build(read_layer(wh, source).join(keys, key, "left_semi"))), name)
        rows, keys = read_layer(wh, "silver_players"), touched("silver_players", "player_id")
        # The first versions are those of all players.
        versions = gold.digested_player_versions(rows.join(keys, "player_id", "left_semi") if wh.has("player_versions") else rows,
                                                 wh.read_loads(REGISTRY, registered(wh, "teams")))
        wh.publish(_rebuilt(wh, "player_versions", "player_id", keys, versions), "player_versions")
        wh.publish(gold.numbered_players(wh.read("player_versions")), "dim_players_scd2", cluster_by="player_id")
        # A club's new file can close the version of anyone who ever managed the club.
        rows = read_layer(wh, "silver_managers")
        keys = rows.join(touched("silver_clubs", "club_id"), "club_id", "left_semi").select("manager_id").distinct()
        own = rows.join(keys, "manager_id", "left_semi")
        batches = rows.join(own.select("club_id").distinct(), "club_id", "left_semi")
        wh.publish(_rebuilt(wh, "manager_versions", "manager_id", keys, gold.manager_versions(own, batches)), "manager_versions")
        wh.publish(gold.numbered_managers(wh.read("manager_versions")), "dim_managers_scd2")
    players = wh.read("dim_players_scd2")
    if has_rows(wh, "silver_standings") and (loads["teams"] or loads["standings"]):
        wh.publish(gold.fact_standings(read_layer(wh, "silver_standings"), players, wh.read("dim_managers_scd2"), ts),
                   "fact_standings")
        fact_changes.log_changes(wh)
    if has_rows(wh, "silver_scorers") and (loads["teams"] or loads["scorers"]):
        files = wh.read_loads(REGISTRY, registered(wh, "scorers")).select("file_path", "competition_id", "ingestion_ts")
        wh.publish(gold.fact_scorers(read_layer(wh, "silver_scorers"), files, players, ts), "fact_scorers")
    for feed, done in loads.items():
        for load in done:
            wh.write_load(wh.spark.createDataFrame([(feed, load)], "feed string, load string")
                          .withColumn("completed_at", F.current_timestamp()), REFRESHED, load)


class WarehouseGold(gold.Gold):
    """Gold tables read from a warehouse instead of being derived from documents."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.root)
        self.wh = wh

    def dim_clubs(self):
        return self.wh.read("dim_clubs_scd1")

    def dim_season(self):
        return self.wh.read("dim_season_scd1")

    def dim_players(self):
        return self.wh.read("dim_players_scd2")

    def dim_managers(self):
        return self.wh.read("dim_managers_scd2")

    def fact_standings(self):
        return self.wh.read("fact_standings")

    def fact_scorers(self):
        return self.wh.read("fact_scorers")

    def club_snapshots(self):
        return self.wh.read("fact_standings")

    def current_scorers(self):
        return self.wh.read("dim_players_scd2").where("is_current")

    def scorer_lines(self):
        return self.wh.read("fact_scorers")


def register_warehouse_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the six KPI views over the published gold tables."""
    return views.register_views(WarehouseGold(wh))


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of every written bronze, silver and gold table."""
    counts = []
    for name in [*(n for tables in BRONZE_TABLES.values() for n in tables), *SILVER_TABLES]:
        counts.append((name, read_layer(wh, name).count() if has_rows(wh, name) else 0))
    for name in GOLD_TABLES:
        counts.append((name, wh.read(name).count() if wh.has(name) else 0))
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh(wh: Warehouse, build_ts: dt.datetime | None = None) -> DataFrame:
    """Take every registered load through silver, gold, features and views."""
    from pitchline.plans import segmentation

    refresh_silver(wh)
    refresh_gold(wh, build_ts)
    if wh.has("fact_standings"):
        wh.publish(segmentation.club_features(wh.read("fact_standings"), wh.read("dim_clubs_scd1")), "club_features")
        if wh.has("fact_scorers"):
            register_warehouse_views(wh)
    return table_counts(wh)


def run_batch(spark: SparkSession, root: str, warehouse: str, build_ts: dt.datetime | None = None) -> DataFrame:
    """Take every enabled manifest entry's landed files through all layers."""
    wh = Warehouse(spark, warehouse)
    ingest(spark, root, wh)
    return refresh(wh, build_ts)


def enabled(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The competitions whose manifest entry for ``feed`` is enabled."""
    manifest = read_table(spark, root, "landing_manifest")
    return manifest.where(F.col("enabled") & (F.col("folder") == feed)).select("competition_id").distinct()


def quarantine(wh: Warehouse, feed: str, lines: DataFrame) -> None:
    """Keep the lines that can't be loaded, unchanged and each once, with their fault."""
    bad = lines.where("fault is not null").select("feed", "source_file", "fetch_date", "fault", "line")
    known = [load for load in wh.loads(QUARANTINE) if load.endswith(f"-{feed}")]
    if known:
        seen = wh.read_loads(QUARANTINE, known).select("source_file", F.sha2("line", 256).alias("digest")).distinct()
        bad = (bad.withColumn("digest", F.sha2("line", 256)).join(seen, ["source_file", "digest"], "left_anti").drop("digest"))
    bad = bad.persist()
    if bad.head(1):
        wh.write_load(bad.select("feed", "source_file", "fetch_date", "fault", "line"), QUARANTINE, wh.new_load(feed))
    bad.unpersist()


def load_json(wh: Warehouse, folders: str) -> None:
    """Load landed JSON files into bronze; ``folders`` has one folder for each feed.

    Lines that hold no whole document go to the quarantine, and fields that are new or of
    another type are reported.  Loading the same files again changes nothing.
    """
    for feed in schemas.FEEDS:
        lines = read_json_lines(wh.spark, folders, feed)
        quarantine(wh, feed, lines)
        # Parsed once: every table then reads only its own fields of the documents.
        docs = whole_documents(lines, feed)
        with scratch_folder(wh.spark, f"parsed-{feed}") as parsed:
            docs.write.options(**LAYOUT).parquet(parsed)
            load_bronze(wh, feed, wh.spark.read.schema(docs.schema).parquet(parsed), {CHANGES: lambda docs, feed=feed: changed_fields(docs, feed)})


def json_report(wh: Warehouse) -> DataFrame:
    """Per feed, date and field: documents with damaged lines, new fields and changed types."""
    empty = wh.spark.createDataFrame([], ISSUES)
    lines = wh.read_loads(QUARANTINE, wh.loads(QUARANTINE)).groupBy("feed", "fetch_date", F.col("fault").alias("issue")).agg(
        F.lit(None).cast("string").alias("field"), F.count(F.lit(1)).alias("documents")) if wh.loads(QUARANTINE) else empty
    # A load counts once it is registered.
    loads = [load for feed in schemas.FEEDS for load in registered(wh, feed) if load in wh.loads(CHANGES)]
    fields = wh.read_loads(CHANGES, loads) if loads else empty
    return (lines.unionByName(fields).groupBy("feed", "fetch_date", "issue", "field")
            .agg(F.sum("documents").alias("documents")))


def json_run(spark: SparkSession, folders: str, warehouse: str, build_ts: dt.datetime | None = None) -> DataFrame:
    """Take landed JSON files through all layers; ``folders`` has one folder for each feed."""
    wh = Warehouse(spark, warehouse)
    load_json(wh, folders)
    return refresh(wh, build_ts)


def ingest(spark: SparkSession, root: str, wh: Warehouse) -> None:
    """Load the landed files of every enabled manifest entry into bronze."""
    for feed in schemas.FEEDS:
        load_bronze(wh, feed, read_feed(spark, root, feed), only=enabled(spark, root, feed))


def manifest_report(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Files loaded per manifest entry (0 for disabled entries or entries with no files)."""
    manifest, loads = read_table(spark, root, "landing_manifest"), wh.loads(REGISTRY)
    files = wh.read_loads(REGISTRY, loads) if loads else spark.createDataFrame(
        [], "feed string, competition_id bigint, file_path string")
    loaded = files.groupBy(F.col("feed").alias("folder"), "competition_id").agg(F.countDistinct("file_path").alias("_n"))
    return manifest.join(loaded, ["folder", "competition_id"], "left").select(
        "endpoint", "folder", "competition_id", "enabled",
        F.when(F.col("enabled"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("files_loaded"))


# -- queries over a folder of landed document tables --

def ingest_manifest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every enabled manifest entry's files into bronze and report what each loaded."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    ingest(spark, root, wh)
    return manifest_report(spark, root, wh)


def weekly_batch_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full warehouse run; one row per written table with its row count."""
    return run_batch(spark, root, warehouse or scratch_path(spark, "warehouse"))


def compact_weekly_loads(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every day's landed files into bronze on their own, then merge them by week."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    for feed in schemas.FEEDS:
        with new_files(wh, feed, read_feed(spark, root, feed)) as (docs, files):
            if files:
                # The day of landing travels with the path, which every table copies.
                load, dated = wh.new_load(feed), docs.withColumn("file_path", F.struct("file_path", F.to_date("landed_at").alias(ARRIVED)))
                for name, rows in _extract(feed, dated).items():
                    rows = rows.withColumns({ARRIVED: F.col(f"file_path.{ARRIVED}"), "file_path": F.col("file_path.file_path")})
                    wh.write_load(rows, name, load, folders=ARRIVED)
                _register(wh, feed, docs, load)
    return merge_bronze(wh)


def cluster_dim_players(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the player dimension range-partitioned and sorted by player_id."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    path = wh.publish(gold.Gold(spark, root).dim_players(), "dim_players_scd2", cluster_by="player_id")
    return spark.read.parquet(path)


def publish_grid(wh: Warehouse, rows: DataFrame, name: str, first: str, second: str, tie: str, files: int) -> DataFrame:
    """Write a table so that lookups by either of two columns skip most of its files.

    Rows are cut into stripes of equal size by ``first``, and each stripe into files of equal
    size by ``second``: a value of either column lies in about the square root of ``files``
    files.  ``tie`` makes the order total.  A column ``file_number`` counts the files from 1;
    tables with fewer rows than ``files`` get one for each row.
    """
    total = rows.count()
    files = max(1, min(files, total))
    stripes = max(1, round(files**0.5))
    file_of = lambda place: F.floor((F.col(place) - 1) * files / max(1, total))
    striped = (with_sequence_number(rows, [first, second, tie], "_place")
               .withColumn("_stripe", F.floor(file_of("_place") * stripes / files)).drop("_place"))
    placed = (with_sequence_number(striped, ["_stripe", second, first, tie], "_place")
              .withColumn("file_number", (file_of("_place") + 1).cast("int")).drop("_place", "_stripe"))
    load = wh.new_load(name)
    wh.write_load(placed, name, load, folders="file_number")
    return wh.read_loads(name, [load])


def cluster_standings_history(spark: SparkSession, root: str, files: int = 64, warehouse: str | None = None) -> DataFrame:
    """Publish the standings fact for lookups by club and by time; one row per file with its ranges."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    fact = gold.Gold(spark, root).fact_standings().drop("updated_at")
    path = wh.publish(fact, "fact_standings")
    published = publish_grid(wh, spark.read.parquet(path), "standings_history", "club_id", "ingestion_ts", "file_path", files)
    return published.groupBy("file_number").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("club_id").alias("min_club_id"), F.max("club_id").alias("max_club_id"),
        F.min("ingestion_ts").alias("min_ingestion_ts"), F.max("ingestion_ts").alias("max_ingestion_ts"))


def apply_overrides(dim: DataFrame, overrides: Iterable[tuple[int, str, object]], key: str = "club_id",
                    columns: list[str] = gold.CLUB_ATTRS) -> DataFrame:
    """Replace listed (key, column, value) cells; the later entry wins, NULL allowed.

    ``overrides`` is a short list that a person writes, so it becomes part of the expression.
    """
    cells: dict[str, dict[int, object]] = {}
    for value_of, column, value in overrides:
        if column not in columns:
            raise ValueError(f"{column} can't be corrected in a dimension of {key}")
        cells.setdefault(column, {})[int(value_of)] = value
    types = dict(dim.dtypes)

    def corrected(column: str) -> F.Column:
        out = F.col(column)
        for value_of, value in cells.get(column, {}).items():
            out = F.when(F.col(key) == value_of, F.lit(value).cast(types[column])).otherwise(out)
        return out.alias(column)

    return dim.select(*map(corrected, dim.columns))


def apply_attribute_overrides(spark: SparkSession, root: str, overrides: Iterable[tuple[int, str, object]] = (),
                              warehouse: str | None = None) -> DataFrame:
    """Club dimension with explicit attribute corrections, written to the warehouse."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    corrected = apply_overrides(gold.Gold(spark, root).dim_clubs(), overrides)
    return spark.read.parquet(wh.publish(corrected, "dim_clubs_scd1"))


def apply_season_overrides(spark: SparkSession, root: str,
                           overrides: Iterable[tuple[int, str, object]] = ((9001, "season_year", 2026),),
                           warehouse: str | None = None) -> DataFrame:
    """Season dimension with explicit corrections, such as the year, written to the warehouse."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    corrected = apply_overrides(gold.Gold(spark, root).dim_season(), overrides, "season_id", gold.SEASON_ATTRS)
    return spark.read.parquet(wh.publish(corrected, "dim_season_scd1"))
