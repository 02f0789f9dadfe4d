"""Streaming jobs: keyed upserts, an exactly-once bronze loader, a late-file-correct
change log and the incremental warehouse refresh."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline import schemas
from pitchline.operators import latest_per_key
from pitchline.plans import pipeline, reports, silver
from pitchline.session import scratch_path
from pitchline.sources import Warehouse
from pitchline.sources.documents import table_path

LATEST = ["fetched_at", "file_path"]


def feed_stream(spark: SparkSession, source: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one feed's landed documents, read with the declared schema.

    ``source`` is a folder of document tables (``<table>.parquet`` files or folders, or
    ``<table>/`` folders of landed files, e.g. ``team_docs/``), or a folder holding only
    this feed's landed Parquet files.
    """
    table, schema = schemas.FEEDS[feed]
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = source.rstrip("/")
    for candidate in (f"{base}/{table}.parquet", f"{base}/{table}"):
        path = jvm.org.apache.hadoop.fs.Path(candidate)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            if fs.getFileStatus(path).isFile():
                return reader.option("pathGlobFilter", f"{table}.parquet").load(base)
            return reader.load(candidate)
    return reader.load(base)


def run_feed_stream(spark: SparkSession, source: str, feed: str, state_dir: str,
                    handle: Callable[[DataFrame, int], None], name: str,
                    max_files_per_trigger: int | None = None, fields: tuple[str, ...] = ("*",)) -> None:
    """Process every landed file available now, in micro-batches, then stop.

    Progress is checkpointed under ``state_dir``; calling again resumes after the last
    completed micro-batch.  ``handle`` gets the ``fields`` of the new documents.
    """
    stream = feed_stream(spark, source, feed, max_files_per_trigger).select(*fields)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed") from None


def _upsert_latest(wh: Warehouse, name: str, rows: DataFrame, key: list[str], cols: list[str]) -> None:
    """Merge rows into a keyed table, keeping per key the row of the latest fetch.

    The next version is computed from the stored version and the batch and written as a
    new version, so a replayed batch or an older (late) file leaves the table unchanged.
    """
    merged = rows.select(*cols)
    if wh.has(name):
        merged = wh.read(name).select(*cols).unionByName(merged)
    wh.publish(latest_per_key(merged, key, LATEST), name)


def _state(spark: SparkSession, state_dir: str | None) -> Warehouse:
    return Warehouse(spark, state_dir or scratch_path(spark, "stream-state"))


def stream_latest_standings(spark: SparkSession, source: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Always-current latest standing of every club per competition."""
    wh = _state(spark, state_dir)
    cols = ["competition_id", "club_id", "season_id", "file_path", "fetched_at", "points",
            "total_games_played", "goal_difference"]

    def handle(batch: DataFrame, _epoch: int) -> None:
        rows = silver.standings_from_docs(batch).withColumnRenamed("ingestion_ts", "fetched_at")
        _upsert_latest(wh, "latest_standings", rows, ["competition_id", "club_id"], cols)

    run_feed_stream(spark, source, "standings", wh.root, handle, "latest_standings", max_files_per_trigger)
    return wh.read("latest_standings") if wh.has("latest_standings") else spark.createDataFrame([], _schema(cols))


def stream_scorer_upsert(spark: SparkSession, source: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest season-to-date scoring line of every player per competition and season."""
    wh = _state(spark, state_dir)
    cols = ["competition_id", "season_id", "player_id", "club_id", "fetched_at", "total_matches_played",
            "goals", "assists", "penalties", "file_path"]

    def handle(batch: DataFrame, _epoch: int) -> None:
        rows = silver.scorers_from_docs(batch).withColumnRenamed("ingestion_ts", "fetched_at")
        _upsert_latest(wh, "scorer_lines", rows, ["competition_id", "season_id", "player_id"], cols)

    run_feed_stream(spark, source, "scorers", wh.root, handle, "scorer_lines", max_files_per_trigger)
    out = wh.read("scorer_lines") if wh.has("scorer_lines") else spark.createDataFrame([], _schema(cols))
    return out.drop("file_path")


def _schema(cols: list[str]) -> str:
    types = {"file_path": "string", "fetched_at": "timestamp"}
    return ", ".join(f"{c} {types.get(c, 'bigint')}" for c in cols)


def _load_landed(wh: Warehouse, source: str, feed: str, name: str, max_files_per_trigger: int | None,
                 only: DataFrame | None = None) -> None:
    """Load a feed's files into bronze as they land, those of ``only`` some competitions if given.

    The stream only tells which files are new.  They are then read like any others: every bronze
    table reads just its own fields, which it can't do from the rows of a micro-batch.
    """
    def handle(batch: DataFrame, _epoch: int) -> None:
        # Paths come encoded, and characters that stand for others in a pattern are meant as they are.
        paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(row[0])) for row in batch.distinct().collect()]
        if paths:
            pipeline.load_bronze(wh, feed, wh.spark.read.schema(schemas.FEEDS[feed][1]).parquet(*paths), only=only)

    run_feed_stream(wh.spark, source, feed, wh.root, handle, name, max_files_per_trigger, fields=("_metadata.file_path",))


def stream_raw_to_bronze(spark: SparkSession, source: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed documents of all feeds to bronze exactly once; report the tables."""
    wh = _state(spark, state_dir)
    for feed in schemas.FEEDS:
        _load_landed(wh, source, feed, f"bronze_{feed}", max_files_per_trigger)
    rows = []
    for tables in pipeline.BRONZE_TABLES.values():
        for name in tables:
            if pipeline.has_rows(wh, name):
                df = pipeline.read_layer(wh, name)
                rows.append((name, df.select("file_path").distinct().count(), df.count()))
            else:
                rows.append((name, 0, 0))
    return spark.createDataFrame(rows, "table_name string, distinct_files bigint, bronze_rows bigint")


def stream_manager_changes(spark: SparkSession, source: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Manager change log kept correct as team documents land, late files included.

    The state is every club's manager rows; each micro-batch appends its new rows and
    recomputes the change log of the clubs it touches only, replacing their entries, so
    a late file between two others retracts and adds changes as needed.
    """
    wh = _state(spark, state_dir)
    log_cols = ["club_id", "file_path", "changed_at", "previous_manager_id", "new_manager_id"]

    def handle(batch: DataFrame, _epoch: int) -> None:
        rows = silver.managers_from_docs(batch).select("club_id", "file_path", "ingestion_ts", "manager_id").persist()
        known = wh.loads("manager_rows")
        fresh = rows.join(wh.read_loads("manager_rows", known).select("file_path").distinct(), "file_path",
                          "left_anti") if known else rows
        wh.write_load(fresh, "manager_rows", wh.new_load("teams"))
        # The clubs of the whole batch, known files included: after a stop the log may lack them.
        touched = rows.select("club_id").where(F.col("club_id").isNotNull()).distinct()
        history = wh.read_loads("manager_rows", wh.loads("manager_rows")).join(touched, "club_id", "left_semi")
        changes = reports.manager_changes(history).select(*log_cols)
        if wh.has("manager_changes"):
            changes = wh.read("manager_changes").join(touched, "club_id", "left_anti").unionByName(changes)
        wh.publish(changes, "manager_changes")
        rows.unpersist()

    run_feed_stream(spark, source, "teams", wh.root, handle, "manager_changes", max_files_per_trigger)
    if wh.has("manager_changes"):
        return wh.read("manager_changes")
    return spark.createDataFrame([], "club_id bigint, file_path string, changed_at timestamp, "
                                     "previous_manager_id bigint, new_manager_id bigint")


def incremental_refresh(spark: SparkSession, source: str, warehouse: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream newly landed files through every layer, keeping the warehouse equal to a
    full batch run; returns the row count of every written table.

    Each micro-batch registers its new files in bronze.  Once the streams are drained, every
    registered load that silver or gold doesn't have yet goes through them, also one left
    by a run that stopped, and is marked as done.  A manifest in ``source`` is honoured.
    """
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    listed = wh.exists(table_path(source, "landing_manifest"))
    for feed in schemas.FEEDS:
        _load_landed(wh, source, feed, f"refresh_{feed}", max_files_per_trigger,
                     pipeline.enabled(spark, source, feed) if listed else None)
    return pipeline.refresh(wh)
