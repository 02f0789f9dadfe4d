"""Scans of the landed feed documents.

Each landed JSON file is one row of a document table: four landing columns followed by
the nested API response.  Reads always use the declared schema, so the scan reads only
the nested fields a job selects (nested schema pruning) and never infers types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline import schemas
from pitchline.session import ensure_utc

DOCUMENTS_AT_ONCE = 256


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str, fields: list[str] | None = None) -> DataFrame:
    """Read the landed documents of one feed (``teams``, ``standings`` or ``scorers``).

    ``fields`` (dotted paths) narrows the declared schema so that only those nested
    columns are read; the landing columns are always included.  The warehouse is
    defined in UTC (batch dates, day arithmetic), so reading a feed pins the session
    time zone to UTC.  It also makes Parquet batches smaller: a document can hold hundreds of
    players, and a task keeps a whole batch of documents in memory.
    """
    ensure_utc(spark)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", DOCUMENTS_AT_ONCE)
    table, schema = schemas.FEEDS[feed]
    if fields is not None:
        schema = schemas.prune(schema, [name for name, _ in schemas.LANDING_FIELDS] + list(fields))
    return spark.read.schema(schema).parquet(table_path(root, table))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table that isn't one of the three feeds, such as ``landing_manifest``."""
    declared = {
        "match_docs": schemas.MATCH_DOCS,
        "landing_manifest": schemas.LANDING_MANIFEST,
        "competition_list": schemas.COMPETITION_LIST,
    }.get(table)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(root, table))


def place() -> Column:
    """Where a row lies in the Parquet files that a DataFrame reads."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def numbered_copies(docs: DataFrame) -> DataFrame:
    """The place and the number (from 1) of every copy of each landed file."""
    copies = Window.partitionBy("file_path").orderBy("_place")
    return docs.select("file_path", "competition_id", place().alias("_place")).withColumn("_copy", F.row_number().over(copies))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row per landed file, for documents read straight from Parquet.

    Only paths are compared, and the places of second and later copies are sent to every task.
    The documents, thousands of times as large, stay where they are.
    """
    again = numbered_copies(docs).where("_copy > 1").select("_place")
    return docs.withColumn("_place", place()).join(F.broadcast(again), "_place", "left_anti").drop("_place")


def distinct_files(docs: DataFrame) -> DataFrame:
    """One row per landed file: rows equal in ``file_path`` are copies of one landing.

    Callers select the fields they need first, so the shuffle on ``file_path`` carries
    only pruned documents, and later per-file work reuses this hash partitioning.
    """
    return docs.dropDuplicates(["file_path"])
