"""Helpers shared by the text operators: reading tables, intermediate tables, words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    every later use sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line breaks (the six ASCII white-space characters)."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: maximal runs without ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def rows_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Each batch as one list per named column."""
    for batch in batches:
        yield tuple(batch.column(name).to_pylist() for name in names)
