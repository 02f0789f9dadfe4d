"""Slowly changing dimensions computed from batch history, without a MERGE statement.

Applying batches one at a time (a type 1 overwrite or a type 2 expire-and-insert per
file) is a left fold over each key's rows in batch order.  Both folds have a closed
form that Spark evaluates in one shuffle on the business key:

* type 1: the last batch's attributes, the first batch time as ``created_at`` and the
  last batch time as ``updated_at`` when the key was seen in more than one batch;
* type 2: a version starts at a key's first row, at every row whose tracked values
  differ (null-safely) from the previous row's, and after any row at which the version
  was closed by an outside event; it ends where the next one starts or where it was
  closed.

The closed forms equal the sequential fold, so replaying a batch, or receiving a late
batch, only needs the affected keys' rows recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.relational import any_changed, with_neighbours
from pitchline.session import scratch_path


def scd1_fold(rows: DataFrame, key: str, attrs: Sequence[str], ts: str = "ingestion_ts",
              batch: str = "file_path") -> DataFrame:
    """Type 1 dimension from every batch's rows: one row per key.

    Attributes come from the key's last batch (``(ts, batch)`` order), NULLs included;
    ``created_at`` is the first batch time; ``updated_at`` is the last batch time, or
    NULL when only one batch contained the key.  Grouping uses partial aggregation, so
    a key present in very many batches is combined map-side.
    """
    order = F.struct(F.col(ts), F.col(batch))
    picked = (rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(a) for a in attrs]), order).alias("_last"),
        F.min(order).alias("_first_batch"),
        F.max(order).alias("_last_batch"),
    ))
    return picked.select(
        key,
        *[F.col(f"_last.{a}").alias(a) for a in attrs],
        F.col(f"_first_batch.{ts}").alias("created_at"),
        F.when(F.col("_first_batch") != F.col("_last_batch"), F.col(f"_last_batch.{ts}"))
        .alias("updated_at"),
    )


def scd2_versions(rows: DataFrame, key: str, tracked: Sequence[str], carry: Sequence[str],
                  ts: str = "ingestion_ts", batch: str = "file_path",
                  closed_by: tuple[str, str] | None = None) -> DataFrame:
    """Type 2 versions from one row per (batch, key), in the order of batch application.

    ``closed_by`` optionally names two columns holding the time and batch of an outside
    event that closes the version current after a row (for example the club's next batch,
    which closes a manager it no longer lists), effective only if it comes before the
    key's own next row.  Returns one row per version with ``valid_from``, ``valid_to``
    (NULL while open), ``is_current``, ``ingestion_ts`` (the open time, or the close time
    once closed) and the opening batch in ``_open_batch``.

    Comparing neighbours spreads over tasks however many rows a key has.  After it only the
    rows that open or close a version are left, and each version looks at the next of them.
    """
    previous = [*tracked, *(closed_by or ())]
    nb = with_neighbours(rows, [key], [ts, batch], previous=previous, following=[ts, batch] if closed_by else [])
    opens = F.col("_first") | any_changed([F.col(f"prev_{c}") for c in tracked], [F.col(c) for c in tracked])
    closed_at = F.lit(None).cast("timestamp")
    if closed_by:
        close_ts, close_batch = closed_by
        opens = opens | F.coalesce(F.struct(F.col(f"prev_{close_ts}"), F.col(f"prev_{close_batch}"))
                                   < F.struct(F.col(ts), F.col(batch)), F.lit(False)) & F.col(f"prev_{close_ts}").isNotNull()
        closed_at = F.when(F.col(f"next_{ts}").isNull() | (
            F.struct(F.col(close_ts), F.col(close_batch)) < F.struct(F.col(f"next_{ts}"), F.col(f"next_{batch}"))),
            F.col(close_ts))
    events = nb.withColumns({"_opens": opens, "_closed_at": closed_at}).where("_opens or _closed_at is not null")
    later = Window.partitionBy(key).orderBy(ts, batch)
    next_event = F.lead(F.when(F.col("_opens"), F.col(ts)).otherwise(F.col("_closed_at"))).over(later)
    versions = events.withColumn("valid_to", F.coalesce("_closed_at", next_event)).where("_opens")
    return versions.select(
        key, *tracked, *carry, F.col(ts).alias("valid_from"), "valid_to", F.col(batch).alias("_open_batch"),
        F.col("valid_to").isNull().alias("is_current"), F.coalesce("valid_to", ts).alias("ingestion_ts"))


def scd2_versions_of_spans(rows: DataFrame, batches: DataFrame, key: str, tracked: Sequence[str], source: str,
                           ts: str = "ingestion_ts", batch: str = "file_path") -> DataFrame:
    """The versions of :func:`scd2_versions` for keys that nothing from outside closes.

    Most rows repeat the values of the key's row before.  Each task therefore sums its rows up
    to the span of time in which a key has the same values, and only spans are sent.  Where
    the spans of a key lie apart, each is a version.  Keys whose spans touch, because earlier
    values came back, are compared row by row.

    ``batches`` has the ``source``, time and id of every batch.  It tells which batch opened a
    span; where a source has several of one time, the key is compared row by row as well.
    """
    spark = rows.sparkSession
    spans = rows.groupBy(key, *tracked, source).agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"))
    named = batches.groupBy(F.col(source).alias("_source"), F.col(ts).alias("_at")).agg(
        F.min(batch).alias("_batch"), F.max(batch).alias("_other"))
    opened = spans.join(named, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_from") == F.col("_at")), "left")
    values = opened.groupBy(key, *tracked).agg(
        F.min(F.struct("_from", "_batch")).alias("_open"), F.max("_to").alias("_to"),
        F.max(F.coalesce(F.col("_batch") != F.col("_other"), F.lit(True))).alias("_unclear"))
    order = Window.partitionBy(key).orderBy("_open")
    touches = F.col("_open._from") <= F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    path, mixed_path = scratch_path(spark, "spans"), scratch_path(spark, "mixed-spans")
    (values.withColumns({"valid_to": F.lead("_open._from").over(order), "_mixed": F.col("_unclear") | F.coalesce(touches, F.lit(False))})
     .withColumn("_mixed", F.max("_mixed").over(Window.partitionBy(key))).write.parquet(path))
    versions = spark.read.parquet(path)
    # Written on their own, so that Spark knows how few they are before it joins them.
    versions.where("_mixed").select(key).distinct().write.parquet(mixed_path)
    apart = versions.where("not _mixed").select(
        key, *tracked, F.col("_open._from").alias("valid_from"), "valid_to", F.col("_open._batch").alias("_open_batch"),
        F.col("valid_to").isNull().alias("is_current"), F.coalesce("valid_to", "_open._from").alias("ingestion_ts"))
    mixed = rows.select(key, ts, batch, *tracked).join(spark.read.parquet(mixed_path), key, "left_semi")
    found = scratch_path(spark, "versions")
    apart.unionByName(scd2_versions(mixed, key, tracked, [], ts, batch)).write.parquet(found)
    return spark.read.parquet(found)


def next_batch_of_group(rows: DataFrame, group: str, ts: str = "ingestion_ts", batch: str = "file_path") -> DataFrame:
    """For each (group, batch) present, the group's next batch time and id (NULL if last)."""
    present = rows.where(F.col(group).isNotNull()).select(group, ts, batch).distinct()
    nb = with_neighbours(present, [group], [ts, batch], following=[ts, batch])
    return nb.select(group, ts, batch, F.col(f"next_{ts}").alias("_group_next_ts"),
                     F.col(f"next_{batch}").alias("_group_next_batch"))


FOREVER = 2**63 - 1  # when a version closes that is still open


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass over each group's versions in the order they open, keeping only the open ones."""
    current, valid, ends = None, [], []

    def close(until: int) -> Iterator[tuple]:
        """The highest open version after every end up to a moment."""
        while ends and ends[0] <= until:
            at = heappop(ends)
            while valid and valid[0][1] <= at:
                heappop(valid)
            yield current, at, -valid[0][0] if valid else None

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["group", "at", "sk"]).astype({"group": "int64", "at": "int64", "sk": "Int64"})

    for batch in batches:
        out = []
        for group, sk, opens, closes in zip(*(batch[c].tolist() for c in batch.columns)):
            if group != current:
                out += close(FOREVER)
                current, valid, ends = group, [], []
            out += close(opens)
            heappush(valid, (-sk, closes))
            if closes < FOREVER:
                heappush(ends, closes)
            out.append((group, opens, -valid[0][0]))
        yield table(out)
    yield table(list(close(FOREVER)))


def highest_valid_version(versions: DataFrame, group: str, sk: str) -> DataFrame:
    """``group, valid_from, sk``: which version counts in a group from each moment on.

    Of several valid versions of a group (say two managers of a club) the one with the highest
    key counts; ``sk`` is NULL from the moment on at which none is valid.  Each task sweeps over
    the starts and ends of its groups once, so a group with very many versions costs no more
    than as many groups with one.
    """
    spans = versions.where(F.col(group).isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))).select(
        F.col(group).alias("group"), F.col(sk).alias("sk"), F.unix_micros("valid_from").alias("opens"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(FOREVER)).alias("closes"))
    swept = (spans.repartition("group").sortWithinPartitions("group", "opens", "sk")
             .mapInPandas(_sweep, "group long, at long, sk long"))
    return (swept.groupBy("group", "at").agg(F.max("sk").alias("sk"))
            .select(F.col("group").alias(group), F.timestamp_micros("at").alias("valid_from"), F.col("sk").alias(sk)))
