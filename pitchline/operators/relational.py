"""Generic relational operators shared by the league jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.session import scratch_path

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                   ascending: bool = False) -> DataFrame:
    """Keep one row per key: the greatest (or, with ``ascending``, least) by ``order``.

    ``order`` must be a total order within a key.  Names sort descending (ascending with
    ``ascending``); Column items are used as given, so callers may pass explicit sort
    orders such as ``col("goals").desc_nulls_last()``.  The ``row_number() = 1`` shape
    lets Spark insert a partial window group limit before the shuffle, so a hot key is
    cut down map-side instead of arriving whole at one task.
    """
    cols = [c if not isinstance(c, str) else (F.col(c).asc() if ascending else F.col(c).desc())
            for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """Oldest row per key under ``order``."""
    return latest_per_key(df, keys, order, ascending=True)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add each row's predecessor values within its key (NULL for the first row)."""
    w = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order])
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})


def any_changed(before: Sequence[Column], after: Sequence[Column]) -> Column:
    """True if any pair differs; NULL against a value is a change, NULL against NULL not."""
    out = F.lit(False)
    for b, a in zip(before, after, strict=True):
        out = out | ~b.eqNullSafe(a)
    return out


def changed_columns(before: dict[str, Column], after: dict[str, Column]) -> Column:
    """Ascending array of the names whose values differ null-safely."""
    names = sorted(before)
    flagged = [F.when(~before[n].eqNullSafe(after[n]), F.lit(n)) for n in names]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows under a total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of n rows
    per partition, so no task ever sorts the whole input.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def with_sequence_number(df: DataFrame, order: Sequence[ColumnOrName], name: str, offset: int = 0) -> DataFrame:
    """Number rows 1, 2, ... (plus ``offset``) in a total ``order``, without one global task.

    The result equals ``offset + row_number() OVER (ORDER BY order)``.  Rows are split into
    ranges of the order and sorted, and a row's place in its range follows from the id that
    Spark gives it there, so one shuffle is enough.  The ranges are written to the shared
    checkpoint folder: a lost executor can't sample other ranges.  Their sizes, one row per
    range, are added up on the driver and broadcast back.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "numbered")
    columns = [_col(c) for c in order]
    (df.repartitionByRange(*columns).sortWithinPartitions(*columns)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumns({
        "_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    starts, before = [], offset
    for row in placed.groupBy("_range").count().orderBy("_range").collect():
        starts.append((row["_range"], before))
        before += row["count"]
    bases = spark.createDataFrame(starts, "_range bigint, _before bigint")
    return placed.join(F.broadcast(bases), "_range").select(
        *df.columns, (F.col("_before") + F.col("_place") + 1).alias(name))


PERIOD_DAYS = 28


def _period(time: ColumnOrName) -> Column:
    return F.floor(F.unix_timestamp(_col(time)) / (PERIOD_DAYS * 86_400))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], previous: Sequence[str] = (),
                    following: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_`` and ``next_`` values of the row before and after within each key, and
    ``_first`` for the key's first row.

    ``order`` starts with a timestamp.  A key's rows are dealt out by periods of
    ``PERIOD_DAYS`` days and compared there, so a key with very many rows (a club of a
    competition that is fetched all the time) is spread over as many tasks as it has
    periods.  Only the first and last row of each period then look across its border.
    """
    inside = Window.partitionBy(*keys, "_period").orderBy(*order)
    local = df.withColumn("_period", _period(order[0])).withColumns({
        **{f"prev_{c}": F.lag(c).over(inside) for c in previous},
        **{f"next_{c}": F.lead(c).over(inside) for c in following},
        "_opens": F.lag(F.lit(True)).over(inside).isNull(), "_closes": F.lead(F.lit(True)).over(inside).isNull()})
    across = Window.partitionBy(*keys).orderBy(*order)
    border = F.col("_opens") | F.col("_closes")
    edges = local.where(border).withColumns({
        **{f"prev_{c}": F.when(F.col("_opens"), F.lag(c).over(across)).otherwise(F.col(f"prev_{c}")) for c in previous},
        **{f"next_{c}": F.when(F.col("_closes"), F.lead(c).over(across)).otherwise(F.col(f"next_{c}")) for c in following},
        "_first": F.lag(F.lit(True)).over(across).isNull()})
    return local.where(~border).withColumn("_first", F.lit(False)).unionByName(edges).drop("_period", "_opens", "_closes")


def least_of_later(df: DataFrame, keys: Sequence[str], time: str, value: str, name: str) -> DataFrame:
    """Minimum of ``value`` over the rows of the key with a greater ``time``, which is unique
    within a key (NULL for the last).  Periods are handled as in :func:`with_neighbours`."""
    rows = df.withColumn("_period", _period(time))
    later = Window.orderBy(F.col(time).desc()).partitionBy(*keys, "_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy(*keys, "_period").agg(F.min(value).alias("_least"))
    beyond = Window.partitionBy(*keys).orderBy(F.col("_period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select(*keys, "_period", F.min("_least").over(beyond).alias("_beyond"))
    return rows.withColumn("_within", F.min(value).over(later)).join(periods, [*keys, "_period"]).select(
        *df.columns, F.least("_within", "_beyond").alias(name))


def count_later_below(df: DataFrame, asks: Column, keys: Sequence[str], number: str, highest: int, value: str,
                      name: str) -> DataFrame:
    """The rows for which ``asks`` holds, with how many rows of their key have a greater
    ``number`` and a smaller ``value`` (a timestamp).  Rows with a NULL value aren't counted.

    Rows are never paired.  Numbers, integers from 0 to ``highest``, form nested blocks of 1, 2, 4, ... of
    them, and all numbers above one are the union of one block for each of its zero bits.  A row
    thus meets about as many blocks as the largest number has bits, and is counted in each
    in the order of values.  Periods are handled as in :func:`with_neighbours`.
    """
    levels = df.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(highest.bit_length())))).withColumn(
        "_block", F.call_function("shiftright", number, "_level"))
    # Only odd blocks are ever the next one after an even block.
    counted = levels.where((F.col("_block") % 2 == 1) & F.col(value).isNotNull()).withColumn("_counts", F.lit(1))
    asking = levels.where(asks & (F.col("_block") % 2 == 0)).withColumns({"_block": F.col("_block") + 1, "_counts": F.lit(0)})
    events, block = counted.unionByName(asking).withColumn("_period", _period(value)), [*keys, "_level", "_block"]
    inside = Window.partitionBy(*block, "_period").orderBy(value, "_counts").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*block).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = events.groupBy(*block, "_period").agg(F.sum("_counts").alias("_all")).select(
        *block, "_period", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    return (events.withColumn("_within", F.sum("_counts").over(inside)).where("_counts = 0")
            .join(periods, [*block, "_period"]).groupBy(*df.columns)
            .agg(F.sum(F.col("_within") + F.col("_before")).alias(name)))


def with_nearest_mark(rows: DataFrame, marks: DataFrame, keys: Sequence[str], time: str, name: str,
                      later: bool = False) -> DataFrame:
    """Add to each row the latest of its key's ``marks`` up to its time, as a struct ``name``;
    with ``later``, the first mark after that time.  The struct is NULL if there is none.

    NULL keys are equal.  The struct has ``time`` and then the other columns of ``marks``; of
    marks of equal time the greatest counts.  Rows and marks are sorted together, never paired,
    so the work grows with their number.  Periods are handled as in :func:`with_neighbours`.
    """
    mark = F.struct(time, *[c for c in marks.columns if c not in {*keys, time}])
    events = rows.withColumns({"_row": F.lit(True), "_time": F.col(time)}).unionByName(
        marks.groupBy(*keys, F.col(time).alias("_time")).agg(F.max(mark).alias(name)).withColumn("_row", F.lit(False)),
        allowMissingColumns=True).withColumn("_period", _period("_time"))
    # A mark of the row's own time comes before the row, unless later ones are wanted.
    direction, furthest, first = (F.desc, F.min, F.desc("_row")) if later else (F.asc, F.max, F.asc("_row"))
    inside = Window.partitionBy(*keys, "_period").orderBy(direction("_time"), first).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(direction("_period")).rowsBetween(Window.unboundedPreceding, -1)
    periods = (events.groupBy(*keys, "_period").agg(furthest(name).alias("_edge"))
               .select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], F.col("_period").alias("_at"),
                       F.last("_edge", ignorenulls=True).over(earlier).alias("_beyond")))
    same = F.col("_period").eqNullSafe(F.col("_at"))
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_{i}"))
    near = events.withColumn(name, F.last(name, ignorenulls=True).over(inside)).where("_row")
    return near.join(periods, same).select(*rows.columns, F.coalesce(name, "_beyond").alias(name))
