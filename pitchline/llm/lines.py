"""Removal of repeated runs of lines, found in a suffix array over line ids.

Every document is a sequence of lines.  Prefix doubling ranks the suffixes that start at
each line by their first 1, 2, 4, ... lines: the rank for 2h lines follows from the ranks
for h lines at a line and h lines further on.  Suffixes of equal rank stand together in the
suffix array and share at least that many lines, so they form one
longest-common-prefix interval; its first member in document order is the original and
the others are later copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import stored, unused

PLACE = ["doc", "line"]


def _place() -> Column:
    return F.struct(*PLACE)


def line_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line: document, line number, 128-bit hash and number of characters."""
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "body"))
    return lines.select("doc", "line", F.xxhash64("body").alias("h1"),
                        F.xxhash64(F.lit("line"), "body").alias("h2"), F.char_length("body").alias("chars"))


def _ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """Replace ``key`` by ``rank``: the first place at which it occurs.  Keys that occur
    once are left out, as no repeated run can start there.

    Occurrences combine before the shuffle.  First places are written before they are joined
    back: Spark splits a hot key among tasks only if no side of the join is an aggregate.
    """
    first = stored(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min(_place()).alias("rank"))
                   .where("n > 1").drop("n"), "first-places")
    return rows.join(first, key).drop(*key)


def _shifted(ranks: DataFrame, by: Column, name: str) -> DataFrame:
    return ranks.select("doc", (F.col("line") - by).alias("line"), F.col("rank").alias(name))


def repeated_lines(docs: DataFrame, min_chars: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc, line`` of every line inside a later copy of a repeated run of lines.

    A run counts if its lines, each with its line break, have at least ``min_chars``
    characters.  A later copy starts at a larger (id, line) than the first.

    Of a repeated run, each line is covered by one of two parts that repeat as well: the
    shortest qualifying run that ends at the line, or, where the run has too few characters
    up to there, the shortest one that starts where the run starts.  So whole runs of any
    length are found from ranks of up to ``min_chars`` lines.
    """
    lines = line_table(docs, id_col, text_col)
    ranks = stored(_ranked(lines, ["h1", "h2"]), "line-ranks")
    # A line that qualifies alone needs no neighbours.
    alone = ranks.where(F.col("chars") + 1 >= min_chars).where(_place() != F.col("rank"))
    found = [alone.select(*PLACE, F.lit(1).alias("length"))]
    # The others look as far as lines of one line break each would have to reach.
    short = ranks.where(F.col("chars") + 1 < min_chars).withColumn("reach", F.lit(min_chars - 1) - F.col("chars"))
    around = (short.select("doc", F.col("line").alias("at"), F.col("chars").alias("own"),
                           F.explode(F.sequence(-F.col("reach"), F.col("reach"))).alias("step"))
              .withColumn("line", F.col("at") + F.col("step"))
              .join(ranks.select("doc", "line", "chars"), PLACE)
              .groupBy("doc", "at", "own").agg(F.collect_list(F.struct("step", "chars")).alias("near")))

    def shortest(way: int) -> Column:
        """Length and characters of the shortest qualifying run from a line on (1) or back (-1)."""
        steps = F.sort_array(F.transform(F.filter("near", lambda x: x["step"] * way >= 0), lambda x: F.struct(
            (x["step"] * way).alias("step"), x["chars"].alias("chars"))))
        return F.aggregate(steps, F.struct(F.lit(0).alias("length"), F.lit(0).alias("chars")), lambda a, x: F.when(
            (a["chars"] >= min_chars) | (x["step"] != a["length"]), a).otherwise(
            F.struct((a["length"] + 1).alias("length"), (a["chars"] + x["chars"] + 1).alias("chars"))))

    both = around.select("doc", "at", "own", shortest(1).alias("on"), shortest(-1).alias("back"))
    # A run back that needs its last line to qualify is also the shortest from its first line on.
    starts = F.when(F.col("on.chars") >= min_chars, F.struct(F.col("at").alias("line"), F.col("on.length").alias("length")))
    ends = F.when(F.col("back.chars") - F.col("own") - 1 >= min_chars, F.struct(
        (F.col("at") - F.col("back.length") + 1).alias("line"), F.col("back.length").alias("length")))
    wanted = stored(both.select("doc", F.explode(F.array_compact(F.array(starts, ends))).alias("run"))
                    .select("doc", "run.line", "run.length"), "line-runs")
    longest = wanted.agg(F.max("length")).first()[0] or 0
    size, level = 1, ranks.select(*PLACE, "rank")
    while size < longest:
        # Two overlapping stretches of ``size`` lines cover a run of size + 1 to 2 * size lines.
        due = wanted.where(F.col("length").between(size + 1, 2 * size))
        last = level.select("doc", F.col("line").alias("tail"), F.col("rank").alias("r2"))
        runs = (due.join(level, PLACE).withColumn("tail", F.col("line") + F.col("length") - size)
                .join(last, ["doc", "tail"]).withColumnRenamed("rank", "r1").drop("tail")
                .withColumn("size", F.col("length")))
        found.append(_ranked(runs, ["r1", "r2", "size"]).where(_place() != F.col("rank")).select(*PLACE, "length"))
        doubled = level.withColumnRenamed("rank", "r1").join(_shifted(level, F.lit(size), "r2"), PLACE)
        size *= 2
        if size < longest:
            level = stored(_ranked(doubled, ["r1", "r2"]), "line-ranks")
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    return runs.select("doc", F.explode(F.sequence(F.col("line"), F.col("line") + F.col("length") - 1)).alias("line")
                       ).distinct()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted from the texts.

    Adds ``lines_removed``.  Every row stays: a text of which nothing is left becomes
    empty, a NULL text stays NULL, and texts without repeated lines are unchanged.  Rows
    that repeat an id are treated as one document.  An input column named
    ``lines_removed`` is replaced.
    """
    owner, numbers = unused(docs, "_cut_doc"), unused(docs, "_cut")
    cut = (repeated_lines(docs, min_chars, id_col, text_col)
           .groupBy(F.col("doc").alias(owner)).agg(F.collect_set("line").alias(numbers)))
    body = F.split(F.col(text_col), "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(body) - 1), F.col(numbers)),
                       lambda i: F.get(body, i))
    columns = [F.when(F.col(numbers).isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c)
               if c == text_col else F.col(c) for c in docs.columns if c != "lines_removed"]
    return docs.join(cut, docs[id_col] == cut[owner], "left").select(
        *columns, F.coalesce(F.size(numbers), F.lit(0)).alias("lines_removed"))
