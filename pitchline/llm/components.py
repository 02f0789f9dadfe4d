"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import stored


def _star(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Hang the neighbours ``b`` of each centre ``a`` on the smallest node around it.

    ``centres`` has both ends of the links that each centre looks at.  The minimum is
    aggregated before the shuffle and joined back, so a centre with very many neighbours
    can be split among tasks.
    """
    smallest = centres.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (long columns ``a`` and ``b``) that is not
    the smallest of its component; ``root`` is that smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until nothing
    changes; each round's links are written to the shared checkpoint folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_star(both.where("b > a"), both), "links")
        down = large.unionByName(large.select("a", F.col("a").alias("b")))
        links = stored(_star(down, large).where("a != b"), "links")
