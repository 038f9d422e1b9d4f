"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has ``a`` and ``b``. Returns ``node`` and ``component_id`` for every node that has a
    link to another. Nodes are hung below their smallest neighbour again and again (alternating large
    and small stars), which takes a number of rounds logarithmic in a component's size. Groupings
    combine in the map tasks, so a node with very many links is no single task's work.
    """
    stars = _distinct(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    before = None
    while True:
        stars = written(stars, "components")
        seen = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if seen == before:
            return stars.groupBy("node").agg(F.min("root").alias("component_id")).unionByName(
                stars.select(F.col("root").alias("node"), F.col("root").alias("component_id")).distinct()
            )
        before, stars = seen, _small_star(_large_star(stars))


def _distinct(stars: DataFrame) -> DataFrame:
    return stars.where("node <> root").distinct()


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
    return _distinct(both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")))


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return _distinct(moved.unionByName(least.withColumnRenamed("least", "root")))
