"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map linked ids to the smallest id they can reach.

    `links` has two long columns, the ends of each link in any order; links
    with a null end and links of an id with itself say nothing.  Returns
    (`id`, `component`) for every linked id but the smallest of its component.

    Every pass hangs each id under the smallest id among its neighbours, so
    the number of passes grows with the logarithm of the longest chain.  Each
    pass is written to the shared checkpoint folder, and only a count and a
    checksum of it reach the driver.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    tree = cut_lineage(links.where(a != b)
                       .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("low"))
                       .distinct())
    before = None
    while (now := _checksum(tree)) != before:
        before = now
        both = tree.unionByName(tree.select(F.col("low").alias("id"), F.col("id").alias("low")))
        lowest = both.groupBy("id").agg(F.min("low").alias("m"))
        upper = (both.join(lowest, "id").where("low > id")
                 .select(F.col("low").alias("id"), F.least("id", "m").alias("low"))
                 .distinct())
        lowest = upper.groupBy("id").agg(F.min("low").alias("m"))
        tree = cut_lineage(upper.join(lowest, "id")
                           .select(F.explode(F.array(
                               F.struct("id", F.col("m").alias("low")),
                               F.struct(F.col("low").alias("id"), F.col("m").alias("low")))))
                           .select("col.*").where("id != low").distinct())
    return tree.withColumnRenamed("low", "component")


def _checksum(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "low"))).first())
