"""Stocks and sectors stored twice under names that differ only in case or outer spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survivors(named: DataFrame, key: str, name: str) -> DataFrame:
    """For every `key`, the twin that survives: the one with the greatest `n`, of equals the first by name.

    Returns key, survivor, place (among its twins, from 1) and twins (how many they are).
    """
    twins = Window.partitionBy(F.lower(F.trim(F.col(name))))
    order = twins.orderBy(F.desc("n"), name, key)
    return named.select(key, F.first(key).over(order).alias("survivor"), F.row_number().over(order).alias("place"),
                        F.count("*").over(twins).alias("twins"))


def merged_tables(facts: DataFrame, dim_stock: DataFrame, dim_sector: DataFrame) -> dict[str, DataFrame] | None:
    """The three tables with all twins merged; None if there are none.

    Of twin stocks the one with the most bars survives, of twin sectors the one
    with the most stocks.  A surviving stock keeps its row and takes over its
    twins' bars; on a day with bars of several, that of the first stays.  Only
    the bars of twins are shuffled.
    """
    bars = facts.groupBy("stock_id").agg(F.count("*").alias("n"))
    members = dim_stock.groupBy("sector_id").agg(F.count("*").alias("n"))
    stocks = survivors(dim_stock.join(bars, "stock_id", "left").fillna(0, ["n"]), "stock_id", "ticker")
    sectors = survivors(dim_sector.join(members, "sector_id", "left").fillna(0, ["n"]), "sector_id", "sector_name")
    twins = stocks.where("twins > 1").select("stock_id", "survivor", "place")
    if twins.isEmpty() and sectors.where("twins > 1").isEmpty():
        return None
    first = F.min("place").over(Window.partitionBy("survivor", "date"))
    taken = (facts.join(twins, "stock_id").withColumn("first", first).where("place = first")
             .withColumn("stock_id", F.col("survivor")).select(facts.columns))
    moved = sectors.select("sector_id", F.col("survivor").alias("moved_to"))
    return {
        "dim_sector": dim_sector.join(sectors.where("place = 1"), "sector_id", "left_semi"),
        "dim_stock": (dim_stock.join(stocks.where("place = 1"), "stock_id", "left_semi").join(moved, "sector_id", "left")
                      .withColumn("sector_id", F.coalesce("moved_to", "sector_id")).select(dim_stock.columns)),
        "fact_prices": facts.join(twins, "stock_id", "left_anti").unionByName(taken),
    }
