"""Older bars rescaled when new deliveries quote a stock at another price level, as after a split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.history import reported_bars
from barlake.operators.load import PRICE_COLUMNS


def adjusted_history(raw: DataFrame, dim_stock: DataFrame, facts: DataFrame) -> DataFrame:
    """Every stock's bars at the price level of its last delivery: ticker, date and unrounded prices.

    The runs are applied in turn to the stored bars.  A run's bars take the
    place of those held for their dates; the stock's other bars are multiplied
    by the median of new close / held close over the dates that have both, each
    above 0 (by 1 if there are none).

    A ticker's level after a run is the product of its factors so far.  A bar
    reported by one run and held until another has been multiplied by the ratio
    of their levels, so only the levels are worked out run by run, and every bar
    is scaled once.  A ticker's bars meet in one row, which the calendar bounds.
    """
    prices = [F.col(f"bar.{c}").cast("double").alias(c) for c in PRICE_COLUMNS]
    in_turn = Window.partitionBy("ticker").orderBy(F.asc_nulls_first("run_date"))
    same_bar = Window.partitionBy("ticker", "date").orderBy("run")
    bars = (reported_bars(raw, dim_stock, facts).select("ticker", "date", "run_date", *prices)
            .withColumn("run", F.dense_rank().over(in_turn))
            .withColumns({"held_since": F.lag("run").over(same_bar), "held_close": F.lag("close").over(same_bar),
                          "is_last": F.lead("run").over(same_bar).isNull()}))
    change = F.struct("held_since", (F.col("close") / F.col("held_close")).alias("ratio"))
    runs = bars.groupBy("ticker", "run").agg(
        F.collect_list(F.when((F.col("close") > 0) & (F.col("held_close") > 0), change)).alias("changes"),
        F.collect_list(F.when(F.col("is_last"), F.struct("date", *PRICE_COLUMNS))).alias("bars"))
    stocks = (runs.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("run", "changes", "bars"))).alias("runs"))
              .withColumn("levels", F.aggregate("runs", F.array().cast("array<double>"), _with_next_level)))
    scaled = (stocks.select("ticker", "levels", F.explode("runs").alias("of"))
              .select("ticker", (F.element_at("levels", -1) / F.element_at("levels", F.col("of.run"))).alias("factor"),
                      F.inline("of.bars")))
    return scaled.select("ticker", "date", *[(F.col(c) * F.col("factor")).alias(c) for c in PRICE_COLUMNS])


def _with_next_level(levels: Column, run: Column) -> Column:
    """`levels` and the one after `run`: the median, over its changed bars, of ratio times the level they were held since."""
    n = F.size(run["changes"])
    reached = F.array_sort(F.transform(run["changes"], lambda c: c["ratio"] * F.element_at(levels, c["held_since"])))
    middle = F.slice(reached, F.floor((n + 1) / 2).cast("int"), 2 - n % 2)
    median = F.aggregate(middle, F.lit(0.0), lambda total, level: total + level) / (2 - n % 2)
    before = F.when(F.size(levels) > 0, F.element_at(levels, -1)).otherwise(1.0)
    return F.concat(levels, F.array(F.when(n > 0, median).otherwise(before)))
