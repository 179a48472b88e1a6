"""Jobs over the stored star schema: the five analytical views and their panel.

Each job takes the SparkSession and the folder holding the warehouse tables
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators.sectors import sector_performance as sector_performance_op
from barlake.operators.star import star_join as star_join_op
from barlake.sources.tables import read_star


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined star of a warehouse folder."""
    return star_join_op(*read_star(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.indicator_panel(bars(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with ticker, company and sector; orphan bars and sectorless stocks dropped."""
    return bars(spark, data_dir)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.moving_averages(panel(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.daily_returns(panel(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rolling_volatility(panel(spark, data_dir))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volume_anomaly(panel(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volume_spikes(panel(spark, data_dir))


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-bar indicators of the four bar views in one pass over the bars."""
    return panel(spark, data_dir).select(*ind.PANEL_COLUMNS)


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_performance_op(bars(spark, data_dir))


def defined_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility rows with a value, joined back to their sector through the ticker.

    The view already carries sector_name; the join on the natural key is kept
    because it is what defines the result (a ticker whose stock row has no
    sector drops out), and it costs one lookup join against the dimensions.
    """
    fact, dim_stock, dim_sector = read_star(spark, data_dir)
    vol = (ind.rolling_volatility(ind.indicator_panel(star_join_op(fact, dim_stock, dim_sector)))
           .where(F.col("volatility_30d").isNotNull())
           .select("date", "ticker", "volatility_30d"))
    sectors = dim_stock.join(dim_sector, "sector_id").select("ticker", "sector_name")
    return vol.join(sectors, "ticker").select("date", "ticker", "sector_name", "volatility_30d")


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's most recent bar with every indicator: a snapshot per ticker.

    The latest date is a whole-partition max on the same window partitioning
    as the indicators, so the snapshot costs no extra shuffle.
    """
    p = panel(spark, data_dir)
    last = F.max("date").over(Window.partitionBy(*ind.SERIES_KEYS))
    return p.withColumn("_last", last).where(F.col("date") == F.col("_last")).select(
        *ind.PANEL_COLUMNS)
