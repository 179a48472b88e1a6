"""Jobs that judge the dashboard's figures by what prices did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import outcomes as out
from barlake.plans.views import bars, panel


def spike_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes 1, 5 and 20 bars after volume spikes, against ordinary bars, by sector."""
    return out.spike_outcomes(panel(spark, data_dir))


def leader_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month, the tenth of stocks that rose most over six months, against all stocks."""
    return out.leader_backtest(bars(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each stock's volatility over its next 30 bars, with what came where it is known."""
    return out.volatility_forecast(bars(spark, data_dir))
