"""Jobs behind the four dashboard pages: overview, stock detail, sector comparison
and volume anomalies.

Each job reads the warehouse folder it is given and returns a lazy DataFrame.
Single-stock jobs compute their windows over all of that stock's joined bars
and filter on the ticker afterwards; the filter is on a window partition key,
so Catalyst pushes it below the window to the dimension scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators import reports as rep
from barlake.operators import sectors as sec
from barlake.plans.views import bars, panel
from barlake.session import cut_lineage
from barlake.sources.tables import read_table

DEFAULT_TICKER = "AAAAA.XQ"


def _one(panel_df: DataFrame, ticker: str) -> DataFrame:
    return panel_df.where(F.col("ticker") == F.lit(ticker))


# ---------------------------------------------------------------- overview

def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.market_kpis(bars(spark, data_dir))


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.total_return(bars(spark, data_dir))


def sector_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.sector_avg_return(rep.total_return(bars(spark, data_dir)))


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.stock_summary(rep.total_return(bars(spark, data_dir)))


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page as one long table of (section, key, label, value).

    Sections: 'kpi' (stocks, sectors, date range), 'sector_return' (average
    total return per sector, best first) and 'stock' (the leaderboard).
    """
    b = bars(spark, data_dir)
    totals = cut_lineage(rep.total_return(b))
    k = rep.market_kpis(b)
    kpi = k.select(F.explode(F.array(
        F.struct(F.lit("n_stocks").alias("key"), F.col("n_stocks").cast("string").alias("label"),
                 F.col("n_stocks").cast("double").alias("value")),
        F.struct(F.lit("n_sectors").alias("key"), F.col("n_sectors").cast("string").alias("label"),
                 F.col("n_sectors").cast("double").alias("value")),
        F.struct(F.lit("date_range").alias("key"), F.col("date_range").alias("label"),
                 F.lit(None).cast("double").alias("value")),
    )).alias("kv")).select(F.lit("kpi").alias("section"), F.lit(0).alias("rank_no"), "kv.*")
    sectors = rep.sector_avg_return(totals).select(
        F.lit("sector_return").alias("section"), "rank_no", F.col("sector_name").alias("key"),
        "label", F.col("avg_return_pct").alias("value"))
    stocks = rep.stock_summary(totals).select(
        F.lit("stock").alias("section"), "rank_no", F.col("ticker").alias("key"),
        F.format_string("%s | %s → %s", "sector_name", "first_close", "last_close").alias("label"),
        F.col("total_return_pct").alias("value"))
    cols = ["section", "rank_no", "key", "label", "value"]
    return kpi.select(*cols).unionByName(sectors.select(*cols)).unionByName(stocks.select(*cols))


def stock_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's maximum drawdown with its peak and trough dates."""
    return rep.stock_drawdown(bars(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing weekday bars of each stock between its stored bars."""
    return rep.bar_gaps(bars(spark, data_dir))


# ---------------------------------------------------------------- stock detail
# Single-stock series come back in date order; sorting one stock's bars is cheap.

def stock_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.stock_options(read_table(spark, data_dir, "dim_stock"))


def ticker_moving_averages(spark: SparkSession, data_dir: str,
                           ticker: str = DEFAULT_TICKER) -> DataFrame:
    return (_one(panel(spark, data_dir), ticker).select("date", "close", "ma_20", "ma_50")
            .orderBy("date"))


def ticker_daily_returns(spark: SparkSession, data_dir: str,
                         ticker: str = DEFAULT_TICKER) -> DataFrame:
    return _one(panel(spark, data_dir), ticker).select("date", "daily_return_pct").orderBy("date")


def ticker_volatility(spark: SparkSession, data_dir: str,
                      ticker: str = DEFAULT_TICKER) -> DataFrame:
    return _one(panel(spark, data_dir), ticker).select("date", "volatility_30d").orderBy("date")


def stock_detail_report(spark: SparkSession, data_dir: str,
                        ticker: str = DEFAULT_TICKER) -> DataFrame:
    """The stock page's series in one table: close, both averages, return, volatility."""
    return _one(panel(spark, data_dir), ticker).select(
        "date", "close", "ma_20", "ma_50", "daily_return_pct", "volatility_30d").orderBy("date")


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.return_histogram(panel(spark, data_dir))


def return_histogram_ticker(spark: SparkSession, data_dir: str,
                            ticker: str = DEFAULT_TICKER) -> DataFrame:
    return rep.return_histogram(_one(panel(spark, data_dir), ticker)).select(
        "bin", "bin_lo", "bin_hi", "n")


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.return_quantiles(panel(spark, data_dir))


def earliest_moving_averages(spark: SparkSession, data_dir: str,
                             ticker: str = DEFAULT_TICKER, k: int = 10) -> DataFrame:
    rows = ind.moving_averages(_one(panel(spark, data_dir), ticker))
    return rep.latest(rows, k, F.asc("date"))


def earliest_daily_returns(spark: SparkSession, data_dir: str,
                           ticker: str = DEFAULT_TICKER, k: int = 10) -> DataFrame:
    rows = ind.daily_returns(_one(panel(spark, data_dir), ticker))
    return rep.latest(rows, k, F.asc("date"))


def latest_volatility(spark: SparkSession, data_dir: str,
                      ticker: str = DEFAULT_TICKER, k: int = 10) -> DataFrame:
    rows = ind.rolling_volatility(_one(panel(spark, data_dir), ticker))
    return rep.latest(rows, k, F.desc("date"))


# ---------------------------------------------------------------- sector comparison

def sector_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.sector_avg_close(bars(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.sector_index(sec.sector_avg_close(bars(spark, data_dir)))


def sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    vol = sec.sector_volatility(ind.rolling_volatility(panel(spark, data_dir)))
    return rep.rank_by(vol, F.desc("avg_annualised_volatility"), F.asc("sector_name"))


def sector_compare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sector index with each sector's annualised volatility repeated on its rows."""
    return sec.sector_comparison(panel(spark, data_dir))


def sector_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's maximum drawdown of its price-weighted index, with its dates."""
    return rep.sector_drawdown(sec.sector_avg_close(bars(spark, data_dir)))


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bar correlation of each stock's daily return with its sector's mean return."""
    return sec.sector_correlation(panel(spark, data_dir))


def sector_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's sector ranking by mean daily return, with leader and laggard flags."""
    return sec.sector_leadership(bars(spark, data_dir))


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and day, the share of stocks trading above their 50-bar average."""
    return sec.sector_breadth(bars(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's equal-weighted and price-weighted index per day."""
    return sec.equal_weight_index(bars(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars of each stock with their returns."""
    return ind.period_bars(bars(spark, data_dir))


def latest_sector_performance(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    rows = sec.sector_performance(bars(spark, data_dir))
    return rep.latest(rows, k, F.desc("date"), F.asc("sector_name"))


# ---------------------------------------------------------------- volume anomalies

def _anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.volume_anomaly(panel(spark, data_dir))


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.anomaly_timeline(_anomaly(spark, data_dir), spikes_only=True)


def anomaly_timeline_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.anomaly_timeline(_anomaly(spark, data_dir), spikes_only=False)


def anomaly_detail(spark: SparkSession, data_dir: str,
                   ticker: str = DEFAULT_TICKER) -> DataFrame:
    return rep.anomaly_detail(_anomaly(spark, data_dir), ticker=ticker)


def anomaly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.anomaly_kpis(_anomaly(spark, data_dir), spikes_only=True)


def anomaly_kpis_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.anomaly_kpis(_anomaly(spark, data_dir), spikes_only=False)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.anomaly_counts(_anomaly(spark, data_dir))


def anomaly_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.anomaly_tickers(_anomaly(spark, data_dir))


def volume_spike_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive spike bars per stock: start, end, length and peak ratio."""
    return rep.spike_streaks(panel(spark, data_dir))


def latest_spikes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    rows = _anomaly(spark, data_dir).where(F.col("is_volume_spike")).select(*rep.ANOMALY_COLUMNS)
    return rep.latest(rows, k, F.desc("date"), F.asc("ticker"))


def anomaly_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole anomaly page as one long table.

    section 'kpi' holds the headline figures, 'count' the spike days per
    stock, and 'timeline' every spike bar newest first (the detail table is
    that timeline filtered by ticker).  The per-bar anomaly rows are computed
    once and checkpointed, and every section reads them.
    """
    spikes = cut_lineage(_anomaly(spark, data_dir))
    k = rep.anomaly_kpis(spikes)
    kpi = k.select(F.explode(F.array(
        F.struct(F.lit("n_days").alias("key"), F.col("n_days").cast("double").alias("value")),
        F.struct(F.lit("n_stocks").alias("key"), F.col("n_stocks").cast("double").alias("value")),
        F.struct(F.lit("avg_ratio").alias("key"), F.col("avg_ratio").alias("value")),
    )).alias("kv")).select(F.lit("kpi").alias("section"), F.lit(0).alias("rank_no"),
                           F.lit(None).cast("date").alias("date"), "kv.key",
                           F.lit(None).cast("string").alias("sector_name"), "kv.value")
    counts = rep.anomaly_counts(spikes).select(
        F.lit("count").alias("section"), "rank_no", F.lit(None).cast("date").alias("date"),
        F.col("ticker").alias("key"), "sector_name",
        F.col("anomaly_count").cast("double").alias("value"))
    timeline = rep.anomaly_timeline(spikes).select(
        F.lit("timeline").alias("section"), "rank_no", "date", F.col("ticker").alias("key"),
        "sector_name", F.col("volume_ratio").alias("value"))
    return kpi.unionByName(counts).unionByName(timeline)


# ---------------------------------------------------------------- all pages

def page_tables(b: DataFrame, panel_df: DataFrame) -> dict[str, DataFrame]:
    """The tables behind the four pages beside the indicator panel, by name, of the joined bars `b` and their panel."""
    totals = rep.total_return(b)
    return {"market_kpis": rep.market_kpis(b), "sector_avg_return": rep.sector_avg_return(totals),
            "stock_summary": rep.stock_summary(totals), "sector_compare_report": sec.sector_comparison(panel_df),
            "anomaly_timeline": rep.anomaly_timeline(panel_df, spikes_only=True)}
