"""Every job with a reference SQL statement returns the same rows as DuckDB running it.

The tables come from TEST_DATA_DIR: the small scale and the copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from barlake.plans import dashboard, loading, publish, views
from barlake.plans.loading_sql import LOADING_SQL
from barlake.plans.views_sql import PUBLISH_VIEWS_SQL, VIEW_SQL
from barlake.streaming import live, live_sql
from tests.oracle import assert_same, duck

JOBS = {
    "star_join": views.star_join,
    "moving_averages": views.moving_averages,
    "daily_returns": views.daily_returns,
    "rolling_volatility": views.rolling_volatility,
    "volume_anomaly": views.volume_anomaly,
    "volume_spikes": views.volume_spikes,
    "indicator_panel": views.indicator_panel,
    "defined_volatility": views.defined_volatility,
    "sector_performance": views.sector_performance,
    "sector_avg_close": dashboard.sector_avg_close,
    "sector_index": dashboard.sector_index,
    "sector_volatility": dashboard.sector_volatility,
    "sector_compare_report": dashboard.sector_compare_report,
    "market_kpis": dashboard.market_kpis,
    "total_return": dashboard.total_return,
    "sector_avg_return": dashboard.sector_avg_return,
    "stock_summary": dashboard.stock_summary,
    "stock_options": dashboard.stock_options,
    "ticker_moving_averages": dashboard.ticker_moving_averages,
    "ticker_daily_returns": dashboard.ticker_daily_returns,
    "ticker_volatility": dashboard.ticker_volatility,
    "stock_detail_report": dashboard.stock_detail_report,
    "return_histogram": dashboard.return_histogram,
    "return_histogram_ticker": dashboard.return_histogram_ticker,
    "earliest_moving_averages": dashboard.earliest_moving_averages,
    "earliest_daily_returns": dashboard.earliest_daily_returns,
    "latest_volatility": dashboard.latest_volatility,
    "latest_sector_performance": dashboard.latest_sector_performance,
    "anomaly_timeline": dashboard.anomaly_timeline,
    "anomaly_timeline_all": dashboard.anomaly_timeline_all,
    "anomaly_detail": dashboard.anomaly_detail,
    "anomaly_kpis": dashboard.anomaly_kpis,
    "anomaly_kpis_all": dashboard.anomaly_kpis_all,
    "anomaly_counts": dashboard.anomaly_counts,
    "anomaly_tickers": dashboard.anomaly_tickers,
    "latest_spikes": dashboard.latest_spikes,
    "latest_indicators": views.latest_indicators,
    "stock_drawdown": dashboard.stock_drawdown,
    "sector_drawdown": dashboard.sector_drawdown,
    "sector_correlation": dashboard.sector_correlation,
    "volume_spike_streaks": dashboard.volume_spike_streaks,
    "bar_gaps": dashboard.bar_gaps,
    "sector_leadership": dashboard.sector_leadership,
    "sector_breadth": dashboard.sector_breadth,
    "equal_weight_index": dashboard.equal_weight_index,
    "period_bars": dashboard.period_bars,
    "type_fact_rows": loading.type_fact_rows,
    "new_rows": loading.new_rows,
    "load_warehouse": loading.load_warehouse,
    "load_report": loading.load_report,
    "table_counts": loading.table_counts,
    "company_lookup": loading.company_lookup,
    "distinct_dimensions": loading.distinct_dimensions,
    "resolve_stock_keys": loading.resolve_stock_keys,
    "feed_scan": loading.feed_scan,
    "feed_status": loading.feed_status,
    "ingest_feeds": loading.ingest_feeds,
    "ingest_summary": loading.ingest_summary,
    "daily_refresh": loading.daily_refresh,
    "incremental_indicators": loading.incremental_indicators,
    "publish_views": publish.publish_views,
    "stream_daily_returns": live.stream_daily_returns,
    "stream_volume_spikes": live.stream_volume_spikes,
    "stream_feed_status": live.stream_feed_status,
    "stream_load_prices": live.stream_load_prices,
    "live_indicators": live.live_indicators,
}

SQL = dict(VIEW_SQL)
SQL.update(LOADING_SQL)
SQL["publish_views"] = PUBLISH_VIEWS_SQL
SQL["stream_daily_returns"] = live_sql.STREAM_DAILY_RETURNS_SQL
SQL["stream_volume_spikes"] = live_sql.STREAM_VOLUME_SPIKES_SQL
SQL["stream_feed_status"] = live_sql.STREAM_FEED_STATUS_SQL
SQL["stream_load_prices"] = live_sql.STREAM_LOAD_PRICES_SQL
SQL["live_indicators"] = live_sql.LIVE_INDICATORS_SQL

# Values that sit within 1e-9 of a rounding boundary may differ by one unit
# in the last place (a standard deviation and a mean of unrounded returns).
LOOSE = {"volatility_30d": 1.01e-4, "avg_daily_return_pct": 1.01e-4,
         "avg_annualised_volatility": 1.01e-4, "return_corr_30d": 1.01e-4,
         "mean_daily_return_pct": 1.01e-4}

DATASETS = ("odd", "sf0.001")


def test_every_reference_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    got = JOBS[name](spark, folder).toPandas()
    expected = duck(folder, SQL[name])
    assert_same(got, expected, loose=LOOSE)
