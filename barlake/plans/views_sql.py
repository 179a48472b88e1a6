"""Reference SQL (DuckDB dialect) for the view and dashboard jobs.

Each constant states, independently of the Spark code, what one job returns
over tables registered under their own names (fact_prices, dim_stock,
dim_sector).  Means and ratios are rounded with integer arithmetic on cents,
so the SQL is exact where the jobs are exact; tests compare the two.
"""

from __future__ import annotations

TICKER = "AAAAA.XQ"

# Bars of the star, then every per-bar indicator.  c and pc are closes in cents.
STAR_BARS_CTE = """
bars AS (
    SELECT f.date, s.ticker, s.company AS company_name, sec.sector_name, f.stock_id,
           f.open, f.high, f.low, f.close, f.volume
    FROM fact_prices f
    JOIN dim_stock s ON f.stock_id = s.stock_id
    JOIN dim_sector sec ON s.sector_id = sec.sector_id
)"""

PANEL_BODY = """
centbars AS (
    SELECT *, CAST(round(close * 100) AS HUGEINT) AS c FROM __BARS__
),
lagged AS (
    SELECT *,
           lag(c) OVER (PARTITION BY stock_id ORDER BY date) AS pc,
           lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS prev_close
    FROM centbars
),
win AS (
    SELECT *,
           CASE WHEN pc <> 0 THEN CAST(c - pc AS DOUBLE) * 100 / CAST(pc AS DOUBLE) END AS r,
           CASE WHEN pc <> 0 THEN (c - pc) * 1000000 END AS rn,
           sum(c) OVER w20 AS s20, count(c) OVER w20 AS n20,
           sum(c) OVER w50 AS s50, count(c) OVER w50 AS n50,
           sum(CAST(volume AS HUGEINT)) OVER w20 AS sv, count(volume) OVER w20 AS nv
    FROM lagged
    WINDOW w20 AS (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
panel AS (
    SELECT date, ticker, company_name, sector_name, stock_id, r,
           CAST(close AS DOUBLE) AS close,
           CAST(high AS DOUBLE) AS high,
           CAST(low AS DOUBLE) AS low,
           CASE WHEN n20 > 0 THEN CAST(sign(s20) * ((2 * abs(s20) + n20) // (2 * n20)) AS DOUBLE) / 100 END AS ma_20,
           CASE WHEN n50 > 0 THEN CAST(sign(s50) * ((2 * abs(s50) + n50) // (2 * n50)) AS DOUBLE) / 100 END AS ma_50,
           CAST(prev_close AS DOUBLE) AS prev_close_price,
           CASE WHEN pc <> 0 THEN CAST(sign(rn) * sign(pc) * ((2 * abs(rn) + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 10000 END AS daily_return_pct,
           round(stddev_samp(r) OVER (PARTITION BY stock_id ORDER BY date
                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 4) AS volatility_30d,
           volume AS actual_volume,
           CAST((2 * sv + nv) // (2 * nv) AS BIGINT) AS avg_volume_20d,
           CASE WHEN sv > 0 THEN CAST((2 * CAST(volume AS HUGEINT) * nv * 100 + sv) // (2 * sv) AS DOUBLE) / 100 END AS volume_ratio,
           coalesce(sv > 0 AND CAST(volume AS HUGEINT) * nv > 2 * sv, false) AS is_volume_spike
    FROM win
)
"""


def panel_cte(bars: str = "bars") -> str:
    """The panel CTEs over a CTE or table `bars` (date, ticker, company_name,
    sector_name, stock_id, open, high, low, close, volume)."""
    return PANEL_BODY.replace("__BARS__", bars)


PANEL_CTE = STAR_BARS_CTE + "," + panel_cte()


def _with_panel(select: str) -> str:
    return f"WITH {PANEL_CTE}\n{select}"


STAR_JOIN_SQL = """
SELECT f.date, s.ticker, s.company AS company_name, sec.sector_name, f.stock_id,
       f.open, f.high, f.low, f.close, f.volume
FROM fact_prices f
JOIN dim_stock s ON f.stock_id = s.stock_id
JOIN dim_sector sec ON s.sector_id = sec.sector_id
"""

MOVING_AVERAGES_SQL = _with_panel(
    "SELECT date, ticker, company_name, sector_name, close, ma_20, ma_50 FROM panel")

DAILY_RETURNS_SQL = _with_panel(
    "SELECT date, ticker, company_name, sector_name, close, prev_close_price, daily_return_pct "
    "FROM panel")

ROLLING_VOLATILITY_SQL = _with_panel(
    "SELECT date, ticker, company_name, sector_name, volatility_30d FROM panel")

VOLUME_ANOMALY_SQL = _with_panel(
    "SELECT date, ticker, company_name, sector_name, actual_volume, avg_volume_20d, "
    "volume_ratio, is_volume_spike, close, high, low FROM panel")

VOLUME_SPIKES_SQL = _with_panel(
    "SELECT date, ticker, company_name, sector_name, actual_volume, avg_volume_20d, "
    "volume_ratio, is_volume_spike, close, high, low FROM panel WHERE is_volume_spike")

INDICATOR_PANEL_SQL = _with_panel(
    "SELECT date, ticker, company_name, sector_name, close, ma_20, ma_50, prev_close_price, "
    "daily_return_pct, volatility_30d, actual_volume, avg_volume_20d, volume_ratio, "
    "is_volume_spike FROM panel")

DEFINED_VOLATILITY_SQL = _with_panel("""
SELECT p.date, p.ticker, sec.sector_name, p.volatility_30d
FROM panel p
JOIN dim_stock s ON p.ticker = s.ticker
JOIN dim_sector sec ON s.sector_id = sec.sector_id
WHERE p.volatility_30d IS NOT NULL
""")

SECTOR_PERFORMANCE_SQL = _with_panel("""
SELECT date, sector_name,
       count(DISTINCT stock_id) AS stock_count,
       round(avg(r), 4) AS avg_daily_return_pct,
       CASE WHEN count(close) > 0 THEN
            CAST((2 * sum(CAST(round(close * 100) AS HUGEINT)) + count(close)) // (2 * count(close)) AS DOUBLE) / 100
       END AS avg_close
FROM panel
GROUP BY date, sector_name
""")

SECTOR_AVG_CLOSE_SQL = _with_panel("""
SELECT sector_name, date, avg(close) AS avg_close
FROM panel GROUP BY sector_name, date
""")

SECTOR_INDEX_SQL = _with_panel("""
SELECT sector_name, date, avg_close,
       avg_close / first_value(avg_close IGNORE NULLS) OVER (
           PARTITION BY sector_name ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) * 100 AS normalized
FROM (SELECT sector_name, date, avg(close) AS avg_close FROM panel GROUP BY sector_name, date)
""")

_SECTOR_VOL = """
sv AS (
    SELECT sector_name, round(avg(volatility_30d) * sqrt(252), 4) AS avg_annualised_volatility
    FROM panel WHERE volatility_30d IS NOT NULL GROUP BY sector_name
)"""

SECTOR_VOLATILITY_SQL = f"WITH {PANEL_CTE}, {_SECTOR_VOL}\n" + """
SELECT sector_name, avg_annualised_volatility,
       CAST(row_number() OVER (ORDER BY avg_annualised_volatility DESC, sector_name) AS INTEGER) AS rank_no
FROM sv
"""

SECTOR_COMPARE_REPORT_SQL = f"WITH {PANEL_CTE}, {_SECTOR_VOL}\n" + """
SELECT i.sector_name, i.date, i.avg_close,
       i.avg_close / first_value(i.avg_close IGNORE NULLS) OVER (
           PARTITION BY i.sector_name ORDER BY i.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) * 100 AS normalized,
       sv.avg_annualised_volatility
FROM (SELECT sector_name, date, avg(close) AS avg_close FROM panel GROUP BY sector_name, date) i
LEFT JOIN sv ON i.sector_name = sv.sector_name
"""

MARKET_KPIS_SQL = _with_panel("""
SELECT count(DISTINCT ticker) AS n_stocks, count(DISTINCT sector_name) AS n_sectors,
       min(date) AS min_date, max(date) AS max_date,
       strftime(min(date), '%Y-%m-%d') || ' → ' || strftime(max(date), '%Y-%m-%d') AS date_range
FROM panel
""")

_TOTALS = """
totals AS (
    SELECT t.ticker, t.sector_name,
           CAST(fc AS DOUBLE) AS first_close, CAST(lc AS DOUBLE) AS last_close,
           CASE WHEN fc <> 0 THEN CAST((lc - fc) * 100 AS DOUBLE) / CAST(fc AS DOUBLE) END
               AS total_return_pct
    FROM (SELECT DISTINCT ticker, sector_name FROM panel) t
    LEFT JOIN (
        SELECT ticker, arg_min(close, date) AS fc, arg_max(close, date) AS lc
        FROM bars WHERE close IS NOT NULL GROUP BY ticker
    ) c ON t.ticker = c.ticker
)"""

TOTAL_RETURN_SQL = f"WITH {PANEL_CTE}, {_TOTALS}\nSELECT * FROM totals"

SECTOR_AVG_RETURN_SQL = f"WITH {PANEL_CTE}, {_TOTALS}\n" + """
SELECT sector_name, avg_return_pct,
       CASE WHEN avg_return_pct IS NOT NULL THEN printf('%.1f%%', round_even(avg_return_pct, 1)) END AS label,
       CAST(row_number() OVER (ORDER BY avg_return_pct DESC NULLS LAST, sector_name) AS INTEGER) AS rank_no
FROM (SELECT sector_name, avg(total_return_pct) AS avg_return_pct FROM totals GROUP BY sector_name)
"""

STOCK_SUMMARY_SQL = f"WITH {PANEL_CTE}, {_TOTALS}\n" + """
SELECT ticker, sector_name, first_close, last_close, total_return_pct,
       CAST(row_number() OVER (ORDER BY total_return_pct DESC NULLS LAST, ticker) AS INTEGER) AS rank_no
FROM (SELECT ticker, sector_name, round_even(first_close, 2) AS first_close,
             round_even(last_close, 2) AS last_close,
             round_even(total_return_pct, 2) AS total_return_pct FROM totals)
"""

STOCK_OPTIONS_SQL = """
SELECT ticker, company, ticker || ' — ' || company AS label,
       CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS rank_no
FROM dim_stock
"""

TICKER_MOVING_AVERAGES_SQL = _with_panel(
    f"SELECT date, close, ma_20, ma_50 FROM panel WHERE ticker = '{TICKER}'")

TICKER_DAILY_RETURNS_SQL = _with_panel(
    f"SELECT date, daily_return_pct FROM panel WHERE ticker = '{TICKER}'")

TICKER_VOLATILITY_SQL = _with_panel(
    f"SELECT date, volatility_30d FROM panel WHERE ticker = '{TICKER}'")

STOCK_DETAIL_REPORT_SQL = _with_panel(
    "SELECT date, close, ma_20, ma_50, daily_return_pct, volatility_30d FROM panel "
    f"WHERE ticker = '{TICKER}'")

_HIST = """
hx AS (
    SELECT ticker, CAST(round(daily_return_pct * 10000) AS HUGEINT) AS x
    FROM panel WHERE daily_return_pct IS NOT NULL
),
hb AS (
    SELECT ticker, x, min(x) OVER (PARTITION BY ticker) AS lo, max(x) OVER (PARTITION BY ticker) AS hi
    FROM hx
),
hist AS (
    SELECT ticker, bin, lo, hi, count(*) AS n FROM (
        SELECT ticker, lo, hi,
               CAST(CASE WHEN hi = lo THEN 1 ELSE least(60, (60 * (x - lo)) // (hi - lo) + 1) END AS INTEGER) AS bin
        FROM hb)
    GROUP BY ticker, bin, lo, hi
)"""

_HIST_SELECT = """
SELECT {cols} bin,
       CAST(lo AS DOUBLE) / 10000 + (bin - 1) * ((CAST(hi AS DOUBLE) / 10000 - CAST(lo AS DOUBLE) / 10000) / 60) AS bin_lo,
       CAST(lo AS DOUBLE) / 10000 + bin * ((CAST(hi AS DOUBLE) / 10000 - CAST(lo AS DOUBLE) / 10000) / 60) AS bin_hi,
       n
FROM hist {where}
"""

RETURN_HISTOGRAM_SQL = f"WITH {PANEL_CTE}, {_HIST}\n" + _HIST_SELECT.format(cols="ticker,", where="")

RETURN_HISTOGRAM_TICKER_SQL = f"WITH {PANEL_CTE}, {_HIST}\n" + _HIST_SELECT.format(
    cols="", where=f"WHERE ticker = '{TICKER}'")

EARLIEST_MOVING_AVERAGES_SQL = _with_panel(f"""
SELECT date, ticker, company_name, sector_name, close, ma_20, ma_50,
       CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rank_no
FROM panel WHERE ticker = '{TICKER}' ORDER BY date LIMIT 10
""")

EARLIEST_DAILY_RETURNS_SQL = _with_panel(f"""
SELECT date, ticker, company_name, sector_name, close, prev_close_price, daily_return_pct,
       CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rank_no
FROM panel WHERE ticker = '{TICKER}' ORDER BY date LIMIT 10
""")

LATEST_VOLATILITY_SQL = _with_panel(f"""
SELECT date, ticker, company_name, sector_name, volatility_30d,
       CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank_no
FROM panel WHERE ticker = '{TICKER}' ORDER BY date DESC LIMIT 10
""")

LATEST_SECTOR_PERFORMANCE_SQL = f"SELECT *, CAST(row_number() OVER (ORDER BY date DESC, sector_name) AS INTEGER) AS rank_no FROM ({SECTOR_PERFORMANCE_SQL}) ORDER BY date DESC, sector_name LIMIT 30"

_ANOM = "date, ticker, sector_name, actual_volume, avg_volume_20d, volume_ratio"

ANOMALY_TIMELINE_SQL = _with_panel(f"""
SELECT {_ANOM}, CAST(row_number() OVER (ORDER BY date DESC, ticker) AS INTEGER) AS rank_no
FROM panel WHERE is_volume_spike
""")

ANOMALY_TIMELINE_ALL_SQL = _with_panel(f"""
SELECT {_ANOM}, is_volume_spike,
       CAST(row_number() OVER (ORDER BY date DESC, ticker) AS INTEGER) AS rank_no
FROM panel
""")

ANOMALY_DETAIL_SQL = _with_panel(f"""
SELECT {_ANOM}, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank_no
FROM panel WHERE is_volume_spike AND ticker = '{TICKER}'
""")

_KPIS = """
SELECT count(*) AS n_days, count(DISTINCT ticker) AS n_stocks,
       CASE WHEN count(volume_ratio) > 0 THEN
            CAST((2 * sum(CAST(round(volume_ratio * 100) AS HUGEINT)) + count(volume_ratio))
                 // (2 * count(volume_ratio)) AS DOUBLE) / 100
       END AS avg_ratio
FROM panel {where}
"""

ANOMALY_KPIS_SQL = _with_panel(_KPIS.format(where="WHERE is_volume_spike"))

ANOMALY_KPIS_ALL_SQL = _with_panel(_KPIS.format(where=""))

ANOMALY_COUNTS_SQL = _with_panel("""
SELECT ticker, sector_name, anomaly_count,
       CAST(row_number() OVER (ORDER BY anomaly_count DESC, ticker) AS INTEGER) AS rank_no
FROM (SELECT ticker, sector_name, count(*) AS anomaly_count FROM panel
      WHERE is_volume_spike GROUP BY ticker, sector_name)
""")

ANOMALY_TICKERS_SQL = _with_panel("""
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS rank_no
FROM (SELECT DISTINCT ticker FROM panel WHERE is_volume_spike)
""")

LATEST_SPIKES_SQL = _with_panel(f"""
SELECT {_ANOM}, CAST(row_number() OVER (ORDER BY date DESC, ticker) AS INTEGER) AS rank_no
FROM panel WHERE is_volume_spike ORDER BY date DESC, ticker LIMIT 20
""")

LATEST_INDICATORS_SQL = _with_panel("""
SELECT date, ticker, company_name, sector_name, close, ma_20, ma_50, prev_close_price,
       daily_return_pct, volatility_30d, actual_volume, avg_volume_20d, volume_ratio,
       is_volume_spike
FROM (SELECT *, max(date) OVER (PARTITION BY stock_id) AS last_date FROM panel)
WHERE date = last_date
""")

STOCK_DRAWDOWN_SQL = f"WITH {STAR_BARS_CTE}" + """,
c AS (
    SELECT ticker, sector_name, stock_id, date, CAST(round(close * 100) AS BIGINT) AS c FROM bars
),
peaks AS (
    SELECT *,
           max(c) OVER (PARTITION BY stock_id ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
           max(c) OVER (PARTITION BY stock_id ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_peak
    FROM c
),
marked AS (
    SELECT *,
           last_value(CASE WHEN c IS NOT NULL AND (prior_peak IS NULL OR c > prior_peak)
                           THEN date END IGNORE NULLS)
               OVER (PARTITION BY stock_id ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_date,
           CASE WHEN c IS NOT NULL THEN CAST(c - peak AS HUGEINT) * 1000000 END AS n
    FROM peaks
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id
                                 ORDER BY CASE WHEN n IS NULL THEN 1 ELSE 0 END,
                                          CAST(n AS DOUBLE) / peak, date) AS rn
    FROM marked
)
SELECT ticker, sector_name,
       CASE WHEN n IS NOT NULL THEN
            CAST(sign(n) * ((2 * abs(n) + peak) // (2 * peak)) AS DOUBLE) / 10000 END
           AS max_drawdown_pct,
       CASE WHEN n IS NOT NULL THEN peak_date END AS peak_date,
       CASE WHEN n IS NOT NULL THEN date END AS trough_date
FROM ranked WHERE rn = 1
"""

SECTOR_DRAWDOWN_SQL = f"WITH {PANEL_CTE}," + """
daily AS (
    SELECT sector_name, date, avg(close) AS v FROM panel GROUP BY sector_name, date
), runs AS (
    SELECT *,
           max(v) OVER (PARTITION BY sector_name ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
           max(v) OVER (PARTITION BY sector_name ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_peak
    FROM daily WHERE v IS NOT NULL
), marked AS (
    SELECT *,
           last_value(CASE WHEN prior_peak IS NULL OR v > prior_peak THEN date END IGNORE NULLS)
               OVER (PARTITION BY sector_name ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_date,
           (v / peak - 1) * 100 AS dd
    FROM runs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sector_name ORDER BY dd, date) AS rn FROM marked
)
SELECT sector_name, round(dd, 4) AS max_drawdown_pct, peak_date, date AS trough_date
FROM ranked WHERE rn = 1
"""

SECTOR_CORRELATION_SQL = f"WITH {PANEL_CTE}," + """
means AS (
    SELECT sector_name, date, avg(r) AS m FROM panel GROUP BY sector_name, date
)
SELECT p.date, p.ticker, p.sector_name,
       round(corr(p.r, m.m) OVER (PARTITION BY p.stock_id ORDER BY p.date
                                  ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 4)
           AS return_corr_30d
FROM panel p JOIN means m ON p.sector_name = m.sector_name AND p.date = m.date
"""

VOLUME_SPIKE_STREAKS_SQL = f"WITH {PANEL_CTE}," + """
runs AS (
    SELECT *, sum(CASE WHEN is_volume_spike THEN 0 ELSE 1 END)
                  OVER (PARTITION BY stock_id ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM panel
)
SELECT ticker, sector_name, min(date) AS start_date, max(date) AS end_date,
       count(*) AS n_bars, max(volume_ratio) AS max_ratio
FROM runs WHERE is_volume_spike
GROUP BY stock_id, ticker, sector_name, run
"""

BAR_GAPS_SQL = f"WITH {STAR_BARS_CTE}," + """
pairs AS (
    SELECT ticker, sector_name, stock_id, date AS before_date,
           lag(date) OVER (PARTITION BY stock_id ORDER BY date) AS after_date
    FROM bars
),
counted AS (
    SELECT p.ticker, p.sector_name, p.after_date, p.before_date,
           (SELECT count(*) FROM generate_series(p.after_date + 1, p.before_date - 1,
                                                 INTERVAL 1 DAY) g(d)
            WHERE isodow(g.d) <= 5) AS missing_weekdays
    FROM pairs p WHERE p.after_date IS NOT NULL
)
SELECT ticker, sector_name, after_date, before_date, missing_weekdays
FROM counted WHERE missing_weekdays > 0
"""

SECTOR_LEADERSHIP_SQL = f"WITH {PANEL_CTE}," + """
daily AS (
    SELECT sector_name, date, avg(r) AS day_r FROM panel GROUP BY sector_name, date
),
weekly AS (
    SELECT sector_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
           avg(day_r) AS week_r
    FROM daily WHERE day_r IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start
                                      ORDER BY week_r DESC, sector_name) AS INTEGER) AS rank_no,
           count(*) OVER (PARTITION BY week_start) AS n
    FROM weekly
)
SELECT week_start, sector_name, round(week_r, 4) AS mean_daily_return_pct, rank_no,
       rank_no = 1 AS is_leader, rank_no = n AS is_laggard
FROM ranked
"""

SECTOR_BREADTH_SQL = f"WITH {STAR_BARS_CTE}" + """, averaged AS (
    SELECT sector_name, date, close,
           close * count(close) OVER w > sum(close) OVER w AS above
    FROM bars
    WINDOW w AS (PARTITION BY stock_id ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT sector_name, date, n_counted, n_above,
       CASE WHEN n_counted > 0 THEN
            CAST((2 * n_above * 10000 + n_counted) // (2 * n_counted) AS DOUBLE) / 100 END
           AS breadth_pct
FROM (SELECT sector_name, date, count(close) AS n_counted, count(*) FILTER (WHERE above) AS n_above
      FROM averaged GROUP BY sector_name, date)
"""

EQUAL_WEIGHT_INDEX_SQL = f"WITH {STAR_BARS_CTE}" + """, returns AS (
    SELECT sector_name, date, CAST(close AS DOUBLE)
           / lag(CAST(close AS DOUBLE)) OVER (PARTITION BY stock_id ORDER BY date) - 1 AS r
    FROM bars WHERE close > 0),
means AS (SELECT sector_name, date, coalesce(avg(r), 0) AS m FROM returns GROUP BY sector_name, date),
daily AS (SELECT sector_name, date, avg(close) AS avg_close FROM bars GROUP BY sector_name, date)
SELECT sector_name, date,
       100 * product(1 + coalesce(m, 0)) OVER (PARTITION BY sector_name ORDER BY date)
           AS equal_weighted,
       100 * avg_close / nullif(first_value(avg_close IGNORE NULLS) OVER (
           PARTITION BY sector_name ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS price_weighted
FROM daily LEFT JOIN means USING (sector_name, date)
"""

PERIOD_BARS_SQL = f"WITH {STAR_BARS_CTE}" + """, rolled AS (
    SELECT period, ticker, CAST(date_trunc(period, date) AS DATE) AS period_start,
           count(*) AS n_bars, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume
    FROM bars CROSS JOIN (VALUES ('week'), ('month')) p(period)
    GROUP BY ALL)
SELECT * EXCLUDE (old), CAST(close - old AS DOUBLE) / nullif(CAST(old AS DOUBLE), 0) * 100 AS return_pct
FROM (SELECT *, lag(close) OVER (PARTITION BY period, ticker ORDER BY period_start) AS old
      FROM rolled)
"""

VIEW_SQL = {
    "star_join": STAR_JOIN_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "volume_anomaly": VOLUME_ANOMALY_SQL,
    "volume_spikes": VOLUME_SPIKES_SQL,
    "indicator_panel": INDICATOR_PANEL_SQL,
    "defined_volatility": DEFINED_VOLATILITY_SQL,
    "sector_performance": SECTOR_PERFORMANCE_SQL,
    "sector_avg_close": SECTOR_AVG_CLOSE_SQL,
    "sector_index": SECTOR_INDEX_SQL,
    "sector_volatility": SECTOR_VOLATILITY_SQL,
    "sector_compare_report": SECTOR_COMPARE_REPORT_SQL,
    "market_kpis": MARKET_KPIS_SQL,
    "total_return": TOTAL_RETURN_SQL,
    "sector_avg_return": SECTOR_AVG_RETURN_SQL,
    "stock_summary": STOCK_SUMMARY_SQL,
    "stock_options": STOCK_OPTIONS_SQL,
    "ticker_moving_averages": TICKER_MOVING_AVERAGES_SQL,
    "ticker_daily_returns": TICKER_DAILY_RETURNS_SQL,
    "ticker_volatility": TICKER_VOLATILITY_SQL,
    "stock_detail_report": STOCK_DETAIL_REPORT_SQL,
    "return_histogram": RETURN_HISTOGRAM_SQL,
    "return_histogram_ticker": RETURN_HISTOGRAM_TICKER_SQL,
    "earliest_moving_averages": EARLIEST_MOVING_AVERAGES_SQL,
    "earliest_daily_returns": EARLIEST_DAILY_RETURNS_SQL,
    "latest_volatility": LATEST_VOLATILITY_SQL,
    "latest_sector_performance": LATEST_SECTOR_PERFORMANCE_SQL,
    "anomaly_timeline": ANOMALY_TIMELINE_SQL,
    "anomaly_timeline_all": ANOMALY_TIMELINE_ALL_SQL,
    "anomaly_detail": ANOMALY_DETAIL_SQL,
    "anomaly_kpis": ANOMALY_KPIS_SQL,
    "anomaly_kpis_all": ANOMALY_KPIS_ALL_SQL,
    "anomaly_counts": ANOMALY_COUNTS_SQL,
    "anomaly_tickers": ANOMALY_TICKERS_SQL,
    "latest_spikes": LATEST_SPIKES_SQL,
    "latest_indicators": LATEST_INDICATORS_SQL,
    "stock_drawdown": STOCK_DRAWDOWN_SQL,
    "sector_drawdown": SECTOR_DRAWDOWN_SQL,
    "sector_correlation": SECTOR_CORRELATION_SQL,
    "volume_spike_streaks": VOLUME_SPIKE_STREAKS_SQL,
    "bar_gaps": BAR_GAPS_SQL,
    "sector_leadership": SECTOR_LEADERSHIP_SQL,
    "sector_breadth": SECTOR_BREADTH_SQL,
    "equal_weight_index": EQUAL_WEIGHT_INDEX_SQL,
    "period_bars": PERIOD_BARS_SQL,
}

PUBLISH_VIEWS_SQL = f"WITH {PANEL_CTE}\n" + """
SELECT 'vw_moving_averages' AS view_name, count(*) AS n_rows FROM panel
UNION ALL SELECT 'vw_daily_returns', count(*) FROM panel
UNION ALL SELECT 'vw_volatility', count(*) FROM panel
UNION ALL SELECT 'vw_volume_anomaly', count(*) FROM panel
UNION ALL SELECT 'vw_sector_performance', count(*) FROM (SELECT DISTINCT date, sector_name FROM panel)
"""
