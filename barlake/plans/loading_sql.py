"""Reference SQL (DuckDB dialect) for the ingest and load jobs.

The statements spell out the load rules directly: type every raw row, keep the
first storable row per (ticker, date) in (run_date, line_no) order, and drop
keys the stored warehouse already holds.  Tables are registered under their
own names.  Surrogate keys of newly seeded rows are arbitrary, so no
statement here returns them.
"""

from __future__ import annotations

from barlake.plans.views_sql import panel_cte

ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"

TYPED_CTE = f"""
typed AS (
    SELECT run_date, line_no, ticker, sector,
           CASE WHEN regexp_matches(date, {ISO}) THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS bar_date,
           TRY_CAST(CASE WHEN NOT isnan(open) THEN round_even(open, 2) END AS DECIMAL(12,2)) AS open,
           TRY_CAST(CASE WHEN NOT isnan(high) THEN round_even(high, 2) END AS DECIMAL(12,2)) AS high,
           TRY_CAST(CASE WHEN NOT isnan(low) THEN round_even(low, 2) END AS DECIMAL(12,2)) AS low,
           TRY_CAST(CASE WHEN NOT isnan(close) THEN round_even(close, 2) END AS DECIMAL(12,2)) AS close,
           TRY_CAST(CASE WHEN NOT isnan(volume) THEN trunc(volume) END AS BIGINT) AS volume
    FROM __RAW__
),
checked AS (
    SELECT *, CASE WHEN bar_date IS NULL THEN 'bad_date'
                   WHEN volume IS NULL THEN 'no_volume' END AS reject_reason
    FROM typed
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, bar_date ORDER BY run_date, line_no) AS rn
        FROM checked WHERE reject_reason IS NULL)
    WHERE rn = 1
),
stored AS (
    SELECT s.ticker, f.date FROM fact_prices f JOIN dim_stock s ON f.stock_id = s.stock_id
),
inserted AS (
    SELECT w.* FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.ticker = w.ticker AND s.date = w.bar_date)
)"""


def typed_cte(raw: str = "raw_bars") -> str:
    return TYPED_CTE.replace("__RAW__", raw)


TYPE_FACT_ROWS_SQL = f"WITH {typed_cte()}\n" + """
SELECT run_date, line_no, ticker, bar_date, open, high, low, close, volume, reject_reason
FROM checked
"""

NEW_ROWS_SQL = f"WITH {typed_cte()}\n" + """
SELECT ticker, bar_date, run_date, line_no, open, high, low, close, volume FROM inserted
"""

FINAL_FACTS = """
SELECT s.ticker, f.date, f.open, f.high, f.low, f.close, f.volume
FROM fact_prices f JOIN dim_stock s ON f.stock_id = s.stock_id
UNION ALL
SELECT ticker, bar_date AS date, open, high, low, close, volume FROM inserted
"""

LOAD_WAREHOUSE_SQL = f"WITH {typed_cte()}\n{FINAL_FACTS}"

LOAD_REPORT_SQL = f"WITH {typed_cte()}\n" + """
SELECT c.run_date, c.n_read, c.n_rejected, c.n_read - c.n_rejected AS n_attempted,
       coalesce(i.n, 0) AS n_inserted, c.n_read - c.n_rejected - coalesce(i.n, 0) AS n_skipped
FROM (SELECT run_date, count(*) AS n_read, count(reject_reason) AS n_rejected
      FROM checked GROUP BY run_date) c
LEFT JOIN (SELECT run_date, count(*) AS n FROM inserted GROUP BY run_date) i
       ON c.run_date = i.run_date
"""

TABLE_COUNTS_SQL = f"WITH {typed_cte()}\n" + """
SELECT 'dim_sector' AS table_name,
       (SELECT count(*) FROM dim_sector)
       + (SELECT count(DISTINCT sector) FROM raw_bars
          WHERE sector NOT IN (SELECT sector_name FROM dim_sector)) AS n_rows
UNION ALL
SELECT 'dim_stock', (SELECT count(*) FROM dim_stock)
       + (SELECT count(DISTINCT ticker) FROM raw_bars
          WHERE ticker NOT IN (SELECT ticker FROM dim_stock))
UNION ALL
SELECT 'fact_prices', (SELECT count(*) FROM fact_prices) + (SELECT count(*) FROM inserted)
"""

COMPANY_LOOKUP_SQL = """
SELECT t.ticker, coalesce(n.company, t.ticker) AS company, n.company IS NOT NULL AS has_name
FROM (SELECT DISTINCT ticker FROM raw_bars) t
LEFT JOIN company_names n ON t.ticker = n.ticker
"""

DISTINCT_DIMENSIONS_SQL = """
SELECT ticker, sector, count(*) AS n_rows, min(run_date) AS first_run_date
FROM raw_bars GROUP BY ticker, sector
"""

RESOLVE_STOCK_KEYS_SQL = """
SELECT ticker, count(*) AS n_rows, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM raw_bars WHERE ticker NOT IN (SELECT ticker FROM dim_stock)
GROUP BY ticker
"""

FEED_SCAN_SQL = """
SELECT f.run_date, f.ticker, u.sector, f.Date AS date_text, f.Open AS open, f.High AS high,
       f.Low AS low, f.Close AS close, f.Volume AS volume
FROM feed_rows f JOIN universe u ON f.ticker = u.ticker
"""

_DAY = f"CASE WHEN regexp_matches(left(Date, 10), {ISO}) THEN CAST(try_strptime(left(Date, 10), '%Y-%m-%d') AS DATE) END"

FEED_STATUS_SQL = f"""
WITH counts AS (
    SELECT f.run_date, f.ticker, count(*) AS n, bool_or(({_DAY}) IS NULL) AS failed
    FROM feed_rows f JOIN universe u ON f.ticker = u.ticker
    GROUP BY f.run_date, f.ticker
)
SELECT r.run_date, u.ticker,
       CASE WHEN coalesce(c.failed, false) THEN 'failed'
            WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT run_date FROM feed_rows) r
CROSS JOIN universe u
LEFT JOIN counts c ON c.run_date = r.run_date AND c.ticker = u.ticker
"""

INGEST_CTE = f"""
scanned AS (
    SELECT f.*, u.sector, {_DAY} AS day
    FROM feed_rows f JOIN universe u ON f.ticker = u.ticker
),
failed AS (
    SELECT run_date, ticker FROM scanned GROUP BY run_date, ticker HAVING bool_or(day IS NULL)
),
ingested AS (
    SELECT s.run_date, s.day AS date, s.ticker, s.sector,
           CASE WHEN NOT isnan(s.Open) THEN round_even(s.Open, 2) END AS open,
           CASE WHEN NOT isnan(s.High) THEN round_even(s.High, 2) END AS high,
           CASE WHEN NOT isnan(s.Low) THEN round_even(s.Low, 2) END AS low,
           CASE WHEN NOT isnan(s.Close) THEN round_even(s.Close, 2) END AS close,
           CASE WHEN NOT isnan(s.Volume) THEN s.Volume END AS volume
    FROM scanned s
    WHERE NOT EXISTS (SELECT 1 FROM failed x WHERE x.run_date = s.run_date AND x.ticker = s.ticker)
      AND s.day >= s.run_date - INTERVAL 730 DAY AND s.day < s.run_date
)"""

INGEST_FEEDS_SQL = f"WITH {INGEST_CTE}\nSELECT run_date, CAST(date AS DATE) AS date, ticker, sector, open, high, low, close, volume FROM ingested"

INGEST_SUMMARY_SQL = f"WITH {INGEST_CTE}\n" + """
SELECT run_date, count(*) AS n_rows, count(DISTINCT ticker) AS n_stocks,
       CAST(min(date) AS DATE) AS min_date, CAST(max(date) AS DATE) AS max_date
FROM ingested GROUP BY run_date
"""

# The refresh loads the ingested rows; within one run a key's winner is open,
# so the row order there is taken as it comes.
_REFRESH_RAW = """
refresh_raw AS (
    SELECT run_date, row_number() OVER (PARTITION BY run_date) AS line_no,
           strftime(date, '%Y-%m-%d') AS date, ticker, sector, open, high, low, close, volume
    FROM ingested
)"""

DAILY_REFRESH_SQL = (f"WITH {INGEST_CTE}, {_REFRESH_RAW}, "
                     + typed_cte("refresh_raw")
                     + "\n" + FINAL_FACTS)

_NEW_STOCK_SECTOR = """
new_stock_sector AS (
    SELECT ticker, sector AS sector_name FROM (
        SELECT ticker, sector, row_number() OVER (PARTITION BY ticker ORDER BY run_date, line_no) AS rn
        FROM raw_bars WHERE ticker NOT IN (SELECT ticker FROM dim_stock))
    WHERE rn = 1
),
loaded_bars AS (
    SELECT f.date, s.ticker, s.company AS company_name, sec.sector_name, s.ticker AS stock_id,
           f.open, f.high, f.low, f.close, f.volume
    FROM fact_prices f JOIN dim_stock s ON f.stock_id = s.stock_id
    JOIN dim_sector sec ON s.sector_id = sec.sector_id
    UNION ALL
    SELECT i.bar_date, i.ticker, s.company, sec.sector_name, i.ticker, i.open, i.high, i.low,
           i.close, i.volume
    FROM inserted i JOIN dim_stock s ON i.ticker = s.ticker
    JOIN dim_sector sec ON s.sector_id = sec.sector_id
    UNION ALL
    SELECT i.bar_date, i.ticker, coalesce(n.company, i.ticker), ns.sector_name, i.ticker,
           i.open, i.high, i.low, i.close, i.volume
    FROM inserted i JOIN new_stock_sector ns ON i.ticker = ns.ticker
    LEFT JOIN company_names n ON i.ticker = n.ticker
),
d0 AS (SELECT ticker, min(bar_date) AS d0 FROM inserted GROUP BY ticker)"""

LOADED_PANEL_SQL = f"WITH {typed_cte()}, {_NEW_STOCK_SECTOR}, {panel_cte('loaded_bars')}\n" + """
SELECT p.date, p.ticker, p.company_name, p.sector_name, p.close, p.ma_20, p.ma_50,
       p.prev_close_price, p.daily_return_pct, p.volatility_30d, p.actual_volume,
       p.avg_volume_20d, p.volume_ratio, p.is_volume_spike
FROM panel p
"""

INCREMENTAL_INDICATORS_SQL = LOADED_PANEL_SQL + "JOIN d0 ON p.ticker = d0.ticker WHERE p.date >= d0.d0"

LOADING_SQL = {
    "type_fact_rows": TYPE_FACT_ROWS_SQL,
    "new_rows": NEW_ROWS_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "load_report": LOAD_REPORT_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "company_lookup": COMPANY_LOOKUP_SQL,
    "distinct_dimensions": DISTINCT_DIMENSIONS_SQL,
    "resolve_stock_keys": RESOLVE_STOCK_KEYS_SQL,
    "feed_scan": FEED_SCAN_SQL,
    "feed_status": FEED_STATUS_SQL,
    "ingest_feeds": INGEST_FEEDS_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
    "incremental_indicators": INCREMENTAL_INDICATORS_SQL,
}
