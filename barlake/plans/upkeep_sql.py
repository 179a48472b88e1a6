"""Reference SQL (DuckDB) for the upkeep jobs."""

from __future__ import annotations

from barlake.plans.loading_sql import (_NEW_STOCK_SECTOR, _REFRESH_RAW, FINAL_FACTS, INGEST_CTE,
                                       typed_cte)
from barlake.plans.views_sql import STAR_BARS_CTE

RESTATE_PRICES_SQL = f"WITH {typed_cte()}, loaded AS ({FINAL_FACTS})," + """
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, bar_date ORDER BY run_date DESC, line_no DESC) AS back
        FROM checked WHERE reject_reason IS NULL AND open IS NOT NULL AND high IS NOT NULL
                       AND low IS NOT NULL AND close IS NOT NULL)
    WHERE back = 1
)
SELECT l.ticker, l.date, coalesce(d.open, l.open) AS open, coalesce(d.high, l.high) AS high,
       coalesce(d.low, l.low) AS low, coalesce(d.close, l.close) AS close,
       coalesce(d.volume, l.volume) AS volume,
       d.ticker IS NOT NULL AND (d.open, d.high, d.low, d.close, d.volume)
           IS DISTINCT FROM (l.open, l.high, l.low, l.close, l.volume) AS is_restated
FROM loaded l LEFT JOIN last d ON d.ticker = l.ticker AND d.bar_date = l.date
"""

COMPACT_WAREHOUSE_SQL = f"WITH {typed_cte()}," + """
final AS (
    SELECT stock_id::VARCHAR AS stock, date, close, volume FROM fact_prices
    UNION ALL
    SELECT coalesce(s.stock_id::VARCHAR, i.ticker), i.bar_date, i.close, i.volume
    FROM inserted i LEFT JOIN dim_stock s ON s.ticker = i.ticker
)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS n_bars, count(DISTINCT stock) AS n_stocks,
       count(*) - count(close) AS n_without_close, sum(close) AS close_sum, sum(volume) AS volume_sum
FROM final GROUP BY 1
"""

SECTOR_HISTORY_SQL = """
WITH by_run AS (
    SELECT ticker, run_date, sector FROM (
        SELECT ticker, run_date, sector,
               row_number() OVER (PARTITION BY ticker, run_date ORDER BY count(*) DESC, sector) AS place
        FROM raw_bars GROUP BY ticker, run_date, sector)
    WHERE place = 1
),
states AS (
    SELECT s.ticker, NULL::DATE AS run_date, d.sector_name
    FROM dim_stock s JOIN dim_sector d ON d.sector_id = s.sector_id
    UNION ALL SELECT ticker, run_date, sector FROM by_run
),
changes AS (
    SELECT * FROM (
        SELECT *, lag(sector_name) OVER (PARTITION BY ticker ORDER BY run_date NULLS FIRST) AS before FROM states)
    WHERE before IS DISTINCT FROM sector_name
)
SELECT ticker, sector_name, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY ticker ORDER BY run_date NULLS FIRST) AS valid_to
FROM changes
"""

PRICE_VERSIONS_SQL = f"WITH {typed_cte()}," + """
states AS (
    SELECT s.ticker, f.date, NULL::DATE AS run_date, f.open, f.high, f.low, f.close, f.volume
    FROM fact_prices f JOIN dim_stock s ON s.stock_id = f.stock_id
    UNION
    SELECT ticker, bar_date, run_date, open, high, low, close, volume FROM checked c
    WHERE reject_reason IS NULL AND open + high + low + close IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM checked d WHERE d.ticker = c.ticker AND d.bar_date = c.bar_date AND d.run_date = c.run_date
            AND d.line_no > c.line_no AND d.reject_reason IS NULL AND d.open + d.high + d.low + d.close IS NOT NULL)
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY ticker, date ORDER BY run_date NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR (open, high, low, close, volume) IS DISTINCT FROM
        (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w, lag(volume) OVER w)
)
SELECT ticker, date, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY ticker, date ORDER BY run_date NULLS FIRST) AS valid_to,
       open, high, low, close, volume
FROM changes
"""

WAREHOUSE_AUDIT_SQL = """
SELECT DISTINCT 'sector_name_repeated' AS rule, a.sector_id, NULL::BIGINT AS stock_id, NULL::DATE AS date
FROM dim_sector a JOIN dim_sector b ON a.sector_name = b.sector_name AND a.sector_id <> b.sector_id
UNION ALL
SELECT DISTINCT 'ticker_repeated', NULL, a.stock_id, NULL
FROM dim_stock a JOIN dim_stock b ON a.ticker = b.ticker AND a.stock_id <> b.stock_id
UNION ALL
SELECT DISTINCT 'stock_without_sector', NULL, stock_id, NULL FROM dim_stock s
WHERE NOT EXISTS (SELECT 1 FROM dim_sector d WHERE d.sector_id = s.sector_id)
UNION ALL
SELECT 'bar_repeated', NULL, stock_id, date FROM fact_prices GROUP BY stock_id, date HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'bar_without_stock', NULL, stock_id, date FROM fact_prices f
WHERE NOT EXISTS (SELECT 1 FROM dim_stock s WHERE s.stock_id = f.stock_id)
UNION ALL
SELECT DISTINCT 'bar_price_wrong', NULL, stock_id, date FROM fact_prices
WHERE least(open, high, low, close) <= 0 OR high < greatest(open, low, close) OR low > least(open, close)
"""

CROSSOVER_BACKTEST_SQL = f"WITH {STAR_BARS_CTE}," + """
means AS (
    SELECT ticker, date, close, sum(close) OVER s AS sum_20, count(*) OVER s AS n_20,
           sum(close) OVER l AS sum_50, count(*) OVER l AS n_50,
           lead(close) OVER (PARTITION BY ticker ORDER BY date) AS later
    FROM bars WHERE close > 0
    WINDOW s AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
           l AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)
),
steps AS (SELECT *, sum_20 * n_50 > sum_50 * n_20 AS held, later::DOUBLE / close::DOUBLE AS growth FROM means),
entries AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY date), false) AS entered FROM steps)
SELECT ticker, count(later) AS n_steps, count(later) FILTER (held) AS n_held, count(later) FILTER (entered) AS n_entries,
       coalesce(product(growth) FILTER (held AND later IS NOT NULL), 1) AS strategy_growth,
       coalesce(product(growth) FILTER (later IS NOT NULL), 1) AS hold_growth
FROM entries GROUP BY ticker
"""

CATCH_UP_SQL = (f"WITH {INGEST_CTE}, {_REFRESH_RAW}," + """
landed AS (
    SELECT run_date, line_no, date, ticker, sector, open, high, low, close, volume FROM raw_bars
    UNION ALL SELECT run_date, line_no, date, ticker, sector, open, high, low, close, volume FROM refresh_raw
),
""" + typed_cte("landed") + "," + _NEW_STOCK_SECTOR.replace("raw_bars", "landed") + """
SELECT ticker, sector_name, count(*) AS n_bars, max(date) AS last_date,
       arg_min(close, date)::DOUBLE AS first_close, arg_max(close, date)::DOUBLE AS last_close,
       CASE WHEN arg_min(close, date) <> 0
            THEN ((arg_max(close, date) - arg_min(close, date)) * 100)::DOUBLE / arg_min(close, date)::DOUBLE
       END AS total_return_pct
FROM loaded_bars GROUP BY ticker, sector_name
""")

MERGE_TWINS_SQL = f"WITH {typed_cte()}, {_NEW_STOCK_SECTOR}, final AS ({FINAL_FACTS})," + """
stocks AS (
    SELECT ticker, sector_name FROM dim_stock LEFT JOIN dim_sector USING (sector_id)
    UNION ALL SELECT ticker, sector_name FROM new_stock_sector
),
sectors AS (
    SELECT sector_name, first_value(sector_name) OVER (
        PARTITION BY lower(trim(sector_name, ' ')) ORDER BY n DESC, sector_name) AS survivor
    FROM (SELECT sector_name, (SELECT count(*) FROM stocks s WHERE s.sector_name = a.sector_name) AS n
          FROM (SELECT sector_name FROM dim_sector UNION SELECT sector FROM raw_bars) a)
),
places AS (
    SELECT ticker, sector_name, first_value(ticker) OVER w AS survivor, first_value(sector_name) OVER w AS sector,
           row_number() OVER w AS place
    FROM (SELECT *, (SELECT count(*) FROM final f WHERE f.ticker = s.ticker) AS n FROM stocks s)
    WINDOW w AS (PARTITION BY lower(trim(ticker, ' ')) ORDER BY n DESC, ticker)
)
SELECT p.survivor AS ticker, c.survivor AS sector_name, f.date, f.open, f.high, f.low, f.close, f.volume
FROM final f JOIN places p ON p.ticker = f.ticker LEFT JOIN sectors c ON c.sector_name = p.sector
QUALIFY rank() OVER (PARTITION BY p.survivor, f.date ORDER BY p.place) = 1
"""

UPKEEP_SQL = {
    "merge_twins": MERGE_TWINS_SQL,
    "restate_prices": RESTATE_PRICES_SQL,
    "compact_warehouse": COMPACT_WAREHOUSE_SQL,
    "sector_history": SECTOR_HISTORY_SQL,
    "warehouse_audit": WAREHOUSE_AUDIT_SQL,
    "price_versions": PRICE_VERSIONS_SQL,
    "crossover_backtest": CROSSOVER_BACKTEST_SQL,
    "catch_up": CATCH_UP_SQL,
}
