"""Reference SQL (DuckDB) for the jobs that judge figures by later prices."""

from __future__ import annotations

from barlake.plans.views_sql import PANEL_CTE, STAR_BARS_CTE

SPIKE_OUTCOMES_SQL = f"WITH {PANEL_CTE}," + """
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM panel),
outcomes AS (
    SELECT a.sector_name, h.horizon, a.is_volume_spike, (b.close - a.close) / a.close * 100 AS pct
    FROM numbered a CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
    JOIN numbered b ON b.ticker = a.ticker AND b.place = a.place + h.horizon
    WHERE a.close <> 0 AND b.close IS NOT NULL
)
SELECT sector_name, horizon, is_volume_spike, count(*) AS n, avg(pct) AS mean_pct, stddev_samp(pct) AS stddev_pct,
       avg((pct > 0)::INTEGER) AS share_up
FROM outcomes GROUP BY ALL
"""

LEADER_BACKTEST_SQL = f"WITH {STAR_BARS_CTE}," + """
usable AS (SELECT ticker, date, close::DOUBLE AS close FROM bars WHERE close > 0),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM usable
),
prices AS (
    SELECT month, ticker, arg_max(close, date) FILTER (date < month + INTERVAL 1 MONTH) AS at_end,
           arg_max(close, date) FILTER (date < month) AS at_start,
           arg_max(close, date) FILTER (date < month - INTERVAL 6 MONTH) AS before,
           max(date) FILTER (date < month) AS last_date
    FROM months CROSS JOIN usable GROUP BY month, ticker
),
ranked AS (
    SELECT month, at_end / at_start AS growth, count(*) OVER (PARTITION BY month) AS n,
           row_number() OVER (PARTITION BY month ORDER BY at_start / before DESC, ticker) AS place
    FROM prices WHERE before IS NOT NULL AND last_date >= month - INTERVAL 1 MONTH
),
means AS (
    SELECT month, count(*) AS n_candidates, count(*) FILTER (place <= ceil(n / 10)) AS n_leaders,
           avg(growth) FILTER (place <= ceil(n / 10)) AS leaders_growth, avg(growth) AS all_growth
    FROM ranked GROUP BY month
)
SELECT *, product(leaders_growth) OVER (ORDER BY month) AS leaders_value,
       product(all_growth) OVER (ORDER BY month) AS all_value
FROM means
"""

RESEARCH_SQL = {"spike_outcomes": SPIKE_OUTCOMES_SQL, "leader_backtest": LEADER_BACKTEST_SQL}
