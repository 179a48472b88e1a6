"""Publish the warehouse and its five analytical views to Spark SQL users.

The tables are registered as SQL temporary views over their Parquet paths and
the analytical views as SQL text over those names.  Spark keeps the text of a
SQL temporary view and resolves it again on every read, so each view reflects
the files as they are when it is queried, not when it was registered.

The view bodies use the same exact arithmetic as the DataFrame operators
(integer cents, half-away-from-zero rounding), and tests hold the two equal.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.tables import SCHEMAS, table_path

# round(n / d) half away from zero, divided by scale; n and d are integers
_RATIO = ("CASE WHEN ({d}) <> 0 THEN CAST(CASE WHEN (({n}) < 0) <> (({d}) < 0) "
          "THEN -((2 * abs({n}) + abs({d})) div (2 * abs({d}))) "
          "ELSE (2 * abs({n}) + abs({d})) div (2 * abs({d})) END AS DOUBLE) / {scale} END")


def _ratio(n: str, d: str, scale: int) -> str:
    return _RATIO.format(n=n, d=d, scale=float(scale))


_W = "PARTITION BY stock_id, ticker ORDER BY date"

# Prices are decimal(12,2): cents stay below 10^12, so window sums of cents and
# (c - pc) * 10^6 fit a bigint.  Volumes above 10^15 take 38-digit decimals.
_PANEL = f"""
WITH bars AS (
    SELECT f.date, s.ticker, s.company AS company_name, sec.sector_name, f.stock_id,
           f.open, f.high, f.low, f.close, f.volume,
           CAST(f.close * 100 AS BIGINT) AS c
    FROM fact_prices f
    JOIN dim_stock s ON f.stock_id = s.stock_id
    JOIN dim_sector sec ON s.sector_id = sec.sector_id
),
lagged AS (
    SELECT *, lag(close) OVER ({_W}) AS prev_close, lag(c) OVER ({_W}) AS pc FROM bars
),
win AS (
    SELECT *,
           try_divide((close - prev_close) * 100, prev_close) AS r,
           sum(c) OVER w20 AS s20, count(c) OVER w20 AS n20,
           sum(c) OVER w50 AS s50, count(c) OVER w50 AS n50,
           sum(volume) OVER w20 AS sv, count(volume) OVER w20 AS nv
    FROM lagged
    WINDOW w20 AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
panel AS (
    SELECT date, ticker, company_name, sector_name, stock_id, close, high, low, volume, r,
           {_ratio("s20", "n20", 100)} AS ma_20,
           {_ratio("s50", "n50", 100)} AS ma_50,
           CAST(prev_close AS DOUBLE) AS prev_close_price,
           {_ratio("(c - pc) * 1000000", "pc", 10000)} AS daily_return_pct,
           round(stddev_samp(CASE WHEN pc <> 0 THEN CAST(c - pc AS DOUBLE) * 100 / pc END)
                 OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 4) AS volatility_30d,
           CAST({_ratio("sv", "nv", 1)} AS BIGINT) AS avg_volume_20d,
           CASE WHEN volume <= 1000000000000000
                THEN {_ratio("volume * nv * 100", "sv", 100)}
                ELSE {_ratio("CAST(volume AS DECIMAL(38,0)) * nv * 100",
                             "CAST(sv AS DECIMAL(38,0))", 100)} END AS volume_ratio,
           coalesce(sv > 0 AND CASE WHEN volume <= 1000000000000000 THEN volume * nv > sv * 2
                                    ELSE CAST(volume AS DECIMAL(38,0)) * nv
                                         > CAST(sv AS DECIMAL(38,0)) * 2 END,
                    false) AS is_volume_spike
    FROM win
)
"""

VIEW_SQL = {
    "vw_moving_averages": _PANEL + """
SELECT date, ticker, company_name, sector_name, CAST(close AS DOUBLE) AS close, ma_20, ma_50
FROM panel""",
    "vw_daily_returns": _PANEL + """
SELECT date, ticker, company_name, sector_name, CAST(close AS DOUBLE) AS close,
       prev_close_price, daily_return_pct
FROM panel""",
    "vw_volatility": _PANEL + """
SELECT date, ticker, company_name, sector_name, volatility_30d FROM panel""",
    "vw_volume_anomaly": _PANEL + """
SELECT date, ticker, company_name, sector_name, volume AS actual_volume, avg_volume_20d,
       volume_ratio, is_volume_spike, CAST(close AS DOUBLE) AS close,
       CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low
FROM panel""",
    "vw_sector_performance": _PANEL + f"""
SELECT date, sector_name, count(DISTINCT stock_id) AS stock_count,
       {_ratio("CAST(sum(r) * 1000000000000000 AS DECIMAL(38,0))",
               "CAST(count(r) AS DECIMAL(38,0)) * 100000000000", 10000)} AS avg_daily_return_pct,
       {_ratio("CAST(sum(close) * 100 AS DECIMAL(38,0))", "count(close)", 100)} AS avg_close
FROM panel
GROUP BY date, sector_name""",
}

VIEW_QUERIES = {
    "vw_moving_averages": "moving_averages",
    "vw_daily_returns": "daily_returns",
    "vw_volatility": "rolling_volatility",
    "vw_volume_anomaly": "volume_anomaly",
    "vw_sector_performance": "sector_performance",
}


def register_tables(spark: SparkSession, data_dir: str, names=("fact_prices", "dim_stock",
                                                             "dim_sector")) -> None:
    """Register each table of `data_dir` as a SQL temporary view under its own name."""
    for name in names:
        cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in SCHEMAS[name].fields)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS "
                  f"SELECT {cols} FROM parquet.`{table_path(data_dir, name)}`")


def register_views(spark: SparkSession) -> None:
    """Register the five analytical views over the registered table names."""
    for name, body in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the five views; returns (view_name, n_rows) per view."""
    register_tables(spark, data_dir)
    register_views(spark)
    parts = [spark.table(v).agg(F.count("*").alias("n_rows"))
             .select(F.lit(v).alias("view_name"), "n_rows") for v in VIEW_SQL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_query(spark: SparkSession, sql: str, args=None) -> DataFrame:
    """Run caller-supplied SQL with bound parameters (`:name` with a dict, `?` with a list).

    Values are bound by Spark, never pasted into the text.
    """
    return spark.sql(sql, args=args)


SAMPLE_QUERY = """
SELECT m.date, m.ticker, m.close, m.ma_20, m.ma_50, r.daily_return_pct, v.volatility_30d
FROM vw_moving_averages m
JOIN vw_daily_returns r ON m.ticker = r.ticker AND m.date = r.date
JOIN vw_volatility v ON m.ticker = v.ticker AND m.date = v.date
WHERE m.ticker = :ticker AND m.date >= :since
"""


def param_query(spark: SparkSession, data_dir: str, ticker: str = "AAAAA.XQ",
                since: str = "2024-01-01") -> DataFrame:
    """The stock page's joined series through the published views, with bound parameters."""
    register_tables(spark, data_dir)
    register_views(spark)
    return run_query(spark, SAMPLE_QUERY,
                     {"ticker": ticker, "since": datetime.date.fromisoformat(since)})
