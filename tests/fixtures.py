"""Small star-schema tables built inside the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from barlake.sources.tables import DIM_SECTOR, DIM_STOCK, FACT_PRICES, RAW_BARS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def star(spark, bars, stocks=None, sectors=None):
    """(fact, dim_stock, dim_sector) from bars given as (ticker, date, close, volume).

    Tickers get stock ids in order of first appearance; all share sector 'Tech'
    unless `stocks` maps ticker → sector name.
    """
    stocks = stocks or {}
    tickers = list(dict.fromkeys(b[0] for b in bars))
    names = list(dict.fromkeys([stocks.get(t, "Tech") for t in tickers]))
    sector_rows = sectors or [(i, n) for i, n in enumerate(names)]
    sid = {n: i for i, n in sector_rows}
    stock_rows = [(i, t, f"{t} Corp", sid[stocks.get(t, "Tech")]) for i, t in enumerate(tickers)]
    key = {t: i for i, t, _, _ in stock_rows}
    fact_rows = [(key[t], d(day), money(c), money(c), money(c), money(c), v)
                 for t, day, c, v in bars]
    return (spark.createDataFrame(fact_rows, FACT_PRICES),
            spark.createDataFrame(stock_rows, DIM_STOCK),
            spark.createDataFrame(sector_rows, DIM_SECTOR))


def raw_rows(spark, rows):
    """raw_bars rows given as (run_date, line_no, date, ticker, sector, price, volume)."""
    out = [(d(r), n, day, t, s, p, p, p, p, v) for r, n, day, t, s, p, v in rows]
    return spark.createDataFrame(out, RAW_BARS)


def write_tables(folder: str, **tables) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
