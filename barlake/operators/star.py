"""The star join: bars with their ticker, company and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame

BAR_COLUMNS = ("date", "ticker", "company_name", "sector_name", "stock_id",
               "open", "high", "low", "close", "volume")


def star_join(fact: DataFrame, dim_stock: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Inner join of facts to stocks on stock_id and of stocks to sectors on sector_id.

    Bars of an unknown stock and stocks without a matching sector drop out; a
    key of 0 is an ordinary key.  The dimensions are joined first, so the fact
    side meets one (stock_id → ticker, company, sector) lookup.  No broadcast
    is forced: adaptive execution broadcasts the lookup when its measured size
    is under the threshold and keeps a shuffle join when it is not.
    """
    stocks = (dim_stock.where(dim_stock.sector_id.isNotNull())
              .join(dim_sector, "sector_id")
              .select("stock_id", "ticker", dim_stock.company.alias("company_name"),
                      "sector_name"))
    return fact.join(stocks, "stock_id").select(*BAR_COLUMNS)
