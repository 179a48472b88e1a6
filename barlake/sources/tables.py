"""Schemas and readers for the warehouse tables and the raw inputs.

Tables live in one folder as `<folder>/<name>.parquet`, either a single file or
a directory dataset.  Every reader selects the declared columns by name, so
Parquet column pruning applies and extra columns (such as a load-batch
partition column) never leak into results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)

DIM_SECTOR = T.StructType([
    T.StructField("sector_id", T.LongType()),
    T.StructField("sector_name", T.StringType()),
])

DIM_STOCK = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector_id", T.LongType()),
])

FACT_PRICES = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
])

RAW_BARS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

FEED_ROWS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
])

UNIVERSE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
])

COMPANY_NAMES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company", T.StringType()),
])

SCHEMAS = {
    "dim_sector": DIM_SECTOR,
    "dim_stock": DIM_STOCK,
    "fact_prices": FACT_PRICES,
    "raw_bars": RAW_BARS,
    "feed_rows": FEED_ROWS,
    "universe": UNIVERSE,
    "company_names": COMPANY_NAMES,
}

WAREHOUSE_TABLES = ("dim_sector", "dim_stock", "fact_prices")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of `folder`, keeping exactly its declared columns."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact_prices, dim_stock, dim_sector) of a stored warehouse folder."""
    return (read_table(spark, folder, "fact_prices"),
            read_table(spark, folder, "dim_stock"),
            read_table(spark, folder, "dim_sector"))
