"""File sinks and scans: per-run raw-bars CSV files and landed provider folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_CSV_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("run_date", T.DateType()),
])


def write_raw_bars_csv(batch: DataFrame, path: str) -> None:
    """Write each run's rows as one CSV file with a header under `path`/run_date=…/.

    A run's earlier file is replaced (dynamic partition overwrite), and a run
    with no rows writes nothing, so its existing file is left untouched.
    line_no numbers rows in file order (increasing, with gaps).  Each run is
    written by one task, which is what one file per run requires; a run is one
    day of bars plus the full history of newly listed stocks.
    """
    out = (batch.repartition("run_date")
           .withColumn("line_no", F.monotonically_increasing_id())
           .select("run_date", "line_no", F.date_format("date", "yyyy-MM-dd").alias("date"),
                   "ticker", "sector", "open", "high", "low", "close", "volume"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("header", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).partitionBy("run_date").csv(path))


def read_raw_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-run raw-bars CSV files back with a declared schema.

    Leading and trailing spaces of text fields are kept as written.
    """
    df = (spark.read.schema(RAW_CSV_SCHEMA).option("header", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "PERMISSIVE").csv(path))
    return df.select("run_date", "line_no", "date", "ticker", "sector", "open", "high", "low",
                     "close", "volume")


def read_feed_folders(spark: SparkSession, path: str) -> DataFrame:
    """Landed provider files laid out as `path`/run_date=…/ticker=…/*.parquet.

    Partition discovery supplies run_date and ticker; files of different shape
    are merged by column name.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.withColumn("run_date", F.col("run_date").cast("date"))
