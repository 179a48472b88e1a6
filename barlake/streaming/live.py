"""Structured Streaming jobs: live returns, live volume spikes, feed monitoring and
the continuous warehouse load.

Sources are file streams: new Parquet files landing in a folder, picked by a
file-name pattern.  Bars may arrive in any order.  Row-count windows are not
available on streaming DataFrames, so each micro-batch of bars is stored, and
the indicator rows from each stock's earliest new date onward are computed
again with the batch windows over the stored bars.  They replace the older
rows, so a late bar corrects the rows that follow it.

Every job runs with `trigger(availableNow=True)` by default: it processes what
has landed and stops, and the checkpoint folder carries its progress to the
next run.  Pass a processing-time trigger to run continuously.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators.ingest import leading_day
from barlake.plans.indicator_store import IndicatorStore
from barlake.plans.warehouse import Load, Warehouse, facts_with_ticker
from barlake.session import new_work_dir
from barlake.sources.tables import FACT_PRICES, FEED_ROWS, RAW_BARS, read_table

# ---------------------------------------------------------------- sources


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet tables in `folder` whose names match `pattern`.

    A table is one file or a dataset folder of part files; new files of either
    kind are picked up as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(stream: DataFrame, handle, checkpoint: str, trigger=None) -> None:
    """Give each micro-batch of `stream` to `handle` until the trigger's work is done."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


# ---------------------------------------------------------------- live indicators

def run_live_indicators(spark: SparkSession, source: str, pattern: str, dim_stock: DataFrame,
                        dim_sector: DataFrame, work_dir: str, trigger=None) -> DataFrame:
    """Keep the indicators of arriving bars current in `work_dir`; returns the current table.

    A bar is stored once, however often it arrives; bars whose stock is not in
    `dim_stock` are left out.
    """
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    store = IndicatorStore(warehouse)

    def add(batch: DataFrame, batch_id: int) -> None:
        bars = batch.join(dim_stock.select("stock_id").distinct(), "stock_id", "left_semi")
        warehouse.add_bars(bars.withColumn("load_run", F.lit(batch_id)))
        store.update(dim_stock, dim_sector)

    _run(file_stream(spark, source, pattern, FACT_PRICES), add, f"{work_dir}/checkpoint", trigger)
    store.update(dim_stock, dim_sector)
    return store.current()


def run_indicator_feed(spark: SparkSession, source: str, pattern: str, company_names: DataFrame, work_dir: str,
                       base_dir: str | None = None, files_per_batch: int | None = None, trigger=None) -> DataFrame:
    """Load arriving raw-bars files and keep every bar's indicators current; returns the current table.

    The warehouse in `work_dir` starts from the stored tables of `base_dir`.
    Each micro-batch is loaded by the rules of the batch loader, then the rows
    that its bars create or change are replaced.  A micro-batch that is
    repeated after a stop is not loaded again, and indicators that the stop
    left behind are caught up.
    """
    warehouse = Warehouse(spark, f"{work_dir}/warehouse", base_dir=base_dir)
    store = IndicatorStore(warehouse)

    def update() -> None:
        done = warehouse.committed()
        store.update(warehouse.table("dim_stock", done), warehouse.table("dim_sector", done))

    def load(batch: DataFrame, batch_id: int) -> None:
        Load(warehouse, batch, company_names, source=f"micro-batch {batch_id}").run()
        update()

    _run(file_stream(spark, source, pattern, RAW_BARS, max_files=files_per_batch), load,
         f"{work_dir}/checkpoint", trigger)
    update()
    return store.current()


def live_daily_returns(current: DataFrame) -> DataFrame:
    return current.select("date", "ticker", "company_name", "sector_name", "close",
                          "prev_close_price", "daily_return_pct")


def live_volume_spikes(current: DataFrame) -> DataFrame:
    return (current.where(F.col("is_volume_spike"))
            .select("date", "ticker", "sector_name", "actual_volume", "avg_volume_20d",
                    "volume_ratio"))


# ---------------------------------------------------------------- feed monitoring

FEED_COUNT_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def run_feed_monitor(spark: SparkSession, source: str, pattern: str, universe: DataFrame,
                     work_dir: str, trigger=None) -> DataFrame:
    """Keep per-(run_date, ticker) counts and failure flags of landed rows current.

    A streaming aggregation (update mode) writes each micro-batch's changed
    counts with its batch id; the current status is the latest count of each
    key, laid over every (run_date seen, universe ticker).
    """
    feed = file_stream(spark, source, pattern, FEED_ROWS)
    counts = feed.groupBy("run_date", "ticker").agg(
        F.count("*").alias("n_rows"),
        F.max(leading_day(F.col("Date")).isNull()).alias("failed"))
    out = f"{work_dir}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    query = (counts.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    try:
        rows = spark.read.schema(FEED_COUNT_SCHEMA).parquet(out)
    except AnalysisException:
        rows = spark.createDataFrame([], FEED_COUNT_SCHEMA)
    latest = rows.groupBy("run_date", "ticker").agg(
        F.max_by(F.struct("n_rows", "failed"), "batch_id").alias("v"))
    latest = latest.select("run_date", "ticker", "v.n_rows", "v.failed")
    runs = latest.select("run_date").distinct()
    grid = F.broadcast(runs).crossJoin(universe.select("ticker"))
    status = (F.when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("failed"))
              .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return (grid.join(latest, ["run_date", "ticker"], "left")
            .select("run_date", "ticker", status.alias("status"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))


# ---------------------------------------------------------------- continuous load

def run_stream_load(spark: SparkSession, source: str, pattern: str, warehouse: Warehouse,
                    company_names: DataFrame, work_dir: str, files_per_batch: int | None = None,
                    trigger=None) -> DataFrame:
    """Append arriving raw-bars files to the warehouse, first write wins.

    Each micro-batch holds what has landed since the last one (at most
    `files_per_batch` files) and is loaded with the batch loader: dimensions
    first, then bars, then the commit record with the load report.  The rows
    of a run may be spread over files and micro-batches: bars are matched by
    their key, so none is lost, and a micro-batch repeated after a stop
    inserts nothing twice.  Returns the final bars of known stocks with their
    ticker.
    """
    raw = file_stream(spark, source, pattern, RAW_BARS, max_files=files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            Load(warehouse, batch, company_names, whole_runs=False).run()
        finally:
            batch.unpersist()

    _run(raw, load, f"{work_dir}/checkpoint", trigger)
    return facts_with_ticker(warehouse)


# ---------------------------------------------------------------- jobs over a table folder

def stream_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily returns over fact_prices files landing in `data_dir`."""
    current = run_live_indicators(spark, data_dir, "fact_prices*.parquet",
                                  read_table(spark, data_dir, "dim_stock"),
                                  read_table(spark, data_dir, "dim_sector"),
                                  new_work_dir(spark, "live-returns"))
    return live_daily_returns(current)


def stream_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live volume-spike alerts over fact_prices files landing in `data_dir`."""
    current = run_live_indicators(spark, data_dir, "fact_prices*.parquet",
                                  read_table(spark, data_dir, "dim_stock"),
                                  read_table(spark, data_dir, "dim_sector"),
                                  new_work_dir(spark, "live-spikes"))
    return live_volume_spikes(current)


def live_indicators(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every bar's indicators, kept current while raw_bars files land in `data_dir`.

    The stored tables of `data_dir` are the start.  `target` keeps the
    warehouse, the indicator rows and the stream's progress for the next call.
    """
    return run_indicator_feed(spark, data_dir, "raw_bars*.parquet", read_table(spark, data_dir, "company_names"),
                              target or new_work_dir(spark, "live-indicators"), base_dir=data_dir)


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed monitoring over feed_rows files landing in `data_dir`."""
    return run_feed_monitor(spark, data_dir, "feed_rows*.parquet",
                            read_table(spark, data_dir, "universe"),
                            new_work_dir(spark, "feed-monitor"))


def stream_load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous load of raw_bars files landing in `data_dir` into a warehouse
    built on the stored tables of `data_dir`."""
    work = new_work_dir(spark, "stream-load")
    wh = Warehouse(spark, f"{work}/warehouse", base_dir=data_dir)
    return run_stream_load(spark, data_dir, "raw_bars*.parquet", wh,
                           read_table(spark, data_dir, "company_names"), work)
