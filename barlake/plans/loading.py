"""Jobs of the ingest and load side: landed feeds → raw-bars files → warehouse.

Jobs that write take their output location from the session's shared folder
(`spark.checkpoint.dir`), each run in a fresh subfolder, and read the stored
warehouse of `data_dir` as the read-only base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators import ingest as ig
from barlake.operators import load as ld
from barlake.operators.star import star_join
from barlake.plans.warehouse import Load, Warehouse, facts_with_ticker, load_runs
from barlake.plans.warehouse import table_counts as warehouse_counts
from barlake.session import new_work_dir
from barlake.sources.files import read_raw_bars_csv, write_raw_bars_csv
from barlake.sources.tables import read_table


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "raw_bars")


def _names(spark, data_dir):
    return read_table(spark, data_dir, "company_names")


# ---------------------------------------------------------------- ingest

def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.feed_scan(read_table(spark, data_dir, "feed_rows"),
                        read_table(spark, data_dir, "universe"))


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.feed_status(read_table(spark, data_dir, "feed_rows"),
                          read_table(spark, data_dir, "universe"))


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's raw-bars batch as one DataFrame (no files written)."""
    return ig.ingest_feeds(read_table(spark, data_dir, "feed_rows"),
                           read_table(spark, data_dir, "universe"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.ingest_summary(ingest_batches(spark, data_dir))


def ingest_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's raw-bars CSV file, with its feed status and summary, and
    return the rows as read back from the files.

    Files go to `out_dir`/raw_bars/run_date=…/, the feed status to
    `out_dir`/feed_status and the summary to `out_dir`/ingest_summary.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest")
    ingest_runs(read_table(spark, data_dir, "feed_rows"), read_table(spark, data_dir, "universe"), out_dir)
    files = read_raw_bars_csv(spark, f"{out_dir}/raw_bars")
    return files.select("run_date", F.to_date("date").alias("date"), "ticker", "sector",
                        "open", "high", "low", "close", "volume")


def ingest_runs(feed: DataFrame, universe: DataFrame, out_dir: str) -> None:
    """Write the raw-bars file, feed status and summary of every run of `feed`."""
    batch = ig.ingest_feeds(feed, universe)
    write_raw_bars_csv(batch, f"{out_dir}/raw_bars")
    (ig.feed_status(feed, universe).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date")
     .parquet(f"{out_dir}/feed_status"))
    (ig.ingest_summary(batch).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date")
     .parquet(f"{out_dir}/ingest_summary"))


# ---------------------------------------------------------------- batch checks

def type_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.type_fact_rows(_raw(spark, data_dir))


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.company_lookup(_raw(spark, data_dir), _names(spark, data_dir))


def distinct_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.distinct_dimensions(_raw(spark, data_dir))


def resolve_stock_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.resolve_stock_keys(_raw(spark, data_dir), read_table(spark, data_dir, "dim_stock"))


def _load(spark: SparkSession, data_dir: str, target: str | None, label: str) -> Load:
    """A load of every raw_bars run into the warehouse at `target`, or into a new one."""
    return Load(Warehouse(spark, target or new_work_dir(spark, label), base_dir=data_dir),
                _raw(spark, data_dir), _names(spark, data_dir))


def seed_sectors(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every sector name of raw_bars that dim_sector lacks; returns the table with is_new.

    With the same `target` a second call appends nothing.
    """
    load = _load(spark, data_dir, target, "seeds")
    load.seed_sectors()
    load.commit_seeds()
    added = load.warehouse.batches("dim_sector", [load.attempt])
    return (load.dim_sector.select("sector_name", "sector_id", F.lit(False).alias("is_new"))
            .unionByName(added.select("sector_name", "sector_id", F.lit(True).alias("is_new"))))


def seed_stocks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every new ticker of raw_bars to dim_stock (and its sector, if new).

    Returns the table with sector names and is_new.  With the same `target` a
    second call appends nothing.
    """
    load = _load(spark, data_dir, target, "seeds")
    load.seed_dimensions()
    load.commit_seeds()
    added = load.warehouse.batches("dim_stock", [load.attempt]).select(*load.dim_stock.columns)
    stocks = (load.dim_stock.withColumn("is_new", F.lit(False))
              .unionByName(added.withColumn("is_new", F.lit(True))))
    return stocks.join(load.warehouse.table("dim_sector"), "sector_id", "left").select(
        "ticker", "stock_id", "company", "sector_name", "is_new")


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load of every raw_bars run inserts, with the winning run and line."""
    return _load(spark, data_dir, None, "offers").new_rows().select("ticker", "bar_date", "run_date", "line_no", "open", "high",
                                  "low", "close", "volume")


# ---------------------------------------------------------------- warehouse load

def write_reports(warehouse: Warehouse) -> None:
    """Keep the current table counts beside the warehouse's load log."""
    warehouse_counts(warehouse).write.mode("overwrite").parquet(f"{warehouse.root}/table_counts")


def load_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every raw_bars run not loaded yet on top of the stored tables.

    The new rows, the load log and `table_counts` go to the folder `target`, or
    to a new one.  Returns the final bars of known stocks with their ticker.
    """
    load = _load(spark, data_dir, target, "warehouse")
    load.run()
    write_reports(load.warehouse)
    return facts_with_ticker(load.warehouse)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded run: rows read, rejected, offered, inserted and skipped."""
    return _load(spark, data_dir, None, "warehouse").run()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three warehouse tables after loading every raw_bars run."""
    load = _load(spark, data_dir, None, "warehouse")
    load.run()
    return warehouse_counts(load.warehouse)


def resume_load(warehouse: Warehouse, raw: DataFrame, company_names: DataFrame) -> DataFrame:
    """Restart a load on the same inputs and whatever a stopped attempt left.

    Committed runs are skipped; an uncommitted attempt is invisible and its
    runs are loaded again from the committed state.  Returns the final bars.
    """
    load_runs(warehouse, raw, company_names)
    return facts_with_ticker(warehouse)


#: Earlier bars that the longest indicator window (50 bars) reaches back to.
EARLIER_BARS = 49


def incremental_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """After loading raw_bars, the indicator rows the inserted bars create or change.

    For each stock with inserted bars, d0 is its earliest inserted date; the
    result is that stock's indicator rows dated on or after d0, equal to a
    full recomputation.
    """
    load = _load(spark, data_dir, None, "warehouse")
    load.run()
    wh = load.warehouse
    return changed_indicators(wh.table("fact_prices"), wh.batches("fact_prices", [load.attempt]),
                              wh.table("dim_stock"), wh.table("dim_sector"))


def changed_indicators(facts: DataFrame, inserted: DataFrame, dim_stock: DataFrame,
                       dim_sector: DataFrame, keys=()) -> DataFrame:
    """Indicator rows of each stock from its first inserted bar on, led by the columns `keys`.

    Only the bars from that date on and the few before it that a window can
    reach enter the indicator windows; each task drops older bars before they
    are shuffled.
    """
    d0 = inserted.groupBy("stock_id").agg(F.min("date").alias("d0"))
    bars = facts.join(d0, "stock_id")
    newest = Window.partitionBy("stock_id").orderBy(F.desc("date"))
    earlier = (bars.where("date < d0").withColumn("_back", F.row_number().over(newest))
               .where(F.col("_back") <= EARLIER_BARS).drop("_back"))
    needed = bars.where("date >= d0").unionByName(earlier).drop("d0")
    panel = ind.indicator_panel(star_join(needed, dim_stock, dim_sector))
    return (panel.join(d0, "stock_id").where(F.col("date") >= F.col("d0"))
            .select(*keys, *ind.PANEL_COLUMNS))


def daily_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The scheduled job: ingest every feed run into its raw-bars file, then load the
    files into the warehouse, runs in date order, first write wins.

    Files and warehouse go to the folder `target`, or to a new one.  Running it
    again on the same `target`, also after a stop, inserts nothing twice: runs
    loaded before are skipped.  Returns the final bars of known stocks with
    their ticker.
    """
    work = target or new_work_dir(spark, "refresh")
    ingest_feeds(spark, data_dir, out_dir=work)
    raw = read_raw_bars_csv(spark, f"{work}/raw_bars")
    wh = Warehouse(spark, f"{work}/warehouse", base_dir=data_dir)
    load_runs(wh, raw, _names(spark, data_dir))
    write_reports(wh)
    return facts_with_ticker(wh)
