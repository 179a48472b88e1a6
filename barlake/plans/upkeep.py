"""Jobs that keep a warehouse current and sound: catching up, restated prices, compaction, audit, sector moves.

Those that write take a `target` folder, or make a new one below the session's
shared folder, and can be called again with the same one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import history as hist
from barlake.operators import load as ld
from barlake.operators import reports as rep
from barlake.operators.adjust import adjusted_history
from barlake.operators.indicators import PANEL_COLUMNS, indicator_panel
from barlake.operators.ingest import union_feeds
from barlake.operators.star import star_join
from barlake.operators.twins import merged_tables
from barlake.plans.dashboard import page_tables
from barlake.plans.loading import ingest_runs, write_reports
from barlake.plans.views import bars
from barlake.plans.warehouse import Load, Warehouse
from barlake.session import cut_lineage, new_work_dir
from barlake.sources.files import read_feed_folders, read_raw_bars_csv
from barlake.sources.tables import read_star, read_table


# ---------------------------------------------------------------- restated prices

def restate_prices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every raw_bars run, then correct the stored bars that later deliveries restated.

    A bar takes all its values from the last delivery in which no price is
    missing.  The correction becomes visible as a whole; a stop before that
    leaves the loaded values, and a second call changes nothing.  Returns the
    final bars of known stocks with is_restated, which tells whether a bar
    differs from what loading alone gives.
    """
    warehouse = Warehouse(spark, target or new_work_dir(spark, "restated"), base_dir=data_dir)
    raw = read_table(spark, data_dir, "raw_bars")
    Load(warehouse, raw, read_table(spark, data_dir, "company_names")).run()
    done = warehouse.committed()
    warehouse.restate(ld.restated_bars(raw, warehouse.table("dim_stock", done), warehouse.table("fact_prices", done)))
    return restated_report(warehouse)


def restated_report(warehouse: Warehouse) -> DataFrame:
    """Current bars of known stocks, with is_restated."""
    done = warehouse.committed()
    loaded = warehouse.table("fact_prices", [c for c in done if c.kind != "restate"])
    values = F.struct(*[F.col(c) for c in ld.BAR_VALUES])
    changed = (warehouse.restated_keys(done).select("stock_id", "date").distinct()
               .join(loaded.select("stock_id", "date", values.alias("loaded")).distinct(), ["stock_id", "date"]))
    same = F.col("loaded").isNull() | F.col("loaded").eqNullSafe(values)
    return (warehouse.table("fact_prices", done)
            .join(warehouse.table("dim_stock", done).select("stock_id", "ticker"), "stock_id")
            .join(changed, ["stock_id", "date"], "left")
            .select("ticker", "date", *ld.BAR_VALUES, (~same).alias("is_restated")))


# ---------------------------------------------------------------- compaction

def compact_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw_bars runs one at a time, then merge the many small files that this leaves.

    Returns figures of the rewritten bars per month, exact sums among them, to
    compare with those taken before.
    """
    warehouse = Warehouse(spark, target or new_work_dir(spark, "compacted"), base_dir=data_dir)
    Load(warehouse, read_table(spark, data_dir, "raw_bars"), read_table(spark, data_dir, "company_names")).run_each()
    warehouse.compact()
    return monthly_figures(warehouse.table("fact_prices"))


def monthly_figures(facts: DataFrame) -> DataFrame:
    """Rows, stocks, missing closes and exact sums of the stored bars per calendar month."""
    return facts.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_bars"), F.count_distinct("stock_id").alias("n_stocks"),
        F.count_if(F.col("close").isNull()).alias("n_without_close"),
        F.sum("close").cast("decimal(22,2)").alias("close_sum"),
        F.sum(F.col("volume").cast("decimal(20,0)")).cast("decimal(38,0)").alias("volume_sum"))


# ---------------------------------------------------------------- twins

def merge_twins(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every raw_bars run, then merge the stocks and sectors stored twice under nearly the same name.

    Names are the same without case and outer spaces.  Readers see all twins or
    none, and a second call changes nothing.  Returns the remaining bars with
    their stock's ticker and sector (NULL if it has none).
    """
    warehouse = Warehouse(spark, target or new_work_dir(spark, "merged"), base_dir=data_dir)
    Load(warehouse, read_table(spark, data_dir, "raw_bars"), read_table(spark, data_dir, "company_names")).run()
    done = warehouse.committed()
    merged = merged_tables(*[warehouse.table(name, done) for name in ("fact_prices", "dim_stock", "dim_sector")])
    if merged:
        warehouse.replace(merged)
        done = warehouse.committed()
    stocks = warehouse.table("dim_stock", done).join(warehouse.table("dim_sector", done), "sector_id", "left")
    return warehouse.table("fact_prices", done).join(stocks, "stock_id").select("ticker", "sector_name", "date", *ld.BAR_VALUES)


# ---------------------------------------------------------------- catching up

def catch_up(spark: SparkSession, data_dir: str, target: str | None = None,
             landed: str | None = None) -> DataFrame:
    """Bring one warehouse up to date from everything landed, and rebuild the page tables.

    First every raw_bars run is loaded, then every run of downloads is written
    as a raw-bars file and loaded.  Downloads come from feed_rows and, with
    `landed`, also from a folder that holds one folder per run and ticker;
    failed ones are left out.  `target` keeps the warehouse with its load log
    and table counts, the files, the feed status and the page tables.  A second
    call, also after a stop, loads only what is missing.

    Returns one row per stock with a bar: n_bars, last_date, first and last
    close and the total return.
    """
    work = target or new_work_dir(spark, "catch-up")
    warehouse = Warehouse(spark, f"{work}/warehouse", base_dir=data_dir)
    names = read_table(spark, data_dir, "company_names")
    Load(warehouse, read_table(spark, data_dir, "raw_bars"), names).run()
    feeds = [read_table(spark, data_dir, "feed_rows")]
    if landed:
        feeds.append(read_feed_folders(spark, landed))
    ingest_runs(union_feeds(feeds), read_table(spark, data_dir, "universe"), work)
    Load(warehouse, read_raw_bars_csv(spark, f"{work}/raw_bars"), names, source="feed_rows").run()
    write_reports(warehouse)

    done = warehouse.committed()
    joined = star_join(*[warehouse.table(name, done) for name in ("fact_prices", "dim_stock", "dim_sector")])
    write_pages(joined, f"{work}/pages", warehouse.version())
    counts = joined.groupBy("ticker", "sector_name").agg(F.count("*").alias("n_bars"), F.max("date").alias("last_date"))
    return counts.join(rep.total_return(joined), ["ticker", "sector_name"]).select(
        "ticker", "sector_name", "n_bars", "last_date", "first_close", "last_close", "total_return_pct")


def current_pages(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The warehouse version and folder of the newest complete set of page tables; None before the first."""
    try:
        row = spark.read.schema("version long, folder string").parquet(f"{path}/log.parquet").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (row.version, row.folder) if row else None


def write_pages(joined: DataFrame, path: str, version: int) -> None:
    """Write the tables behind the dashboard pages, unless this version of the warehouse has them.

    Each set gets a folder of its own, named in the log when it is complete.
    The indicators of all bars are worked out once; the other tables read them
    from where they were written.
    """
    spark = joined.sparkSession
    newest = current_pages(spark, path)
    if newest and newest[0] == version:
        return
    folder = uuid.uuid4().hex[:16]
    panel = f"{path}/{folder}/indicator_panel.parquet"
    indicator_panel(joined).select(*PANEL_COLUMNS).write.parquet(panel)
    for name, table in page_tables(joined, spark.read.parquet(panel)).items():
        table.write.parquet(f"{path}/{folder}/{name}.parquet")
    spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1) \
        .write.mode("append").parquet(f"{path}/log.parquet")


# ---------------------------------------------------------------- audit, sector moves, backtest

def warehouse_audit(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Broken keys, references and prices of the stored tables.

    The offending rows go to the folder `target`, or to a new one: one table for
    each of the three, with the rule as a further column.
    """
    facts, stocks, sectors = read_star(spark, data_dir)
    broken = cut_lineage(hist.broken_rules(facts, stocks, sectors))
    out = target or new_work_dir(spark, "audit")
    keyed = {"dim_sector": (sectors, ["sector_id"], broken.where("sector_id IS NOT NULL")),
             "dim_stock": (stocks, ["stock_id"], broken.where("stock_id IS NOT NULL AND date IS NULL")),
             "fact_prices": (facts, ["stock_id", "date"], broken.where("date IS NOT NULL"))}
    for name, (table, keys, rules) in keyed.items():
        table.join(rules.select("rule", *keys), keys).select("rule", *table.columns) \
            .write.mode("append").parquet(f"{out}/{name}.parquet")
    return broken


def sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sectors that each stock belonged to, and from which run on."""
    return hist.sector_history(read_table(spark, data_dir, "raw_bars"), read_table(spark, data_dir, "dim_stock"),
                               read_table(spark, data_dir, "dim_sector"))


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price reported for a bar, stored or delivered, with the runs between which it held."""
    return hist.price_versions(read_table(spark, data_dir, "raw_bars"), read_table(spark, data_dir, "dim_stock"),
                               read_table(spark, data_dir, "fact_prices"))


def adjust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock's bars at the price level of its last delivery, so that a split leaves no jump."""
    return adjusted_history(read_table(spark, data_dir, "raw_bars"), read_table(spark, data_dir, "dim_stock"),
                            read_table(spark, data_dir, "fact_prices"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding each stock while its 20-bar average is above its 50-bar one, against always holding it."""
    return hist.crossover_backtest(bars(spark, data_dir))
