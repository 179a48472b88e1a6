"""Ingest: landed provider downloads to per-run raw-bars batches.

A download is the set of rows landed for one (run_date, ticker).  The provider
names its columns Date/Open/High/Low/Close/Volume and may add more; the job
keeps the known ones under lower-case names, tags each row with the
universe's sector, drops failed downloads whole, keeps the trailing 730 days
before the run, cuts the day out of the Date text and rounds prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import half_even_double

PROVIDER_COLUMNS = {"Date": "date_text", "Open": "open", "High": "high", "Low": "low",
                    "Close": "close", "Volume": "volume"}
PRICE_COLUMNS = ("open", "high", "low", "close")
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_day(text: Column) -> Column:
    """The date of an exact yyyy-MM-dd calendar day; NULL for anything else."""
    return F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def leading_day(text: Column) -> Column:
    """The day in the first ten characters (time and offset ignored, never shifted)."""
    return iso_day(F.substring(text, 1, 10))


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def normalize_columns(feed: DataFrame) -> DataFrame:
    """Provider column names to the job's names; unknown columns are dropped.

    A missing known column is filled with NULL, so feeds of different shape
    line up by name.
    """
    present = set(feed.columns)
    cols = [F.col("run_date"), F.col("ticker")]
    for src, dst in PROVIDER_COLUMNS.items():
        kind = "string" if src == "Date" else "double"
        cols.append((F.col(src) if src in present else F.lit(None)).cast(kind).alias(dst))
    return feed.select(*cols)


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Concatenate feeds by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def trailing_window(rows: DataFrame, as_of, days: int = 730, date_col: str = "date") -> DataFrame:
    """Keep as_of − days ≤ date < as_of; `as_of` is a date, a column name or a Column.

    The end is exclusive.  With a literal as_of the filter reaches the scan.
    """
    end = F.col(as_of) if isinstance(as_of, str) else (as_of if isinstance(as_of, Column)
                                                         else F.lit(as_of))
    day = F.col(date_col)
    return rows.where((day >= F.date_sub(end, days)) & (day < end))


def clean_bars(rows: DataFrame) -> DataFrame:
    """Cut date_text to its day and round the four prices to 2 places (ties to even).

    NaN prices and volumes become NULL; the volume is otherwise kept as given.
    """
    out = rows.withColumn("date", leading_day(F.col("date_text")))
    prices = {c: half_even_double(nan_to_null(F.col(c)), 2) for c in PRICE_COLUMNS}
    prices["volume"] = nan_to_null(F.col("volume"))
    return out.withColumns(prices)


def feed_scan(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed rows of requested tickers only, renamed, tagged with the universe sector.

    Tickers compare exactly; repeated rows stay; NaN values are kept.
    """
    rows = normalize_columns(feed)
    tagged = rows.join(universe.select("ticker", "sector"), "ticker")
    return tagged.select("run_date", "ticker", "sector", "date_text", "open", "high", "low",
                         "close", "volume")


def failed_downloads(scanned: DataFrame) -> DataFrame:
    """(run_date, ticker) of every download holding a row without a valid leading day.

    A grouped aggregate that combines map-side, so repeated copies of one
    download are pre-aggregated before the shuffle.
    """
    bad = leading_day(F.col("date_text")).isNull()
    return (scanned.groupBy("run_date", "ticker").agg(F.max(bad).alias("failed"))
            .where(F.col("failed")).select("run_date", "ticker"))


def feed_status(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """(run_date, universe ticker) → status ok / empty / failed and its row count.

    Every run_date present in the feed is reported for every universe ticker.
    The counts are a grouped aggregate; the grid of runs × universe tickers is
    the output itself, built from the distinct run dates (one per day, so
    that side is small and broadcast) and the universe.
    """
    scanned = feed_scan(feed, universe)
    counts = scanned.groupBy("run_date", "ticker").agg(
        F.count("*").alias("n_rows"),
        F.max(leading_day(F.col("date_text")).isNull()).alias("failed"))
    runs = feed.select("run_date").distinct()
    grid = F.broadcast(runs).crossJoin(universe.select("ticker"))
    status = (F.when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("failed"))
              .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return (grid.join(counts, ["run_date", "ticker"], "left")
            .select("run_date", "ticker", status.alias("status"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))


def ingest_feeds(feed: DataFrame, universe: DataFrame, days: int = 730) -> DataFrame:
    """Each run's raw-bars batch: run_date, date, ticker, sector, open…close, volume.

    Failed downloads are left out whole (a left-anti join against the failed
    set, which adaptive execution broadcasts when small) and the rest of the
    run goes on.  The
    day comes from the first ten characters of Date; rows outside
    run_date − days ≤ date < run_date are dropped.  Prices are rounded to 2
    places with ties to even on the double; NaN becomes NULL; volume is kept
    as given, NaN becoming NULL.
    """
    scanned = feed_scan(feed, universe)
    rows = scanned.join(failed_downloads(scanned), ["run_date", "ticker"], "left_anti")
    rows = trailing_window(clean_bars(rows), "run_date", days)
    return rows.select("run_date", "date", "ticker", "sector", *PRICE_COLUMNS, "volume")


def ingest_summary(batch: DataFrame) -> DataFrame:
    """Per run: rows (repeats included), distinct tickers and the date range."""
    return batch.groupBy("run_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ticker").alias("n_stocks"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"))
