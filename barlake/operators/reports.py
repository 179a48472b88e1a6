"""Report aggregates behind the overview, stock and anomaly pages.

Every aggregate here is a groupBy with map-side partial aggregation, or a
global aggregate to one row; none gathers a group's rows into one task.
Orderings that a page shows are published as an explicit rank_no column, and
only top-k reports keep a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import (half_even_double, int_div, mean_rounded,
                                      round_ratio_long, weekdays_between)
from barlake.session import cut_lineage


def rank_by(df: DataFrame, *order) -> DataFrame:
    """Add rank_no, the 1-based position in `order` (fully tie-broken by the caller).

    The sort is distributed (a range-partitioned sort), and positions are
    numbered from per-partition counts, so no single task holds all rows.
    """
    return with_position(df, list(order), "rank_no")


def with_position(df: DataFrame, order: list, name: str) -> DataFrame:
    """Global 1-based row position under `order` without a single-partition window.

    The sort is range-partitioned and monotonically_increasing_id numbers each
    sorted partition in order (partition index in the upper bits).  That
    numbered result is checkpointed to the shared checkpoint folder once, so
    the per-partition counts (one row per partition) and the final join read
    the same rows instead of recomputing the upstream plan; a broadcast of the
    prefix offsets then turns local numbers into global positions.
    """
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ids = (ids.withColumn("_part", F.shiftrightunsigned("_id", 33))
           .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), 33) + 1))
    ids = cut_lineage(ids)
    counts = ids.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ids.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_id", "_part", "_local", "_off"))


# ---------------------------------------------------------------- overview page

def market_kpis(bars: DataFrame) -> DataFrame:
    """Stocks, sectors and date range present in the joined bars; one row.

    Distinct values are counted over one row per stock, not over the bars.
    """
    stocks = bars.groupBy("ticker", "sector_name").agg(F.min("date").alias("first"),
                                                       F.max("date").alias("last"))
    agg = stocks.agg(F.count_distinct("ticker").alias("n_stocks"),
                     F.count_distinct("sector_name").alias("n_sectors"),
                     F.min("first").alias("min_date"), F.max("last").alias("max_date"))
    label = F.concat_ws(" → ", F.date_format("min_date", "yyyy-MM-dd"),
                        F.date_format("max_date", "yyyy-MM-dd"))
    return agg.withColumn("date_range",
                          F.when(F.col("min_date").isNotNull(), label))


def total_return(bars: DataFrame) -> DataFrame:
    """First close, last close and whole-period percent return of each stock.

    NULL closes have no say, so each stock starts from its first non-NULL
    close; one whose closes are all NULL keeps NULLs.  One aggregate over one
    read of the bars, combined before the shuffle.
    """
    priced = F.when(F.col("close").isNotNull(), F.col("date"))
    closes = bars.groupBy("ticker", "sector_name").agg(
        F.min_by("close", priced).alias("first_close"),
        F.max_by("close", priced).alias("last_close"))
    pct = F.try_divide((F.col("last_close") - F.col("first_close")) * F.lit(100),
                       F.col("first_close")).cast("double")
    return closes.select("ticker", "sector_name",
                         F.col("first_close").cast("double").alias("first_close"),
                         F.col("last_close").cast("double").alias("last_close"),
                         pct.alias("total_return_pct"))


def sector_avg_return(totals: DataFrame) -> DataFrame:
    """Equal-weighted mean of the stocks' unrounded total returns per sector.

    label is the mean rounded to one place (ties to even on the double) with a
    percent sign; rank_no puts the best first, NULLs last, ties by sector.
    """
    agg = totals.groupBy("sector_name").agg(F.avg("total_return_pct").alias("avg_return_pct"))
    label = F.format_string("%.1f%%", half_even_double(F.col("avg_return_pct"), 1))
    agg = agg.withColumn("label", F.when(F.col("avg_return_pct").isNotNull(), label))
    return rank_by(agg, F.desc_nulls_last("avg_return_pct"), F.asc("sector_name"))


def stock_summary(totals: DataFrame) -> DataFrame:
    """Leaderboard: prices and return rounded to 2 places (ties to even), best first."""
    rounded = totals.select(
        "ticker", "sector_name",
        half_even_double(F.col("first_close"), 2).alias("first_close"),
        half_even_double(F.col("last_close"), 2).alias("last_close"),
        half_even_double(F.col("total_return_pct"), 2).alias("total_return_pct"))
    return rank_by(rounded, F.desc_nulls_last("total_return_pct"), F.asc("ticker"))


# ---------------------------------------------------------------- stock page

def stock_options(dim_stock: DataFrame) -> DataFrame:
    """Every stored stock with a 'ticker — company' label, ranked by ticker."""
    labelled = dim_stock.select(
        "ticker", "company",
        F.concat(F.col("ticker"), F.lit(" — "), F.col("company")).alias("label"))
    return rank_by(labelled, F.asc("ticker"))


def return_histogram(returns: DataFrame, bins: int = 60, key: str = "ticker",
                     series_keys=("stock_id", "ticker")) -> DataFrame:
    """Per `key`, counts of the rounded daily returns in `bins` equal-width bins.

    lo and hi are the key's minimum and maximum; x goes to bin
    min(bins, floor((x − lo) / w) + 1) with w = (hi − lo) / bins, computed on
    exact 4-place integers, so the last bin is closed; every value is in bin 1
    when lo = hi.  lo and hi come from a whole-partition window on the same
    key, so the bin assignment needs no join; the counts combine map-side.
    """
    keys = list(dict.fromkeys([*series_keys, key]))
    x = returns.where(F.col("daily_return_pct").isNotNull()).select(
        *keys, F.col("daily_return_pct").cast("decimal(30,4)").alias("x"))
    whole = Window.partitionBy(*series_keys)
    x = x.withColumn("lo", F.min("x").over(whole)).withColumn("hi", F.max("x").over(whole))

    def units(c):
        return (c * F.lit(10000)).cast("decimal(38,0)")

    span = units(F.col("hi")) - units(F.col("lo"))
    raw_bin = int_div((units(F.col("x")) - units(F.col("lo"))) * F.lit(bins), span) + F.lit(1)
    b = F.when(span == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = x.withColumn("bin", b).groupBy(key, "bin", "lo", "hi").agg(F.count("*").alias("n"))
    lo, hi = F.col("lo").cast("double"), F.col("hi").cast("double")
    w = (hi - lo) / F.lit(float(bins))
    return counted.select(
        key, "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
        (lo + F.col("bin") * w).alias("bin_hi"),
        "n")


QUANTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)


def return_quantiles(returns: DataFrame, key: str = "ticker", accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each key's unrounded returns, plus the exact count.

    percentile_approx keeps a mergeable sketch per group, so a hot key is
    summarised map-side; `accuracy` 10000 bounds the rank error at n / 10000.
    """
    r = returns.where(F.col("r").isNotNull()).select(key, F.col("r").cast("double").alias("r"))
    agg = r.groupBy(key).agg(
        F.count("r").alias("n"),
        F.percentile_approx("r", list(QUANTILES), accuracy).alias("q"))
    names = [f"p{int(round(q * 100)):02d}" for q in QUANTILES]
    return agg.select(key, "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


# ---------------------------------------------------------------- risk

def stock_drawdown(bars: DataFrame, keys=("stock_id", "ticker")) -> DataFrame:
    """Each stock's maximum drawdown: the deepest fall of its close below the running peak.

    dd = (close − running peak) / running peak × 100 over the stock's non-NULL
    closes in date order.  max_drawdown_pct is the lowest dd rounded half away
    from zero to 4 places (0 when the close never falls below its peak);
    trough_date is the earliest date with that lowest dd and peak_date the day
    the peak in force at the trough was first reached.  Stocks whose closes are
    all NULL get NULLs.  The running windows share the indicators'
    partitioning, and the per-stock aggregate needs no further shuffle.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    c = (F.col("close") * F.lit(100)).cast("long")
    df = bars.withColumn("_c", c)
    prior_peak = F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_new_peak", F.col("_c").isNotNull()
                       & (prior_peak.isNull() | (F.col("_c") > prior_peak)))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (df.withColumn("_peak", F.max("_c").over(run))
          .withColumn("_peak_date", F.last(F.when(F.col("_new_peak"), F.col("date")),
                                           ignorenulls=True).over(run)))
    dd_exact = F.try_divide((F.col("_c") - F.col("_peak")) * F.lit(100),
                            F.col("_peak").cast("decimal(20,0)"))
    df = df.withColumn("_dd", F.when(F.col("_c").isNotNull(), dd_exact))
    worst = F.min(F.when(F.col("_dd").isNotNull(),
                         F.struct(F.col("_dd"), F.col("date"), F.col("_peak_date"),
                                  F.col("_c"), F.col("_peak"))))
    agg = df.groupBy(*keys, "sector_name").agg(worst.alias("w"))
    rounded = round_ratio_long((F.col("w._c") - F.col("w._peak")) * F.lit(1_000_000),
                               F.col("w._peak")) / F.lit(10_000.0)
    return agg.select("ticker", "sector_name", rounded.alias("max_drawdown_pct"),
                      F.col("w._peak_date").alias("peak_date"),
                      F.col("w.date").alias("trough_date"))


def sector_drawdown(avg_close: DataFrame) -> DataFrame:
    """Each sector's maximum drawdown of its price-weighted mean close.

    Over the sector's days in date order (days without a mean close skipped),
    dd = (value / running peak − 1) × 100 on the unrounded means;
    max_drawdown_pct is the lowest dd rounded to 4 places, with the trough's
    date and the date its peak was first reached.  The input has one row per
    (sector, day), so each sector's window holds at most one row per day.
    """
    w = Window.partitionBy("sector_name").orderBy("date")
    v = avg_close.where(F.col("avg_close").isNotNull())
    prior = F.max("avg_close").over(w.rowsBetween(Window.unboundedPreceding, -1))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = (v.withColumn("_new_peak", prior.isNull() | (F.col("avg_close") > prior))
         .withColumn("_peak", F.max("avg_close").over(run))
         .withColumn("_peak_date", F.last(F.when(F.col("_new_peak"), F.col("date")),
                                          ignorenulls=True).over(run))
         .withColumn("_dd", (F.try_divide("avg_close", "_peak") - F.lit(1.0)) * F.lit(100.0)))
    worst = v.groupBy("sector_name").agg(
        F.min(F.when(F.col("_dd").isNotNull(), F.struct("_dd", "date", "_peak_date"))).alias("w"))
    return worst.select("sector_name", F.round(F.col("w._dd"), 4).alias("max_drawdown_pct"),
                        F.col("w._peak_date").alias("peak_date"),
                        F.col("w.date").alias("trough_date"))


# ---------------------------------------------------------------- anomaly page

ANOMALY_COLUMNS = ("date", "ticker", "sector_name", "actual_volume", "avg_volume_20d",
                   "volume_ratio")


def anomaly_rows(anomaly: DataFrame, spikes_only: bool = True) -> DataFrame:
    """The anomaly page's data set: spike bars (or every bar) with volume, baseline, ratio."""
    rows = anomaly.where(F.col("is_volume_spike")) if spikes_only else anomaly
    return rows


def anomaly_timeline(anomaly: DataFrame, spikes_only: bool = True) -> DataFrame:
    """Rows newest first, then by ticker; rank_no is the position in that order."""
    rows = anomaly_rows(anomaly, spikes_only)
    cols = list(ANOMALY_COLUMNS) + ([] if spikes_only else ["is_volume_spike"])
    return rank_by(rows.select(*cols), F.desc("date"), F.asc("ticker"))


def anomaly_kpis(anomaly: DataFrame, spikes_only: bool = True) -> DataFrame:
    """Days, distinct stocks and the exact mean of the rounded non-NULL ratios (2 places).

    NULL ratios are counted as days but left out of the mean.  On no rows
    the result is (0, 0, NULL).
    """
    rows = anomaly_rows(anomaly, spikes_only)
    agg = rows.agg(
        F.count("*").alias("n_days"),
        F.count_distinct("ticker").alias("n_stocks"),
        F.sum(F.col("volume_ratio").cast("decimal(30,2)")).alias("s"),
        F.count("volume_ratio").alias("k"))
    return agg.select("n_days", "n_stocks",
                      mean_rounded(F.col("s"), F.col("k"), 2, 2).alias("avg_ratio"))


def anomaly_counts(anomaly: DataFrame, spikes_only: bool = True) -> DataFrame:
    """Anomaly days of each (ticker, sector), most first, ties by ticker."""
    counts = (anomaly_rows(anomaly, spikes_only).groupBy("ticker", "sector_name")
              .agg(F.count("*").alias("anomaly_count")))
    return rank_by(counts, F.desc("anomaly_count"), F.asc("ticker"))


def anomaly_tickers(anomaly: DataFrame, spikes_only: bool = True) -> DataFrame:
    """Distinct tickers with at least one anomaly, in binary (code point) order."""
    tickers = anomaly_rows(anomaly, spikes_only).select("ticker").distinct()
    return rank_by(tickers, F.asc("ticker"))


def anomaly_detail(anomaly: DataFrame, ticker: str | None = None,
                   spikes_only: bool = True) -> DataFrame:
    """The detail table, for one ticker or all, newest first, ratio at 2 places."""
    rows = anomaly_rows(anomaly, spikes_only)
    if ticker is not None:
        rows = rows.where(F.col("ticker") == F.lit(ticker))
    order = [F.desc("date")] if ticker is not None else [F.desc("date"), F.asc("ticker")]
    return rank_by(rows.select(*ANOMALY_COLUMNS), *order)


def spike_streaks(panel: DataFrame, keys=("stock_id", "ticker")) -> DataFrame:
    """Runs of consecutive volume-spike bars of each stock, with their span and size.

    Consecutive means adjacent bars of the stock, however far apart in days.
    A running count of non-spike bars labels each run (it stays constant
    along a run), so one window on the indicators' own partitioning and a
    grouped aggregate on the same keys find every run without another shuffle.
    """
    w = (Window.partitionBy(*keys).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = panel.withColumn("_run", F.sum(F.when(~F.col("is_volume_spike"), 1).otherwise(0))
                            .over(w))
    spikes = runs.where(F.col("is_volume_spike"))
    return (spikes.groupBy(*keys, "sector_name", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count("*").alias("n_bars"), F.max("volume_ratio").alias("max_ratio"))
            .select("ticker", "sector_name", "start_date", "end_date", "n_bars", "max_ratio"))


def bar_gaps(bars: DataFrame, keys=("stock_id", "ticker")) -> DataFrame:
    """Stretches of missing weekday bars between a stock's consecutive stored bars.

    For each pair of adjacent bars (after_date, before_date) of a stock,
    missing_weekdays counts the Monday-to-Friday days strictly between them
    (exchange holidays are not known, so they count as missing).  Only pairs
    with at least one missing weekday are returned.  The previous bar is a lag
    on the indicators' own partitioning, so no extra shuffle is needed.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    pairs = bars.select(*keys, "sector_name", F.col("date").alias("before_date"),
                        F.lag("date").over(w).alias("after_date"))
    missing = weekdays_between(F.date_add("after_date", 1), F.date_sub("before_date", 1))
    return (pairs.where(F.col("after_date").isNotNull())
            .withColumn("missing_weekdays", missing)
            .where(F.col("missing_weekdays") > 0)
            .select("ticker", "sector_name", "after_date", "before_date", "missing_weekdays"))


def latest(df: DataFrame, k: int, *order) -> DataFrame:
    """The first k rows under `order` (a top-k report), with rank_no.

    The limit is the feature here; Spark plans it as TakeOrderedAndProject,
    which keeps k rows per task before merging.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank_no", F.row_number().over(w).cast("int")).orderBy("rank_no")
