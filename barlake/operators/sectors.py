"""Sector aggregates: daily performance, price-weighted index and volatility.

Sector groups can be hot (one sector may hold a large share of all bars), so
every sector aggregate is a plain groupBy whose sums and counts combine
map-side before the shuffle; no step collects a sector's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import cents, cents_long, mean_rounded, round_ratio
from barlake.operators.indicators import series_window, trailing, with_returns

R_SCALE = 15


def sector_performance(bars: DataFrame) -> DataFrame:
    """vw_sector_performance: per (date, sector) stock count, mean return, mean close.

    The return is taken over each stock's own series before grouping.
    stock_count counts stocks with a bar that day, whether or not their return
    is NULL; a day whose returns are all NULL keeps a NULL mean.  Means are
    exact and rounded half away from zero (4 and 2 places).  A stock counts by
    its first bar of the day, found in the window that the returns use anyway.
    """
    again = F.lag("date").over(series_window()).eqNullSafe(F.col("date"))
    df = with_returns(bars).withColumn("_again", again)
    agg = df.groupBy("date", "sector_name").agg(
        F.count(F.when(~F.col("_again"), 1)).alias("stock_count"),
        F.sum("r").alias("sum_r"),
        F.count("r").alias("n_r"),
        F.sum("close").alias("sum_close"),
        F.count("close").alias("n_close"),
    )
    return agg.select(
        "date", "sector_name", "stock_count",
        mean_rounded(F.col("sum_r"), F.col("n_r"), R_SCALE, 4).alias("avg_daily_return_pct"),
        round_ratio(cents(F.col("sum_close")), F.col("n_close") * F.lit(100), 2).alias("avg_close"),
    )


def sector_avg_close(bars: DataFrame) -> DataFrame:
    """Unrounded price-weighted mean close per (sector, date): sum / count of non-NULL closes."""
    return bars.groupBy("sector_name", "date").agg(
        (F.sum("close").cast("double") / F.count("close")).alias("avg_close"))


def sector_index(avg_close: DataFrame, base: float = 100.0) -> DataFrame:
    """Rebase each sector's mean close to `base` at its first day with a value.

    The input has one row per (sector, date), so each sector's window holds at
    most one row per calendar day.
    """
    return avg_close.select("sector_name", "date", "avg_close", _rebased(base))


def _rebased(base: float) -> Column:
    whole = (Window.partitionBy("sector_name").orderBy("date")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = F.first("avg_close", ignorenulls=True).over(whole)
    return (F.try_divide("avg_close", first) * F.lit(base)).alias("normalized")


def equal_weight_index(bars: DataFrame, base: float = 100.0) -> DataFrame:
    """Each sector's equal-weighted index beside the price-weighted one.

    The equal-weighted index chains the plain mean of the members' returns, so
    it does not jump when a stock joins or misses a day.  Returns are taken
    from a stock's previous usable close, however old; closes that are NULL or
    not above 0 are left out, so a mean return stays above −100 % and its
    logarithm exists.  A day without returns leaves the index as it is.  The
    price-weighted index is NULL where its base is 0.
    """
    day = ["sector_name", "date"]
    usable = bars.where("close > 0")
    previous = F.lag("close").over(series_window()).cast("double")
    means = (usable.withColumn("_r", F.col("close").cast("double") / previous - 1)
             .groupBy(*day).agg(F.avg("_r").alias("_m")))
    daily = sector_avg_close(bars).join(means, day, "left")
    so_far = (Window.partitionBy("sector_name").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    growth = 1 + F.coalesce(F.col("_m"), F.lit(0.0))
    first = F.first("avg_close", ignorenulls=True).over(whole)
    return daily.select(
        *day, (F.exp(F.sum(F.ln(growth)).over(so_far)) * base).alias("equal_weighted"),
        (F.try_divide(F.col("avg_close"), first) * base).alias("price_weighted"))


def sector_volatility(volatility: DataFrame, periods: int = 252) -> DataFrame:
    """Mean of every non-NULL rounded volatility_30d of a sector's stock-days × √periods.

    A mean over stock-days, not of per-stock means, rounded to 4 places.
    The rounded inputs are summed as exact 4-place decimals.
    """
    v = volatility.where(F.col("volatility_30d").isNotNull())
    agg = v.groupBy("sector_name").agg(
        F.sum(F.col("volatility_30d").cast("decimal(24,4)")).alias("s"),
        F.count("volatility_30d").alias("n"))
    return agg.select("sector_name", _annualised(F.col("s"), F.col("n"), periods))


def _annualised(total: Column, count: Column, periods: int) -> Column:
    mean = F.try_divide(total.cast("double"), count)
    return F.round(mean * F.sqrt(F.lit(float(periods))), 4).alias("avg_annualised_volatility")


def sector_comparison(panel: DataFrame, base: float = 100.0, periods: int = 252) -> DataFrame:
    """`sector_index` with each sector's `sector_volatility` on its rows, from one pass over the panel.

    The bars are summed up by sector and day first, so a sector's window holds
    one row per day.  The volatility is NULL for a sector without any.
    """
    volatility = F.col("volatility_30d").cast("decimal(24,4)")
    days = panel.groupBy("sector_name", "date").agg(
        (F.sum(F.col("close").cast("decimal(12,2)")).cast("double") / F.count("close")).alias("avg_close"),
        F.sum(volatility).alias("s"), F.count(volatility).alias("n"))
    sector = Window.partitionBy("sector_name")
    return days.select("sector_name", "date", "avg_close", _rebased(base),
                       _annualised(F.sum("s").over(sector), F.sum("n").over(sector), periods))


def sector_correlation(panel: DataFrame, n: int = 30, keys=("stock_id", "ticker")) -> DataFrame:
    """n-bar correlation of each stock's daily return with its sector's mean return.

    The sector's mean return of a day is the equal-weighted mean of its
    stocks' unrounded returns (the stock itself included).  The correlation
    pairs the stock's return with that mean over the current and up to n − 1
    earlier bars with both values, rounded to 4 places; NULL with fewer than
    two pairs or no variation.  The means, one row per sector and day, combine
    before their shuffle and are joined back to the bars.
    """
    r = panel.select(*keys, "date", "sector_name", F.col("r").cast("double").alias("_r"))
    means = r.groupBy("sector_name", "date").agg(F.avg("_r").alias("_m"))
    r = r.join(means, ["sector_name", "date"])
    frame = (Window.partitionBy(*keys).orderBy("date")
             .rowsBetween(-(n - 1), Window.currentRow))
    # The sector's mean exists wherever the stock's return does; pair them by that.
    paired = F.when(F.col("_r").isNotNull(), F.col("_m"))
    spread = F.stddev_pop("_r").over(frame) * F.stddev_pop(paired).over(frame)
    corr = F.try_divide(F.covar_pop("_r", "_m").over(frame), spread)
    return r.select("date", "ticker", "sector_name", F.round(corr, 4).alias(f"return_corr_{n}d"))


def sector_leadership(bars: DataFrame) -> DataFrame:
    """Each week's sector ranking by mean daily return, with leader and laggard flags.

    A sector's day return is the equal-weighted mean of its stocks' unrounded
    returns that day; its week return is the mean of those day returns over
    the week's days that have one (weeks start on Monday), rounded to 4
    places.  rank_no orders a week's sectors by that value, best first, ties
    by sector name.  Day and week aggregates combine map-side; the weekly
    ranking window holds one row per sector.
    """
    df = with_returns(bars).withColumn("_r", F.col("r").cast("double"))
    daily = df.groupBy("sector_name", "date").agg(F.avg("_r").alias("_day"))
    weekly = (daily.where(F.col("_day").isNotNull())
              .groupBy("sector_name", F.date_trunc("week", "date").cast("date").alias("week_start"))
              .agg(F.avg("_day").alias("_week")))
    week = Window.partitionBy("week_start")
    ranked = weekly.withColumn("rank_no", F.row_number().over(
        week.orderBy(F.desc("_week"), F.asc("sector_name"))).cast("int"))
    n = F.count("*").over(week)
    return ranked.select("week_start", "sector_name",
                         F.round("_week", 4).alias("mean_daily_return_pct"), "rank_no",
                         (F.col("rank_no") == 1).alias("is_leader"),
                         (F.col("rank_no") == n).alias("is_laggard"))


def sector_breadth(bars: DataFrame, n: int = 50) -> DataFrame:
    """Per sector and day, the share of its stocks trading above their n-bar average.

    Bars with a close count; above is close > average on the unrounded
    average, compared exactly as close × count > sum in cents.  breadth_pct =
    above / counted × 100, rounded half away from zero to 2 places, exactly.
    """
    c = cents_long(F.col("close"))
    above = c * F.count("close").over(trailing(n)) > F.sum(c).over(trailing(n))
    agg = bars.withColumn("_above", above).groupBy("sector_name", "date").agg(
        F.count("close").alias("n_counted"),
        F.count(F.when(F.col("_above"), 1)).alias("n_above"))
    return agg.select("sector_name", "date", "n_counted", "n_above",
                      round_ratio(F.col("n_above") * F.lit(100), F.col("n_counted"), 2)
                      .alias("breadth_pct"))
