"""Per-bar indicators over each stock's own series.

Time is counted in bars: an n-bar window is the current bar and up to n − 1
earlier bars of the same stock, however old, so every frame is a ROWS frame.
All indicators share one window specification, partitioned by
(stock_id, ticker) and ordered by date: the bars are shuffled and sorted once,
and the lagged return feeds the volatility frame without a second exchange.
ticker is a partition key as well (it is 1:1 with stock_id) so that a filter
on one ticker is pushed below the window to the dimension scan.

A stock's partition holds at most one bar per trading day, so the window
groups are bounded by the calendar, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import (as_int, cents_long, pct_change, round_ratio,
                                      round_ratio_long)

SERIES_KEYS = ("stock_id", "ticker")
LABEL_COLUMNS = ("date", "ticker", "company_name", "sector_name")


def series_window(keys=SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy("date")


def trailing(n: int, keys=SERIES_KEYS):
    """The current bar and up to n − 1 earlier bars of the same stock."""
    return series_window(keys).rowsBetween(-(n - 1), Window.currentRow)


def with_returns(bars: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Adds prev_close (decimal), r (unrounded percent return, decimal) and
    daily_return_pct (r rounded to 4 places).

    r is NULL on a stock's first bar, when either close is NULL and when the
    previous close is 0.
    """
    prev = F.lag("close").over(series_window(keys))
    c, p = cents_long(F.col("close")), cents_long(F.col("prev_close"))
    # |c - p| < 2·10^12 cents, so (c - p)·10^6 and its double fit a long
    return (bars.withColumn("prev_close", prev)
            .withColumn("r", pct_change(F.col("close"), F.col("prev_close")))
            .withColumn("daily_return_pct",
                        round_ratio_long((c - p) * F.lit(1_000_000), p) / F.lit(10_000.0)))


def indicator_panel(bars: DataFrame, ma_windows=(20, 50), vol_window: int = 30,
                    volume_window: int = 20, spike_factor: int = 2) -> DataFrame:
    """Every per-bar indicator of the four bar views, one row per bar.

    - ma_<n>: mean of the non-NULL closes of the n-bar window, 2 places;
      partial windows count, so a stock's first ma equals its close.
    - prev_close_price, daily_return_pct: previous bar's close and the percent
      change at 4 places.
    - volatility_<n>d: sample standard deviation of the unrounded returns of
      the n-bar window, 4 places; NULL with fewer than two returns.
    - avg_volume_<n>d, volume_ratio, is_volume_spike: m = mean volume of the
      n-bar window, current bar included; m at 0 places, volume / m at 2
      places (NULL when m is 0), and the strict test volume > factor * m,
      false when m is 0.

    Rounding is half away from zero on exact values.  Each window aggregate is
    computed once into a helper column, and every frame rides on the same
    partitioning and sort.  Unselected columns are pruned by Catalyst, so a
    view that needs only the moving averages computes only them.  The result
    also carries open, high, low, stock_id and the unrounded return r.
    """
    df = with_returns(bars).withColumn("_c", cents_long(F.col("close")))
    vframe = trailing(volume_window)
    helpers = {}
    for n in sorted(set(ma_windows)):
        helpers[f"_sum_close_{n}"] = F.sum("_c").over(trailing(n))
        helpers[f"_n_close_{n}"] = F.count("_c").over(trailing(n))
    helpers["_sum_vol"] = F.sum("volume").over(vframe)
    helpers["_n_vol"] = F.count("volume").over(vframe)
    r_double = (F.col("_c") - cents_long(F.col("prev_close"))).cast("double") * F.lit(100.0) \
        / cents_long(F.col("prev_close")).cast("double")
    helpers["_std_r"] = F.stddev_samp(F.when(cents_long(F.col("prev_close")) != 0, r_double)) \
        .over(trailing(vol_window))
    df = df.withColumns(helpers)
    # Window sums of cents stay below n·10^12, so the long rounding cannot overflow.
    out = {f"ma_{n}": round_ratio_long(F.col(f"_sum_close_{n}"), F.col(f"_n_close_{n}"))
           / F.lit(100.0) for n in ma_windows}
    out[f"volatility_{vol_window}d"] = F.round(F.col("_std_r"), 4)
    out.update(_volume_columns(F.col("volume"), F.col("_sum_vol"), F.col("_n_vol"),
                               volume_window, spike_factor))
    df = df.withColumns(out)
    return df.select(
        *LABEL_COLUMNS,
        F.col("close").cast("double").alias("close"),
        *[f"ma_{n}" for n in ma_windows],
        F.col("prev_close").cast("double").alias("prev_close_price"),
        "daily_return_pct",
        f"volatility_{vol_window}d",
        F.col("volume").alias("actual_volume"),
        f"avg_volume_{volume_window}d",
        "volume_ratio",
        "is_volume_spike",
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        "stock_id",
        "r",
    )


SAFE_VOLUME = 10 ** 15


def _volume_columns(vol, total, count, window: int, factor: int) -> dict:
    """Mean volume, ratio and spike flag from the window's exact sum and count.

    Volumes up to 10^15 take the long path (v · count · 200 fits a long);
    larger ones fall back to 38-digit decimals, so the result is exact for
    every input.  The window sum itself is a long; an overflow fails the
    query under ANSI mode.
    """
    small = vol <= F.lit(SAFE_VOLUME)
    ratio_long = round_ratio_long(vol * count * F.lit(100), total) / F.lit(100.0)
    ratio_wide = round_ratio(as_int(vol) * as_int(count), total, 2)
    spike_long = vol * count > total * F.lit(factor)
    spike_wide = as_int(vol) * as_int(count) > as_int(total) * F.lit(factor)
    return {
        f"avg_volume_{window}d": round_ratio_long(total, count),
        "volume_ratio": F.when(small, ratio_long).otherwise(ratio_wide),
        "is_volume_spike": F.coalesce(
            (total > 0) & F.when(small, spike_long).otherwise(spike_wide), F.lit(False)),
    }


PANEL_COLUMNS = ("date", "ticker", "company_name", "sector_name", "close", "ma_20", "ma_50",
                 "prev_close_price", "daily_return_pct", "volatility_30d", "actual_volume",
                 "avg_volume_20d", "volume_ratio", "is_volume_spike")


def moving_averages(panel: DataFrame) -> DataFrame:
    """vw_moving_averages: close with its 20- and 50-bar moving averages."""
    return panel.select(*LABEL_COLUMNS, "close", "ma_20", "ma_50")


def daily_returns(panel: DataFrame) -> DataFrame:
    """vw_daily_returns: previous close and percent change at 4 places."""
    return panel.select(*LABEL_COLUMNS, "close", "prev_close_price", "daily_return_pct")


def rolling_volatility(panel: DataFrame) -> DataFrame:
    """vw_volatility: 30-bar sample deviation of unrounded returns, not annualised."""
    return panel.select(*LABEL_COLUMNS, "volatility_30d")


def volume_anomaly(panel: DataFrame) -> DataFrame:
    """vw_volume_anomaly: 20-bar mean volume, ratio and the spike flag."""
    return panel.select(*LABEL_COLUMNS, "actual_volume", "avg_volume_20d", "volume_ratio",
                        "is_volume_spike", "close", "high", "low")


def volume_spikes(panel: DataFrame) -> DataFrame:
    """The flagged bars of vw_volume_anomaly; the filter runs after the window."""
    return volume_anomaly(panel).where(F.col("is_volume_spike"))


def period_bars(bars: DataFrame, periods=("week", "month"), keys=SERIES_KEYS) -> DataFrame:
    """Each stock's bars rolled up to calendar periods, one row per period with a bar.

    Weeks start on Monday; period_start is the first day of the period, traded
    or not.  open is the earliest and close the latest non-NULL one, high and
    low the extremes, volume the sum.  return_pct is the change from the close
    of the stock's previous period of the same kind, NULL where either close is
    NULL or the previous one is 0.
    """
    started = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.date_trunc(p, "date").cast("date").alias("period_start"))
        for p in periods]))

    def when(column: str):
        return F.when(F.col(column).isNotNull(), F.col("date"))

    rolled = (bars.withColumn("_p", started)
              .groupBy(*keys, "_p.period", "_p.period_start")
              .agg(F.count("*").alias("n_bars"), F.min_by("open", when("open")).alias("open"),
                   F.max("high").alias("high"), F.min("low").alias("low"),
                   F.max_by("close", when("close")).alias("close"),
                   F.sum("volume").alias("volume")))
    previous = F.lag("close").over(Window.partitionBy(*keys, "period").orderBy("period_start"))
    new, old = F.col("close").cast("double"), previous.cast("double")
    return rolled.select("period", "ticker", "period_start", "n_bars", "open", "high", "low", "close",
                         "volume", (F.try_divide(new - old, old) * 100).alias("return_pct"))
