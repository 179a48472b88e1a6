"""What followed: later prices after volume spikes, past leaders' next month, and volatility forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import cents_long
from barlake.operators.indicators import series_window, trailing, with_returns


def spike_outcomes(panel: DataFrame, horizons=(1, 5, 20)) -> DataFrame:
    """Percent change of the close so many bars after a volume spike, against all other bars.

    `panel` is the indicator panel.  A bar has no outcome where the later bar is
    missing, either close is NULL or the earlier one is 0.  Returns per sector,
    horizon and is_volume_spike: the number of outcomes, their mean, sample
    deviation (NULL for one outcome) and the share above 0.
    """
    close = F.col("close")
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(series_window()).alias("later"))
                      for h in horizons])
    outcomes = (panel.withColumn("_ahead", ahead)
                .select("sector_name", "is_volume_spike", "close", F.inline("_ahead"))
                .where((close != 0) & F.col("later").isNotNull())
                .withColumn("pct", (F.col("later") - close) / close * 100))
    return outcomes.groupBy("sector_name", "horizon", "is_volume_spike").agg(
        F.count("*").alias("n"), F.mean("pct").alias("mean_pct"), F.stddev_samp("pct").alias("stddev_pct"),
        F.mean((F.col("pct") > 0).cast("int")).alias("share_up"))


def leader_backtest(bars: DataFrame, lookback: int = 6, share: int = 10) -> DataFrame:
    """Holding, each month, the stocks that rose most over the `lookback` months before it, against holding all.

    Bars without a close above 0 are left out.  A month's candidates have a bar
    in the month before and one at least `lookback` months before that; the
    first 1/`share` of them, rounded up, are its leaders (ties by ticker).  A
    stock without a bar in the month keeps its price.  Returns per month the
    numbers of both, their mean growth and the product of all means so far.

    Bars are reduced to one close per stock and month first, so a month's
    ranking holds one row per stock, and the running product one per month.
    """
    number = F.year("date") * 12 + F.month("date")
    closes = (bars.where("close > 0").withColumn("_m", number).groupBy("stock_id", "ticker", "_m")
              .agg(F.max_by(cents_long(F.col("close")), "date").alias("close")))
    by_month = Window.partitionBy("stock_id", "ticker").orderBy("_m")
    earlier = by_month.rangeBetween(Window.unboundedPreceding, -lookback)
    following = F.when(F.lead("_m").over(by_month) == F.col("_m") + 1, F.lead("close").over(by_month))
    last = closes.agg(F.max("_m").alias("_last"))
    candidates = (closes.select("ticker", (F.col("_m") + 1).alias("_m"),
                                (F.col("close") / F.last("close").over(earlier)).alias("rise"),
                                (F.coalesce(following, "close") / F.col("close")).alias("growth"))
                  .where("rise IS NOT NULL").join(F.broadcast(last), F.col("_m") <= F.col("_last")))
    month = Window.partitionBy("_m")
    ranked = candidates.select(
        "_m", "growth", (F.row_number().over(month.orderBy(F.desc("rise"), "ticker"))
                         <= F.ceil(F.count("*").over(month) / share)).alias("leads"))
    means = ranked.groupBy("_m").agg(
        F.count("*").alias("n_candidates"), F.count_if("leads").alias("n_leaders"),
        F.mean(F.when(F.col("leads"), F.col("growth"))).alias("leaders_growth"), F.mean("growth").alias("all_growth"))
    so_far = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_day = F.make_date(F.floor((F.col("_m") - 1) / 12).cast("int"), (F.col("_m") - 1) % 12 + 1, F.lit(1))
    return means.select(first_day.alias("month"), "n_candidates", "n_leaders", "leaders_growth", "all_growth",
                        F.product("leaders_growth").over(so_far).alias("leaders_value"),
                        F.product("all_growth").over(so_far).alias("all_value"))


def volatility_forecast(bars: DataFrame, window: int = 30, days_back: int = 60) -> DataFrame:
    """Forecast of each stock's volatility over its next `window` returns, as of the last day and `days_back` before.

    The recent figure swings around a stock's usual one, and one false jump, as
    after a split, raises it for a whole window.  So the forecast is the median
    of all the stock's figures up to that day; later bars never enter.  Returns
    one row per day and ticker with enough returns; realised_volatility is NULL
    until `window` more have come.
    """
    r = F.col("r").cast("double")
    series = series_window()
    ahead = series.rowsBetween(1, window)
    figures = with_returns(bars).where("r IS NOT NULL").select(
        "ticker", "date", F.row_number().over(series).alias("n"), F.stddev_samp(r).over(trailing(window)).alias("current"),
        F.when(F.count("*").over(ahead) == window, F.stddev_samp(r).over(ahead)).alias("realised"),
    ).where(F.col("n") >= window)
    last = F.max("date")
    days = bars.agg(F.array(last, F.date_sub(last, days_back)).alias("days")).select(F.explode("days").alias("as_of"))
    newest = lambda c: F.max_by(c, "date").alias(f"{c}_volatility")
    return (figures.join(F.broadcast(days), F.col("date") <= F.col("as_of")).groupBy("as_of", "ticker")
            .agg(newest("current"), F.median("current").alias("forecast_volatility"), newest("realised")))
