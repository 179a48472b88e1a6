"""What the stored tables alone don't tell: sector moves, broken rules, and how a rule of trading did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import cents_long
from barlake.operators.indicators import SERIES_KEYS, series_window, trailing
from barlake.operators.load import BAR_VALUES, complete_deliveries


def sector_history(raw: DataFrame, dim_stock: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """The sectors of each ticker in turn: ticker, sector_name, valid_from, valid_to.

    In a run, a ticker's sector is the one on most of its rows (of equals the
    first by name); before the runs it is the stored one, if any.  Runs without
    the ticker change nothing.  valid_from is NULL where the stored sector
    begins the spell, and valid_to where it still holds.
    """
    rows = raw.groupBy("ticker", "run_date", "sector").agg(F.count("*").alias("n"))
    by_run = rows.groupBy("ticker", "run_date").agg(F.min(F.struct((-F.col("n")).alias("less"), "sector")).alias("top"))
    stored = dim_stock.join(dim_sector, "sector_id").select(
        "ticker", F.lit(None).cast("date").alias("run_date"), "sector_name")
    states = stored.unionByName(by_run.select("ticker", "run_date", F.col("top.sector").alias("sector_name")))
    in_turn = Window.partitionBy("ticker").orderBy(F.asc_nulls_first("run_date"))
    before = F.lag("sector_name").over(in_turn)
    return (states.withColumn("before", before).where("before IS NULL OR before <> sector_name")
            .select("ticker", "sector_name", F.col("run_date").alias("valid_from"),
                    F.lead("run_date").over(in_turn).alias("valid_to")))


# ---------------------------------------------------------------- rules that a database would enforce

BAR_RULES = ("bar_repeated", "bar_without_stock", "bar_price_wrong")


def broken_rules(facts: DataFrame, dim_stock: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """One row per broken rule and offending key: rule, sector_id, stock_id, date.

    Rules: names and tickers stand for one key each (`sector_name_repeated`,
    `ticker_repeated`), references lead somewhere (`stock_without_sector`,
    `bar_without_stock`), a stock has one bar a day (`bar_repeated`), and prices
    are above 0 with the high and the low at their ends (`bar_price_wrong`; a
    NULL price breaks nothing).  A sound warehouse gives no rows.
    """
    keys = {"sector_id": "bigint", "stock_id": "bigint", "date": "date"}

    def offenders(rows: DataFrame, rule: Column | str) -> DataFrame:
        rule = F.lit(rule) if isinstance(rule, str) else rule
        return rows.select(rule.alias("rule"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in keys.items()])

    def repeated(table: DataFrame, key: str, name: str) -> DataFrame:
        pairs = table.select(key, name).distinct()
        shared = pairs.groupBy(name).agg(F.count("*").alias("n")).where("n > 1")
        return pairs.join(shared, name).select(key).distinct()

    homeless = (dim_stock.join(dim_sector.select("sector_id"), "sector_id", "left_anti")
                .select("stock_id").distinct())
    wrong = F.lit(False)
    for price in ("open", "high", "low", "close"):
        for fails in (F.col(price) <= 0, F.col("high") < F.col(price), F.col("low") > F.col(price)):
            wrong = wrong | F.coalesce(fails, F.lit(False))
    known = dim_stock.select("stock_id", F.lit(True).alias("known")).distinct()
    bars = (facts.groupBy("stock_id", "date").agg(F.count("*").alias("n"), F.max(wrong).alias("wrong"))
            .join(known, "stock_id", "left"))
    broken = (F.col("n") > 1, F.col("known").isNull(), F.col("wrong"))
    rules = F.array_compact(F.array(*[F.when(fails, F.lit(rule)) for fails, rule in zip(broken, BAR_RULES)]))
    bars = bars.select("stock_id", "date", F.explode(rules).alias("broken"))
    return (offenders(repeated(dim_sector, "sector_id", "sector_name"), "sector_name_repeated")
            .unionByName(offenders(repeated(dim_stock, "stock_id", "ticker"), "ticker_repeated"))
            .unionByName(offenders(homeless, "stock_without_sector"))
            .unionByName(offenders(bars, F.col("broken"))))


# ---------------------------------------------------------------- price versions

def reported_bars(raw: DataFrame, dim_stock: DataFrame, facts: DataFrame) -> DataFrame:
    """What each run reported for a bar: ticker, date, run_date and the values as `bar`.

    It is the run's last complete delivery.  The stored bar, missing prices
    included, has no run_date; if several stocks share a ticker, the one with
    the smallest stock_id counts.
    """
    stored = facts.join(dim_stock.select("stock_id", "ticker"), "stock_id").select(
        "ticker", "date", F.lit(None).cast("date").alias("run_date"), (-F.col("stock_id")).alias("_last"), *BAR_VALUES)
    delivered = complete_deliveries(raw).select(
        "ticker", F.col("bar_date").alias("date"), "run_date", F.col("line_no").alias("_last"), *BAR_VALUES)
    last = stored.unionByName(delivered).groupBy("ticker", "date", "run_date").agg(
        *[F.max_by(c, "_last").alias(c) for c in BAR_VALUES])
    return last.select("ticker", "date", "run_date", F.struct(*BAR_VALUES).alias("bar"))


def price_versions(raw: DataFrame, dim_stock: DataFrame, facts: DataFrame) -> DataFrame:
    """Every set of values reported for a bar, with the runs from which and up to which it held.

    The stored bar comes before all runs.  Runs that repeat the values before
    them make no new version.  valid_from is NULL for the stored values and
    valid_to for the latest ones.
    """
    runs = Window.partitionBy("ticker", "date").orderBy(F.asc_nulls_first("run_date"))
    changes = (reported_bars(raw, dim_stock, facts).withColumn("_before", F.lag("bar").over(runs))
               .where(~F.col("bar").eqNullSafe(F.col("_before"))))
    return changes.select("ticker", "date", F.col("run_date").alias("valid_from"),
                          F.lead("run_date").over(runs).alias("valid_to"), "bar.*")


# ---------------------------------------------------------------- backtest

def crossover_backtest(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Each stock held only while its short moving average is above the long one, against always.

    Bars without a close above 0 are left out.  A step leads from a bar to the
    stock's next one; it is held if the short mean is strictly above the long
    one at its earlier bar.  The means are compared exactly, as sums in cents
    times the other's count.  Returns per ticker: n_steps, n_held, n_entries
    (held after a step that was not), and the growth over the held steps and
    over all.
    """
    usable = bars.where("close > 0").withColumn("_cents", cents_long(F.col("close")))
    mean = lambda n: (F.sum("_cents").over(trailing(n)), F.count("_cents").over(trailing(n)))
    (short_sum, short_n), (long_sum, long_n) = mean(short), mean(long)
    steps = usable.select(
        *SERIES_KEYS, "date", (short_sum * long_n > long_sum * short_n).alias("above"),
        (F.lead("_cents").over(series_window()) / F.col("_cents")).alias("growth"))
    steps = steps.withColumn("entered", F.col("above") & ~F.coalesce(F.lag("above").over(series_window()), F.lit(False)))
    is_step = F.col("growth").isNotNull()
    held = is_step & F.col("above")
    growth = lambda which: F.coalesce(F.product(F.when(which, F.col("growth"))), F.lit(1.0))
    return steps.groupBy("ticker").agg(
        F.count_if(is_step).alias("n_steps"), F.count_if(held).alias("n_held"),
        F.count_if(held & F.col("entered")).alias("n_entries"),
        growth(held).alias("strategy_growth"), growth(is_step).alias("hold_growth"))
