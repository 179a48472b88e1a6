"""Load: raw-bars batches into the star schema, first write wins.

Batch order is (run_date, line_no).  Loading runs one after another, each
against the warehouse the earlier runs left, gives the same final tables as
one set-based pass over all pending runs:

- a sector name or ticker is seeded at the first run that carries it, so the
  seeded set is everything absent from the stored dimensions, and a new
  stock's sector is that of its first row over all pending runs;
- a bar key (ticker, date) is stored by the first run that offers it, so the
  stored row is the first storable row in batch order, unless the key was
  stored before the load.

Both become grouped aggregates (the values at the least place in batch order
per key) that combine map-side, so a hot ticker or sector is pre-aggregated
before any shuffle, and the existing-key check is a left-anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import half_even_double
from barlake.operators.ingest import iso_day, nan_to_null
from barlake.operators.reports import with_position
from barlake.sources.tables import PRICE

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")


def type_fact_rows(raw: DataFrame) -> DataFrame:
    """Coerce every batch row to stored fact types and mark the ones that cannot be stored.

    reject_reason is 'bad_date' unless date is exactly a valid yyyy-MM-dd
    day, else 'no_volume' when volume is NULL or NaN, else NULL.  Prices are
    rounded to 2 places with ties to even on the double and held as
    decimal(12,2); NULL or NaN prices become NULL.  volume is truncated toward
    zero.  A price or volume too large for its type is an error, not a NULL.
    """
    return _typed(raw).select("run_date", "line_no", "ticker", "bar_date", *BAR_VALUES, "reject_reason")


def _typed(raw: DataFrame) -> DataFrame:
    bar_date = iso_day(F.col("date"))
    vol = nan_to_null(F.col("volume"))
    prices = {c: half_even_double(nan_to_null(F.col(c)), 2).cast(PRICE).alias(c)
              for c in PRICE_COLUMNS}
    reason = (F.when(bar_date.isNull(), F.lit("bad_date"))
              .when(vol.isNull(), F.lit("no_volume")))
    return raw.select("run_date", "line_no", "ticker", "sector", bar_date.alias("bar_date"),
                      *prices.values(), vol.cast("bigint").alias("volume"),
                      reason.alias("reject_reason"))


def company_lookup(raw: DataFrame, names: DataFrame) -> DataFrame:
    """Display company for every distinct batch ticker, else the ticker itself."""
    tickers = raw.select("ticker").distinct()
    joined = tickers.join(names.select("ticker", "company"), "ticker", "left")
    return joined.select("ticker",
                         F.coalesce(F.col("company"), F.col("ticker")).alias("company"),
                         F.col("company").isNotNull().alias("has_name"))


def distinct_dimensions(raw: DataFrame) -> DataFrame:
    """Distinct exact (ticker, sector) pairs with their row count and first run."""
    return raw.groupBy("ticker", "sector").agg(F.count("*").alias("n_rows"),
                                               F.min("run_date").alias("first_run_date"))


def resolve_stock_keys(raw: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Batch tickers unknown to the stored stock table, with the rows they would skip."""
    per_ticker = raw.groupBy("ticker").agg(F.count("*").alias("n_rows"),
                                           F.min("run_date").alias("first_run_date"),
                                           F.max("run_date").alias("last_run_date"))
    return per_ticker.join(dim_stock.select("ticker"), "ticker", "left_anti")


def _first_in_batch(cols: list[str]):
    """min over a struct led by the batch order: the first row's values per group."""
    return F.min(F.struct(F.col("run_date"), F.col("line_no"), *[F.col(c) for c in cols]))


def next_key_base(*key_columns) -> DataFrame:
    """One row, `_base`: one above the largest key already used (0 for empty tables).

    Pass every column whose values a new key must avoid.
    """
    maxes = [df.agg(F.max(F.col(c)).alias("m")) for df, c in key_columns]
    allm = maxes[0]
    for m in maxes[1:]:
        allm = allm.unionByName(m)
    return allm.agg((F.coalesce(F.max("m"), F.lit(-1)) + 1).alias("_base"))


def assign_keys(new_rows: DataFrame, key: str, order: list, base: DataFrame) -> DataFrame:
    """Give new rows dense keys base, base + 1, … in `order`, without a one-task window."""
    positioned = with_position(new_rows, order, "_pos")
    return (positioned.crossJoin(F.broadcast(base))
            .withColumn(key, (F.col("_base") + F.col("_pos") - 1).cast("bigint"))
            .drop("_pos", "_base"))


def new_sectors(raw: DataFrame, dim_sector: DataFrame, key_base: DataFrame) -> DataFrame:
    """Sector names of the batch (rejected rows included) that dim_sector lacks.

    Returns sector_id, sector_name and load_run, the run that first carries the name.
    """
    names = raw.groupBy(F.col("sector").alias("sector_name")).agg(
        F.min("run_date").alias("load_run"))
    missing = names.join(dim_sector.select("sector_name"), "sector_name", "left_anti")
    keyed = assign_keys(missing, "sector_id", [F.asc("sector_name")], key_base)
    return keyed.select("sector_id", "sector_name", "load_run")


def new_stocks(raw: DataFrame, names: DataFrame, dim_stock: DataFrame,
               all_sectors: DataFrame, key_base: DataFrame) -> DataFrame:
    """Tickers of the batch that dim_stock lacks, with first-seen sector and company.

    The sector is that of the ticker's first row in batch order, rejected rows
    counting; the company comes from `names`, else the ticker.  Returns
    stock_id, ticker, company, sector_id and load_run (the ticker's first run).
    """
    first = raw.groupBy("ticker").agg(_first_in_batch(["sector"]).alias("f"))
    first = first.select("ticker", F.col("f.run_date").alias("load_run"),
                         F.col("f.sector").alias("sector_name"))
    missing = first.join(dim_stock.select("ticker"), "ticker", "left_anti")
    with_company = (missing.join(names.select("ticker", "company"), "ticker", "left")
                    .withColumn("company", F.coalesce(F.col("company"), F.col("ticker"))))
    with_sector = with_company.join(all_sectors.select("sector_id", "sector_name"),
                                    "sector_name", "left")
    keyed = assign_keys(with_sector, "stock_id", [F.asc("ticker")], key_base)
    return keyed.select("stock_id", "ticker", "company", "sector_id", "load_run")


def _place() -> Column:
    """A row's place in batch order as one number, which aggregates keep without sorting their input."""
    return (F.unix_date("run_date").cast("decimal(17,0)") * F.lit(str(10 ** 20)).cast("decimal(21,0)")
            + F.col("line_no")).cast("decimal(38,0)")


def _at(pick, place: str) -> list[Column]:
    """Run, line and values of the row that `pick` (min_by or max_by) finds at its end of batch order."""
    return [pick(c, place).alias(c) for c in ("run_date", "line_no", *BAR_VALUES)]


def offered_rows(raw: DataFrame) -> DataFrame:
    """The first row of every (ticker, sector, bar_date) in batch order, typed.

    Rejected rows count with a NULL bar_date.  This is all that seeding and
    inserting need of a batch, and much less than the batch where runs repeat
    earlier days.
    """
    typed = _typed(raw).withColumn("_place", _place())
    day = F.when(F.col("reject_reason").isNull(), F.col("bar_date")).alias("bar_date")
    return typed.groupBy("ticker", "sector", day).agg(*_at(F.min_by, "_place"))


def first_named(offered: DataFrame) -> DataFrame:
    """The first run and line that carry each (ticker, sector): all that seeding needs of the offered rows."""
    first = offered.groupBy("ticker", "sector").agg(F.min(F.struct("run_date", "line_no")).alias("f"))
    return first.select("f.*", "ticker", "sector")


def first_storable_rows(offered: DataFrame) -> DataFrame:
    """Per (ticker, bar_date), the first storable row in batch order.

    Later rows lose whether they are exact copies or restate prices.
    """
    rows = offered.where("bar_date IS NOT NULL").withColumn("_place", _place())
    return rows.groupBy("ticker", "bar_date").agg(*_at(F.min_by, "_place"))


def new_rows(offered: DataFrame, stocks: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """The rows the load inserts: first storable per key, not already stored.

    `offered` comes from `offered_rows`; `stocks` maps tickers to stock_id.  A
    ticker that it lacks is new, and so are all its bars (their stock_id is
    NULL).
    """
    winners = first_storable_rows(offered).join(stocks.select("ticker", "stock_id"), "ticker", "left")
    stored = facts_in_reach(stored_facts, winners).select("stock_id", F.col("date").alias("bar_date"))
    return winners.join(stored, ["stock_id", "bar_date"], "left_anti")


def facts_in_reach(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored bars that a batch (stock_id, bar_date) could meet.

    They are cut down in two steps: a literal filter on the batch's overall date
    range (one small aggregate read to the driver) that reaches the Parquet
    scan, then a join to each batch stock's own date range, so a newly listed
    stock's long history does not pull in every other stock's stored bars.  The
    per-stock ranges are one row per stock; adaptive execution broadcasts them
    when small.
    """
    span = batch.agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi")).first()
    if span["lo"] is None:
        return facts.where(F.lit(False))
    ranges = batch.groupBy("stock_id").agg(F.min("bar_date").alias("_lo"), F.max("bar_date").alias("_hi"))
    return (facts.where(F.col("date").between(F.lit(span["lo"]), F.lit(span["hi"])))
            .join(ranges, "stock_id").where(F.col("date").between(F.col("_lo"), F.col("_hi")))
            .select(facts.columns))


def complete_deliveries(raw: DataFrame) -> DataFrame:
    """The typed rows that a load doesn't reject and that miss no price, with their place in batch order."""
    return _typed(raw).where("reject_reason IS NULL").dropna(subset=PRICE_COLUMNS).withColumn("_place", _place())


def restated_bars(raw: DataFrame, stocks: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored bars that differ from their last complete delivery, with the delivered values.

    A delivery is a row of `raw` that a load doesn't reject; it is complete if
    none of its prices is missing.  Returns the columns of `facts` and
    load_run, the run that delivered the values.
    """
    last = (complete_deliveries(raw).groupBy("ticker", "bar_date").agg(*_at(F.max_by, "_place"))
            .join(stocks.select("ticker", "stock_id"), "ticker"))
    stored = facts_in_reach(facts, last).distinct().alias("stored")
    same = F.lit(True)
    for c in BAR_VALUES:
        same = same & F.col(f"last.{c}").eqNullSafe(F.col(f"stored.{c}"))
    return (last.alias("last").join(stored, (F.col("last.stock_id") == F.col("stored.stock_id"))
                                    & (F.col("last.bar_date") == F.col("stored.date")))
            .where(~same).select("stored.stock_id", "stored.date", *[f"last.{c}" for c in BAR_VALUES],
                                 F.col("last.run_date").alias("load_run")))


def run_counts(raw: DataFrame) -> DataFrame:
    """Per run: n_read and n_rejected."""
    return _typed(raw).groupBy("run_date").agg(F.count("*").alias("n_read"),
                                               F.count("reject_reason").alias("n_rejected"))


def load_counts(read: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per run of `run_counts`: n_read, n_rejected, n_attempted, n_inserted, n_skipped."""
    ins = inserted.groupBy("run_date").agg(F.count("*").alias("n_inserted"))
    out = read.join(ins, "run_date", "left").fillna(0, ["n_inserted"])
    attempted = F.col("n_read") - F.col("n_rejected")
    return out.select("run_date", "n_read", "n_rejected", attempted.alias("n_attempted"),
                      F.col("n_inserted").cast("bigint").alias("n_inserted"),
                      (attempted - F.col("n_inserted")).alias("n_skipped"))
