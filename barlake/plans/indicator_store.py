"""Indicator rows kept beside a warehouse and brought up to date after each of its commits.

Layout under the warehouse root:

    indicator_rows.parquet/version=<n>/attempt=<id>/part-*.parquet
    indicator_log.parquet/part-*.parquet        one row per finished update

An update takes the bars that were committed since the last one and writes, for
each of their stocks, the rows from its earliest new bar on.  These take the
place of the stock's older rows from that date on; all other rows stay as they
are.  The log makes an update visible, so one that stopped midway is never
seen and the next one does its work again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators.star import star_join
from barlake.plans.loading import changed_indicators
from barlake.plans.warehouse import Warehouse
from barlake.sources.tables import table_path

LOG_SCHEMA = "version long, attempt string"

ROW_SCHEMA = (
    "stock_id long, date date, ticker string, company_name string, sector_name string, close double, "
    "ma_20 double, ma_50 double, prev_close_price double, daily_return_pct double, volatility_30d double, "
    "actual_volume long, avg_volume_20d long, volume_ratio double, is_volume_spike boolean, " + LOG_SCHEMA)


class IndicatorStore:
    """The stored indicator rows of one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def log(self) -> DataFrame:
        """The finished updates: the warehouse version that each one reached, and its attempt.

        Those from before the last merge of stocks are left out, as their rows
        may belong to stocks that are gone.
        """
        merged = max((c.version for c in self.warehouse.committed() if c.kind == "merge"), default=0)
        return self.warehouse.written("indicator_log", LOG_SCHEMA).where(F.col("version") >= merged)

    def version(self) -> int | None:
        """The warehouse version that the rows agree with; None before the first update."""
        return self.log().agg(F.max("version")).first()[0]

    def update(self, dim_stock: DataFrame, dim_sector: DataFrame) -> None:
        """Replace the rows that bars committed since the last update create or change.

        The first update, and the first after a merge of stocks, computes the
        rows of all bars.  One that finds nothing new writes nothing.
        """
        wh, shown = self.warehouse, self.version()
        done = wh.committed()
        newest = max((c.version for c in done), default=0)
        if shown == newest:
            return
        facts = wh.table("fact_prices", done)
        if shown is None:
            rows = ind.indicator_panel(star_join(facts, dim_stock, dim_sector))
        else:
            added = wh.batches("fact_prices", [c.attempt for c in done if c.version > shown and c.kind != "compact"])
            rows = changed_indicators(facts, added, dim_stock, dim_sector, keys=["stock_id"])
        mark = {"version": F.lit(newest).cast("long"), "attempt": F.lit(uuid.uuid4().hex[:16])}
        (rows.select("stock_id", *ind.PANEL_COLUMNS).withColumns(mark).write.mode("append")
         .partitionBy("version", "attempt").parquet(table_path(wh.root, "indicator_rows")))
        (wh.spark.range(1).select(*[value.alias(name) for name, value in mark.items()]).coalesce(1)
         .write.mode("append").parquet(table_path(wh.root, "indicator_log")))

    def current(self) -> DataFrame:
        """One row per bar, with the panel's columns.

        A stock's rows of one update hold until the earliest date that a later
        update wrote for it.  These dates are one row per stock and update, so
        the rows themselves are filtered without a shuffle while that list is
        small enough to broadcast.
        """
        rows = self.warehouse.written("indicator_rows", ROW_SCHEMA).join(F.broadcast(self.log()), ["version", "attempt"])
        later = Window.partitionBy("stock_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
        spans = (rows.groupBy("stock_id", "version").agg(F.min("date").alias("since"))
                 .select("stock_id", "version", F.min("since").over(later).alias("until")))
        return (rows.join(spans, ["stock_id", "version"])
                .where(F.col("until").isNull() | (F.col("date") < F.col("until")))
                .select(*ind.PANEL_COLUMNS))
