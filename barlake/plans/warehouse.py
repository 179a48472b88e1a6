"""The star-schema warehouse on Parquet and the idempotent batch load.

Layout under the warehouse root:

    dim_sector.parquet/load_run=<day>/attempt=<id>/part-*.parquet
    dim_stock.parquet/...
    fact_prices.parquet/...
    restated_keys.parquet/attempt=<id>/part-*.parquet
    load_log.parquet/attempt=<id>/part-*.parquet     one row per committed run, or one
                                                     without a run for other changes
    staged/<id>                                      the rows that an attempt offers

A table is the stored base folder (read-only, optional) plus every partition
written by a committed attempt.  An attempt writes the dimensions first, then
the facts, then its log rows; only the log makes its partitions visible.  A
load stopped at any point leaves an uncommitted attempt that readers never
see, and the next load recomputes the same pending runs against the
committed state.  No file is overwritten or deleted.  One writer at a time is
assumed (plain Parquet has no transactions).

Loads never change a stored bar.  Two other kinds of attempt do, or move it:

- `restate` adds bars that take the place of the stored ones with their keys;
- `compact` and `merge` hold the whole tables in few files, the one with the
  same rows, the other with other ones; readers leave out the base and all
  attempts before them.
"""

from __future__ import annotations

import copy
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import load as ld
from barlake.sources.tables import SCHEMAS, WAREHOUSE_TABLES, read_table, table_path

LOG_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("n_read", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
    T.StructField("n_attempted", T.LongType()),
    T.StructField("n_inserted", T.LongType()),
    T.StructField("n_skipped", T.LongType()),
    T.StructField("next_sector_id", T.LongType()),
    T.StructField("next_stock_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
])

#: Kinds of attempts that hold whole tables.
WHOLE = ("compact", "merge")

REPORT_COLUMNS = ("run_date", "n_read", "n_rejected", "n_attempted", "n_inserted", "n_skipped")

RESTATED_SCHEMA = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("attempt", T.StringType()),
])

BATCH_FIELDS = [T.StructField("load_run", T.StringType()), T.StructField("attempt", T.StringType())]


class Commit(NamedTuple):
    """One committed run, or another change, in the log; later ones have greater versions."""

    run_date: object
    source: str | None
    kind: str
    version: int
    attempt: str


class Warehouse:
    """Stored base tables plus committed load batches under `root`."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir

    # ------------------------------------------------------------ reading
    def written(self, name: str, schema: T.StructType | str) -> DataFrame:
        """What loads have written of a table; no rows before the first write."""
        try:
            return self.spark.read.schema(schema).parquet(table_path(self.root, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """The committed runs with their load counts."""
        return self.written("load_log", LOG_SCHEMA)

    def key_marks(self) -> tuple[int | None, int | None]:
        """The next free sector and stock keys recorded by committed loads (None if none)."""
        row = self.log().agg(F.max("next_sector_id").alias("s"),
                             F.max("next_stock_id").alias("k")).first()
        return (row["s"], row["k"]) if row else (None, None)

    def committed(self) -> list[Commit]:
        """Every committed run and change (one row each, read to the driver)."""
        return [Commit(*r) for r in self.log().select(*Commit._fields).distinct().collect()]

    def version(self) -> int:
        """The version of the last commit; 0 before the first."""
        return self.log().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def batches(self, name: str, attempts) -> DataFrame:
        """Rows of `name` written by the given attempts, with load_run and attempt."""
        schema = T.StructType(list(SCHEMAS[name].fields) + BATCH_FIELDS)
        attempts = sorted(set(attempts))
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.written(name, schema).where(F.col("attempt").isin(attempts))

    def table(self, name: str, committed: list[Commit] | None = None) -> DataFrame:
        """The current table: base rows plus committed batches, declared columns only.

        `committed` (from `committed()`) saves re-reading the log when one
        caller reads several tables of the same state.
        """
        cols = [f.name for f in SCHEMAS[name].fields]
        committed = self.committed() if committed is None else committed
        whole = max((c.version for c in committed if c.kind in WHOLE), default=0)
        versions = {c.attempt: c.version for c in committed if c.version >= whole}
        rows = self.batches(name, versions).select(*cols, "attempt")
        if self.base_dir and not whole:
            base = read_table(self.spark, self.base_dir, name)
            rows = base.withColumn("attempt", F.lit(None).cast("string")).unionByName(rows)
        restated = {c.attempt for c in committed if c.kind == "restate" and c.version > whole}
        if name == "fact_prices" and restated:
            rows = self._current(rows, restated, versions)
        return rows.select(*cols)

    def restated_keys(self, committed: list[Commit]) -> DataFrame:
        """(stock_id, date) of the bars that restatements changed, with their attempts."""
        attempts = sorted({c.attempt for c in committed if c.kind == "restate"})
        return self.written("restated_keys", RESTATED_SCHEMA).where(F.col("attempt").isin(attempts))

    def _current(self, rows: DataFrame, restated: set[str], versions: dict[str, int]) -> DataFrame:
        """Leave out bars that a later restatement took the place of."""
        order = self.spark.createDataFrame(list(versions.items()), "attempt string, version long")
        keys = (self.written("restated_keys", RESTATED_SCHEMA).where(F.col("attempt").isin(sorted(restated)))
                .join(F.broadcast(order), "attempt").groupBy("stock_id", "date").agg(F.max("version").alias("since")))
        return (rows.join(F.broadcast(order), "attempt", "left").join(keys, ["stock_id", "date"], "left")
                .where(F.col("since").isNull() | (F.col("version") >= F.col("since"))))

    # ------------------------------------------------------------ writing
    def append(self, name: str, rows: DataFrame, attempt: str, sort_cols=()) -> None:
        """Append rows (with a load_run column) as partitions of one attempt.

        With `sort_cols` the rows are dealt by run first: small runs share a
        task and a large one is split, so the number of files follows the size.
        """
        cols = [f.name for f in SCHEMAS[name].fields]
        out = rows.select(*cols, F.col("load_run").cast("string").alias("load_run"),
                          F.lit(attempt).alias("attempt"))
        if sort_cols:
            out = out.hint("rebalance", "load_run").sortWithinPartitions("load_run", *sort_cols)
        out.write.mode("append").partitionBy("load_run", "attempt").parquet(
            table_path(self.root, name))

    def commit(self, report: DataFrame, attempt: str, source: str | None = None,
               kind: str = "load") -> None:
        """Write the attempt's log rows; this makes its partitions visible."""
        logged = {"source": F.lit(source).cast("string"), "kind": F.lit(kind),
                  "version": F.lit(self.version() + 1).cast("long"), "attempt": F.lit(attempt)}
        (report.withColumns(logged).coalesce(1)
         .write.mode("append").partitionBy("attempt").parquet(table_path(self.root, "load_log")))

    def commit_change(self, attempt: str, kind: str = "load", next_keys=(None, None)) -> None:
        """Write one log row, without a run, for an attempt that loads none."""
        fields = [f for f in LOG_SCHEMA.fields if f.name in (*REPORT_COLUMNS, "next_sector_id", "next_stock_id")]
        row = self.spark.createDataFrame([(None, 0, 0, 0, 0, 0, *next_keys)], T.StructType(fields))
        self.commit(row, attempt, kind=kind)

    def add_bars(self, bars: DataFrame) -> None:
        """Store the bars (with load_run) whose keys are not stored yet, one for each key."""
        attempt = uuid.uuid4().hex[:16]
        stored = ld.facts_in_reach(self.table("fact_prices"), bars.withColumnRenamed("date", "bar_date"))
        new = bars.dropDuplicates(["stock_id", "date"]).join(stored, ["stock_id", "date"], "left_anti")
        self.append("fact_prices", new, attempt, sort_cols=("stock_id", "date"))
        self.commit_change(attempt)

    def restate(self, bars: DataFrame) -> int:
        """Put `bars` (with load_run) in the place of the stored ones with their keys; returns how many.

        Readers see the old bars until all new ones are written.
        """
        attempt = uuid.uuid4().hex[:16]
        self.append("fact_prices", bars, attempt, sort_cols=("stock_id", "date"))
        written = self.batches("fact_prices", [attempt]).select("stock_id", "date", "attempt")
        count = written.count()
        if count:
            written.write.mode("append").partitionBy("attempt").parquet(table_path(self.root, "restated_keys"))
            self.commit_change(attempt, "restate")
        return count

    def compact(self) -> str:
        """Write all current rows anew, in as few files as their size allows; returns the attempt.

        Readers see the same rows throughout.  The earlier files stay, but are
        no longer read.
        """
        committed = self.committed()
        return self.replace({name: self.table(name, committed) for name in WAREHOUSE_TABLES}, "compact")

    def replace(self, tables: dict[str, DataFrame], kind: str = "merge") -> str:
        """Put `tables` in the place of all current rows at once; returns the attempt."""
        attempt = uuid.uuid4().hex[:16]
        for name, table in tables.items():
            keys = [f.name for f in SCHEMAS[name].fields[:2]]
            self.append(name, table.withColumn("load_run", F.lit("all")), attempt, keys)
        self.commit_change(attempt, kind)
        return attempt


@dataclass
class Load:
    """One load attempt of the pending runs of a raw-bars batch.

    `run()` does every step.  The steps are public so that a caller (or a
    recovery drill) can run them one at a time: seed_dimensions, insert_facts,
    commit.  Runs of the same `source` committed before are skipped; with
    `whole_runs` false their rows are read again, for callers that get a run in
    pieces.

    The batch is read twice: for the counts of its runs, and for the rows it
    offers, which are written once and serve all further steps.
    """

    warehouse: Warehouse
    raw: DataFrame
    company_names: DataFrame
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    whole_runs: bool = True
    source: str = "raw_bars"

    def __post_init__(self):
        wh = self.warehouse
        done = wh.committed()
        skip = {c.run_date for c in done if c.source == self.source} if self.whole_runs else set()
        counts = [r for r in ld.run_counts(self.raw).collect() if r.run_date not in skip]
        self.counts = wh.spark.createDataFrame(counts, "run_date date, n_read long, n_rejected long")
        self.pending = sorted(r.run_date for r in counts)
        self.dim_sector = wh.table("dim_sector", done)
        self.dim_stock = wh.table("dim_stock", done)
        self.fact = wh.table("fact_prices", done)
        self.sector_base, self.stock_base = wh.key_marks() if done else (None, None)

    @cached_property
    def offered(self) -> DataFrame:
        """The rows that the pending runs offer, read from where they were written."""
        path = f"{self.warehouse.root}/staged/{self.attempt}"
        ld.offered_rows(self.raw.where(F.col("run_date").isin(self.pending))).write.parquet(path)
        return self.warehouse.spark.read.parquet(path)

    def _base(self, value: int) -> DataFrame:
        return self.warehouse.spark.createDataFrame([(value,)], "_base long")

    def seed_sectors(self) -> None:
        """Append the sector names not stored yet, each with a fresh unique key.

        New keys start above every key in use.  The first load of a warehouse
        finds that mark by scanning the stored keys (the facts included, as
        orphan bars may use keys no stock has); every commit records the next
        free keys, so later loads read them from the log instead.
        """
        wh, a = self.warehouse, self.attempt
        if self.sector_base is None:
            self.sector_base = ld.next_key_base((self.dim_sector, "sector_id"),
                                                (self.dim_stock, "sector_id")).first()["_base"]
        wh.append("dim_sector", ld.new_sectors(self.offered, self.dim_sector,
                                               self._base(self.sector_base)), a)

    def seed_dimensions(self) -> None:
        """Append new sector names, then new tickers."""
        wh, a = self.warehouse, self.attempt
        self.seed_sectors()
        all_sectors = self.dim_sector.unionByName(
            wh.batches("dim_sector", [a]).select("sector_id", "sector_name"))
        if self.stock_base is None:
            self.stock_base = ld.next_key_base((self.dim_stock, "stock_id"),
                                               (self.fact, "stock_id")).first()["_base"]
        stocks = ld.new_stocks(self.offered, self.company_names, self.dim_stock, all_sectors,
                               self._base(self.stock_base))
        wh.append("dim_stock", stocks, a)

    def new_rows(self) -> DataFrame:
        """The first storable row of every bar key not stored yet.

        Bars of stocks that aren't seeded yet have no stock_id.
        """
        return ld.new_rows(self.offered, self.seeded_stocks(), self.fact)

    def seeded_stocks(self) -> DataFrame:
        """The stored stocks and those that this attempt has added."""
        added = self.warehouse.batches("dim_stock", [self.attempt])
        return self.dim_stock.unionByName(added.select(*[f.name for f in SCHEMAS["dim_stock"].fields]))

    def insert_facts(self, new: DataFrame | None = None) -> None:
        """Append the new bars: `new`, if the caller has them already."""
        rows = (self.new_rows() if new is None else new).select("stock_id", F.col("bar_date").alias("date"), "open", "high",
                               "low", "close", "volume", F.col("run_date").alias("load_run"))
        self.warehouse.append("fact_prices", rows, self.attempt, sort_cols=("stock_id", "date"))

    def report(self) -> DataFrame:
        """Per pending run: rows read, rejected, offered, inserted and skipped."""
        inserted = (self.warehouse.batches("fact_prices", [self.attempt])
                    .select(F.col("load_run").cast("date").alias("run_date")))
        return ld.load_counts(self.counts, inserted)

    def _next_key(self, name: str, key: str, base: int | None) -> int | None:
        """The next free key after this attempt's new rows; None where nothing was seeded."""
        if base is None:
            return None
        last = self.warehouse.batches(name, [self.attempt]).agg(F.max(key)).first()[0]
        return base if last is None else max(base, last + 1)

    def commit(self) -> None:
        """Write the log rows, with the next free keys."""
        self.sector_base, self.stock_base = sector, stock = self._next_keys()
        self.warehouse.commit(self.report().select(
            *REPORT_COLUMNS, F.lit(sector).cast("bigint").alias("next_sector_id"),
            F.lit(stock).cast("bigint").alias("next_stock_id")), self.attempt, self.source)

    def commit_seeds(self) -> None:
        """Make seeded dimension rows visible without marking any run as loaded."""
        self.warehouse.commit_change(self.attempt, next_keys=self._next_keys())

    def _next_keys(self) -> tuple[int | None, int | None]:
        return (self._next_key("dim_sector", "sector_id", self.sector_base),
                self._next_key("dim_stock", "stock_id", self.stock_base))

    def run(self) -> DataFrame:
        if self.pending:
            self.seed_dimensions()
            self.insert_facts()
            self.commit()
        return (self.warehouse.log().where(F.col("attempt") == F.lit(self.attempt))
                .select(*REPORT_COLUMNS))

    def run_each(self) -> None:
        """Load the pending runs one at a time in date order, each with seeds, bars and a commit of its own.

        The batch and the stored bars are read once for all runs, not once for
        each: that tells the run that first names each stock and sector, and
        the one that inserts each bar.  A stop keeps the runs committed so far.
        """
        if not self.pending:
            return
        wh, staged = self.warehouse, f"{self.warehouse.root}/staged/{self.attempt}"
        self.new_rows().drop("stock_id").hint("rebalance", "run_date").write.partitionBy("run_date").parquet(f"{staged}-bars")
        ld.first_named(self.offered).write.parquet(f"{staged}-names")
        bars, names = (wh.spark.read.parquet(f"{staged}-{part}") for part in ("bars", "names"))
        for run in self.pending:
            one, of_run = copy.copy(self), F.col("run_date") == F.lit(run)
            one.attempt, one.pending = uuid.uuid4().hex[:16], [run]
            one.counts, one.offered = self.counts.where(of_run), names.where(of_run)
            done = wh.committed()
            one.dim_sector, one.dim_stock = wh.table("dim_sector", done), wh.table("dim_stock", done)
            one.seed_dimensions()
            one.insert_facts(bars.where(of_run).join(one.seeded_stocks().select("ticker", "stock_id"), "ticker"))
            one.commit()
            self.sector_base, self.stock_base = one.sector_base, one.stock_base


def load_runs(warehouse: Warehouse, raw: DataFrame, company_names: DataFrame) -> DataFrame:
    """Load every run of `raw` not committed yet; returns the load report of those runs.

    Re-running on the same inputs after a finished load inserts nothing; after
    a stopped load it completes the pending runs exactly once.
    """
    return Load(warehouse, raw, company_names).run()


def facts_with_ticker(warehouse: Warehouse) -> DataFrame:
    """Final fact rows whose stock is in the final stock table, with the ticker."""
    done = warehouse.committed()
    stocks = warehouse.table("dim_stock", done).select("stock_id", "ticker")
    return warehouse.table("fact_prices", done).join(stocks, "stock_id").select(
        "ticker", "date", "open", "high", "low", "close", "volume")


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Row counts of the three warehouse tables."""
    done = warehouse.committed()
    parts = [warehouse.table(t, done).agg(F.count("*").alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
