"""Streaming jobs reach the batch result whatever the arrival order of files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlake.operators import indicators as ind
from barlake.operators import ingest as ig
from barlake.operators.star import star_join
from barlake.plans import loading, views
from barlake.plans.warehouse import Warehouse
from barlake.sources.tables import COMPANY_NAMES, FEED_ROWS, UNIVERSE, read_table
from barlake.streaming import live
from tests.fixtures import raw_rows, star, write_tables

BARS = [("AAA", f"2025-01-{day:02d}", 100 + (day * 7) % 13, 100 * (1 + (day * 5) % 7))
        for day in range(1, 29)] + \
       [("BBB", f"2025-01-{day:02d}", 50 + (day * 3) % 11, 10 * (1 + (day * 3) % 9))
        for day in range(2, 29, 2)]

ARRIVALS = [(20, 28), (1, 9), (10, 19)]   # later days land first


def _land(df, folder: str, name: str) -> None:
    """Write one file of rows into the landing folder."""
    pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False),
                   f"{folder}/{name}.parquet")


def test_live_indicators_equal_batch_after_late_files(spark, scratch_dir):
    fact, stock, sector = star(spark, BARS)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/live"
    os.makedirs(landing)
    current = None
    for i, (lo, hi) in enumerate(ARRIVALS):
        _land(fact.where(f"day(date) BETWEEN {lo} AND {hi}"), landing, f"bars-{i}")
        current = live.run_live_indicators(spark, landing, "bars-*.parquet", stock, sector, work)
        if i == 0:
            first = {(r.ticker, r.date.day): r.prev_close_price
                     for r in live.live_daily_returns(current).collect()}
            assert first[("AAA", 20)] is None   # no earlier bar has arrived yet
    batch = ind.indicator_panel(star_join(fact, stock, sector))
    assert sorted(live.live_daily_returns(current).collect()) == \
        sorted(ind.daily_returns(batch).collect())
    spikes = ind.volume_spikes(batch).select("date", "ticker", "sector_name", "actual_volume",
                                             "avg_volume_20d", "volume_ratio")
    assert sorted(live.live_volume_spikes(current).collect()) == sorted(spikes.collect())


def test_feed_monitor_equals_batch_status(spark, scratch_dir):
    r1, r2 = dt.date(2026, 6, 22), dt.date(2026, 6, 23)
    # Made-up provider rows, one landed file per download.
    rows = [(r1, "AAA", "2026-06-19", 1.0, 1.0, 1.0, 1.0, 1.0),
            (r1, "BBB", "#######", 1.0, 1.0, 1.0, 1.0, 1.0),
            (r2, "AAA", "2026-06-22 00:00:00", 1.0, 1.0, 1.0, 1.0, 1.0),
            (r2, "ZZZ", "2026-06-22", 1.0, 1.0, 1.0, 1.0, 1.0)]
    universe = spark.createDataFrame([("AAA", "Tech"), ("BBB", "Tech"), ("CCC", "Tech")],
                                     UNIVERSE)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    status = None
    for i, row in enumerate(reversed(rows)):
        _land(spark.createDataFrame([row], FEED_ROWS), landing, f"feed-{i}")
        status = live.run_feed_monitor(spark, landing, "feed-*.parquet", universe,
                                       f"{scratch_dir}/monitor")
    want = ig.feed_status(spark.createDataFrame(rows, FEED_ROWS), universe)
    assert sorted(status.collect()) == sorted(want.collect())


def test_streams_read_dataset_folders_and_runs_in_pieces(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/tables"
    for name in ("fact_prices", "raw_bars", "feed_rows", "universe", "dim_stock", "dim_sector",
                 "company_names"):
        table = read_table(spark, f"{data_root}/sf0.001", name)
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for stream, batch in ((live.stream_daily_returns, views.daily_returns),
                          (live.stream_feed_status, loading.feed_status),
                          (live.stream_load_prices, loading.load_warehouse)):
        want = batch(spark, folder)
        assert sorted(map(repr, stream(spark, folder).select(want.columns).collect())) == \
            sorted(map(repr, want.collect()))


def test_run_that_lands_in_pieces_loses_no_bar(spark, scratch_dir):
    fact, stock, sector = star(spark, [("AAA", "2026-05-01", 10.0, 100)])
    base = write_tables(f"{scratch_dir}/base", fact_prices=fact, dim_stock=stock, dim_sector=sector)
    names = spark.createDataFrame([], COMPANY_NAMES)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/load"
    os.makedirs(landing)
    # Made-up rows of one run, in two files.
    for line, day in enumerate(("2026-05-04", "2026-05-05")):
        _land(raw_rows(spark, [("2026-05-06", line, day, "AAA", "Tech", 11.0, 5.0)]), landing,
              f"bars-{line}")
        bars = live.run_stream_load(spark, landing, "bars-*.parquet",
                                    Warehouse(spark, f"{scratch_dir}/wh", base_dir=base), names, work)
    assert [r.date.day for r in bars.orderBy("date").collect()] == [1, 4, 5]


def test_indicator_feed_replaces_only_what_late_bars_change(spark, scratch_dir, monkeypatch):
    fact, stock, sector = star(spark, [("AAA", f"2026-05-{day:02d}", 10.0 + day, 100) for day in (4, 5, 8)]
                               + [("BBB", "2026-05-04", 7.0, 10)])
    base = write_tables(f"{scratch_dir}/base", fact_prices=fact, dim_stock=stock, dim_sector=sector)
    names = spark.createDataFrame([], COMPANY_NAMES)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/feed"
    os.makedirs(landing)

    def feed():
        return live.run_indicator_feed(spark, landing, "bars-*.parquet", names, work, base_dir=base, files_per_batch=1)

    def written():
        """Rows written by each update, oldest first."""
        counts = spark.read.parquet(f"{work}/warehouse/indicator_rows.parquet").groupBy("version").count()
        return [r["count"] for r in counts.orderBy("version").collect()]

    # Made-up deliveries: a new bar, then a late one with a new stock, then a bar that is stored already.
    runs = [[("2026-05-11", 1, "2026-05-11", "AAA", "Tech", 30.0, 900.0)],
            [("2026-05-12", 1, "2026-05-07", "AAA", "Tech", 20.0, 100.0),
             ("2026-05-12", 2, "2026-05-07", "CCC", "Tech", 5.0, 1.0)],
            [("2026-05-13", 1, "2026-05-07", "AAA", "Tech", 99.0, 100.0)]]
    assert feed().count() == 4
    _land(raw_rows(spark, runs[0]), landing, "bars-0")
    feed()
    assert written() == [4, 1]
    with monkeypatch.context() as stop:
        stop.setattr(live.IndicatorStore, "update", lambda *_: 1 / 0)
        _land(raw_rows(spark, runs[1]), landing, "bars-1")
        with pytest.raises(StreamingQueryException):
            feed()
    feed()
    assert written() == [4, 1, 4]          # AAA from 7 May on, and CCC
    _land(raw_rows(spark, runs[2]), landing, "bars-2")
    current = feed()
    assert written() == [4, 1, 4]
    warehouse = Warehouse(spark, f"{work}/warehouse", base_dir=base)
    batch = ind.indicator_panel(star_join(*[warehouse.table(t) for t in ("fact_prices", "dim_stock", "dim_sector")]))
    assert sorted(map(repr, current.collect())) == sorted(map(repr, batch.select(*ind.PANEL_COLUMNS).collect()))
    assert current.count() == 7
    assert warehouse.log().where("n_read > 0").count() == 3     # the repeated run is loaded once
