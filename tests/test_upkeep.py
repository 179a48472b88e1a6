"""Upkeep of a warehouse: restated prices, catching up, compaction, audit, sector moves and the backtest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import history as hist
from barlake.operators import load as ld
from barlake.operators import sectors as sec
from barlake.operators.indicators import PANEL_COLUMNS, indicator_panel, volume_anomaly
from barlake.operators.reports import anomaly_timeline, sector_drawdown
from barlake.operators.star import star_join
from barlake.plans import upkeep
from barlake.plans.dashboard import page_tables
from barlake.plans.indicator_store import IndicatorStore
from barlake.plans.upkeep_sql import UPKEEP_SQL
from barlake.plans.warehouse import REPORT_COLUMNS, Load, Warehouse
from barlake.sources.tables import (COMPANY_NAMES, DIM_SECTOR, DIM_STOCK, FACT_PRICES, FEED_ROWS, UNIVERSE,
                                    WAREHOUSE_TABLES)
from tests.fixtures import d, money, raw_rows, star, write_tables
from tests.oracle import assert_same, duck

ONE_CALL = ("restate_prices", "catch_up", "sector_history", "warehouse_audit", "price_versions", "crossover_backtest",
            "merge_twins")


@pytest.mark.parametrize("dataset", ("odd", "sf0.001"))
@pytest.mark.parametrize("name", ONE_CALL)
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    assert_same(getattr(upkeep, name)(spark, folder).toPandas(), duck(folder, UPKEEP_SQL[name]))


@pytest.fixture
def folder(spark, scratch_dir):
    """Two stored bars of AAA and, in made-up deliveries, a split that halves its prices."""
    fact, stock, sector = star(spark, [("AAA", "2026-04-30", 100.0, 10), ("AAA", "2026-05-01", 102.0, 10)])
    raw = raw_rows(spark, [
        ("2026-05-04", 1, "2026-05-01", "AAA", "Tech", 102.0, 10.0),
        ("2026-05-05", 1, "2026-05-01", "AAA", "Tech", 51.0, 20.0),
        ("2026-05-05", 2, "2026-05-04", "AAA", "Tech", 52.0, 20.0),
        ("2026-05-06", 1, "2026-05-04", "AAA", "Tech", None, 20.0),     # incomplete: corrects nothing
        ("2026-05-06", 2, "2026-05-05", "BBB", "Tech", 7.0, 5.0)])
    feed = spark.createDataFrame([(d("2026-05-08"), "AAA", "2026-05-07", 5.0, 5.0, 5.0, 53.0, 1.0)], FEED_ROWS)
    return write_tables(f"{scratch_dir}/data", fact_prices=fact, dim_stock=stock, dim_sector=sector, raw_bars=raw,
                        feed_rows=feed, company_names=spark.createDataFrame([], COMPANY_NAMES),
                        universe=spark.createDataFrame([("AAA", "Tech"), ("CCC", "Tech"), ("DDD", "Tech")], UNIVERSE))


def _closes(rows):
    return sorted((r.ticker, r.date.isoformat(), float(r.close)) for r in rows)


def _files(warehouse):
    """How many files the current bars are read from."""
    return warehouse.table("fact_prices").select(F.input_file_name()).distinct().count()


def test_restated_bars_replace_stored_ones_at_once(spark, folder, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/wh"
    old = [("AAA", "2026-04-30", 100.0), ("AAA", "2026-05-01", 102.0), ("AAA", "2026-05-04", 52.0), ("BBB", "2026-05-05", 7.0)]
    with monkeypatch.context() as stop:
        stop.setattr(Warehouse, "commit_change", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upkeep.restate_prices(spark, folder, target)
    warehouse = Warehouse(spark, target, base_dir=folder)
    assert _closes(upkeep.restated_report(warehouse).collect()) == old        # stopped: the old state
    new = [(t, day, 51.0 if day == "2026-05-01" else close) for t, day, close in old]
    for _ in range(2):
        rows = upkeep.restate_prices(spark, folder, target).collect()
        assert _closes(rows) == new
        assert [r.date for r in rows if r.is_restated] == [dt.date(2026, 5, 1)]
        assert warehouse.version() == 2                                     # a load and one correction

    warehouse.compact()
    assert _closes(upkeep.restated_report(warehouse).collect()) == new
    assert _files(warehouse) == 1
    assert Load(warehouse, spark.read.parquet(f"{folder}/raw_bars.parquet"),
                spark.createDataFrame([], COMPANY_NAMES)).pending == []


def test_catch_up_takes_folders_and_loads_nothing_twice(spark, folder, scratch_dir):
    landed, target = f"{scratch_dir}/landed", f"{scratch_dir}/current"
    shape = "Date string, Open double, High double, Low double, Close double, Volume double, Dividends double"
    for ticker, day in (("CCC", "2026-05-08T00:00:00-04:00"), ("DDD", "Invalid date")):
        spark.createDataFrame([(day, 1.0, 1.0, 1.0, 2.004, 3.0, None)], shape).write.parquet(
            f"{landed}/run_date=2026-05-11/ticker={ticker}")
    results = [upkeep.catch_up(spark, folder, target, landed).collect() for _ in range(2)]
    assert sorted(results[0]) == sorted(results[1])
    assert {r.ticker: (r.n_bars, r.last_close) for r in results[0]} == {"AAA": (4, 53.0), "BBB": (1, 7.0), "CCC": (1, 2.0)}
    warehouse = Warehouse(spark, f"{target}/warehouse", base_dir=folder)
    assert warehouse.version() == 2
    status = {r.ticker: r.status for r in spark.read.parquet(f"{target}/feed_status").where("run_date = '2026-05-11'").collect()}
    assert status == {"AAA": "empty", "CCC": "ok", "DDD": "failed"}
    version, pages = upkeep.current_pages(spark, f"{target}/pages")
    assert version == 2 and spark.read.parquet(f"{target}/pages/log.parquet").count() == 1
    assert spark.read.parquet(f"{target}/pages/{pages}/indicator_panel.parquet").count() == 6


def test_page_tables_share_the_written_indicators(spark, scratch_dir):
    joined = star_join(*star(spark, [("AAA", f"2026-05-{day:02d}", 10.0 + day, 500 if day == 20 else 10) for day in range(1, 22)]))
    upkeep.write_pages(joined, f"{scratch_dir}/pages", 1)
    folder = f"{scratch_dir}/pages/{upkeep.current_pages(spark, f'{scratch_dir}/pages')[1]}"
    panel = spark.read.parquet(f"{folder}/indicator_panel.parquet")
    expected = indicator_panel(joined)
    assert sorted(panel.collect()) == sorted(expected.select(*PANEL_COLUMNS).collect())
    for name, table in (("sector_compare_report", sec.sector_comparison(expected)),
                        ("anomaly_timeline", anomaly_timeline(volume_anomaly(expected), spikes_only=True))):
        rows = spark.read.parquet(f"{folder}/{name}.parquet").collect()
        assert rows and sorted(rows) == sorted(table.collect())
    plan = page_tables(joined, panel)["sector_compare_report"]._jdf.queryExecution().optimizedPlan().toString()
    assert "lag(" not in plan                                               # no second pass over each stock's bars


def test_compaction_keeps_rows_and_file_count(spark, folder, scratch_dir):
    target = f"{scratch_dir}/small"
    got = upkeep.compact_warehouse(spark, folder, target).toPandas()
    assert_same(got, duck(folder, UPKEEP_SQL["compact_warehouse"]), keys=["month"])
    assert _files(Warehouse(spark, target, base_dir=folder)) == 1


def test_runs_loaded_in_turn_share_one_read_of_the_stored_bars(spark, folder, scratch_dir, monkeypatch):
    raw, names = spark.read.parquet(f"{folder}/raw_bars.parquet"), spark.createDataFrame([], COMPANY_NAMES)
    alone, shared = (Warehouse(spark, f"{scratch_dir}/{name}", base_dir=folder) for name in ("alone", "shared"))
    for run in ("2026-05-04", "2026-05-05", "2026-05-06"):
        Load(alone, raw.where(F.col("run_date") == run), names).run()
    reads, in_reach = [], ld.facts_in_reach
    monkeypatch.setattr(ld, "facts_in_reach", lambda *tables: reads.append(tables) or in_reach(*tables))
    upkeep.compact_warehouse(spark, folder, shared.root)
    assert len(reads) == 1
    counts = [sorted(w.log().where("run_date IS NOT NULL").select(*REPORT_COLUMNS).collect()) for w in (alone, shared)]
    assert len(counts[0]) == 3 and counts[0] == counts[1]
    for name in WAREHOUSE_TABLES:
        assert sorted(alone.table(name).collect(), key=str) == sorted(shared.table(name).collect(), key=str)
    assert Load(shared, raw, names).pending == []


def test_each_rule_has_an_offender(spark, scratch_dir):
    bar = lambda stock, day, o, h, low, c: (stock, d(day), money(o), money(h), money(low), money(c), 1)
    facts = spark.createDataFrame([
        bar(0, "2026-01-01", 2, 3, 1, 2), bar(0, "2026-01-02", None, None, None, None),
        bar(0, "2026-01-05", 2, 3, 1, 2), bar(0, "2026-01-05", 2, 3, 1, 2), bar(9, "2026-01-01", 2, 3, 1, 2),
        bar(1, "2026-01-01", 2, 1, 1, 1), bar(1, "2026-01-02", 2, 3, 3, None), bar(1, "2026-01-05", 0, None, None, 1)], FACT_PRICES)
    stocks = spark.createDataFrame([(0, "A", "A", 0), (1, "B", "B", 0), (2, "B", "B", 0), (3, "C", "C", None), (4, "D", "D", 7)], DIM_STOCK)
    sectors = spark.createDataFrame([(0, "Tech"), (1, "Food"), (2, "Food")], DIM_SECTOR)
    rows = {(r.rule, r.sector_id, r.stock_id, r.date and r.date.day) for r in hist.broken_rules(facts, stocks, sectors).collect()}
    assert rows == {
        ("sector_name_repeated", 1, None, None), ("sector_name_repeated", 2, None, None),
        ("ticker_repeated", None, 1, None), ("ticker_repeated", None, 2, None),
        ("stock_without_sector", None, 3, None), ("stock_without_sector", None, 4, None),
        ("bar_repeated", None, 0, 5), ("bar_without_stock", None, 9, 1),
        ("bar_price_wrong", None, 1, 1), ("bar_price_wrong", None, 1, 2), ("bar_price_wrong", None, 1, 5)}
    folder = write_tables(f"{scratch_dir}/unsound", fact_prices=facts, dim_stock=stocks, dim_sector=sectors)
    assert upkeep.warehouse_audit(spark, folder, f"{scratch_dir}/audit").count() == len(rows)
    assert spark.read.parquet(f"{scratch_dir}/audit/fact_prices.parquet").where("rule = 'bar_repeated'").count() == 2
    sound = hist.broken_rules(facts.where("stock_id = 0 AND date < '2026-01-05'"), stocks.where("stock_id = 0"), sectors.where("sector_id = 0"))
    assert sound.count() == 0


def test_sector_moves(spark):
    sectors = spark.createDataFrame([(0, "Food"), (1, "Tech")], DIM_SECTOR)
    stocks = spark.createDataFrame([(0, "AAA", "", 0), (1, "BBB", "", None), (2, "IDLE", "", 1)], DIM_STOCK)
    raw = raw_rows(spark, [(run, n, "bad date", ticker, sector, None, None) for n, (run, ticker, sector) in enumerate([
        ("2026-05-04", "AAA", "Food"), ("2026-05-05", "AAA", "Tech"), ("2026-05-05", "AAA", "Food"),      # a tie: Food
        ("2026-05-05", "AAA", "Tech"), ("2026-05-05", "AAA", "Food"), ("2026-05-07", "AAA", "Tech"),
        ("2026-05-08", "AAA", "tech"), ("2026-05-04", "BBB", "Tech"), ("2026-05-08", "BBB", "Tech")])])
    rows = {(r.ticker, r.sector_name, *(x and x.day for x in (r.valid_from, r.valid_to))) for r in
            hist.sector_history(raw, stocks, sectors).collect()}
    assert rows == {("AAA", "Food", None, 7), ("AAA", "Tech", 7, 8), ("AAA", "tech", 8, None),
                    ("BBB", "Tech", 4, None), ("IDLE", "Tech", None, None)}


def test_backtest_by_hand(spark):
    bars = [("AAA", f"2026-01-{k:02d}", c, 1) for k, c in enumerate([2, 2, 4, 0, 2, 2, 8], 1)]
    (row,) = hist.crossover_backtest(star_join(*star(spark, bars)), short=1, long=2).collect()
    # Without the zero: 2 2 4 2 2 8.  Above its mean of two only at 4; equal means are not above.
    assert tuple(row) == ("AAA", 5, 1, 1, 0.5, 4.0)


def test_zero_bases_and_oversize_values(spark):
    joined = star_join(*star(spark, [("AAA", "2026-01-01", 0, 1), ("AAA", "2026-01-02", 5, 1), ("AAA", "2026-01-05", 4, 1)]))
    close = sec.sector_avg_close(joined)
    assert [r.normalized for r in sec.sector_index(close).collect()] == [None] * 3
    assert sector_drawdown(close).first().max_drawdown_pct == -20.0
    large = raw_rows(spark, [("2026-05-04", 1, "2026-05-04", "AAA", "Tech", 1e12, 1.0)])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        ld.type_fact_rows(large).select(F.max("close")).collect()


def test_twins_are_merged_at_once(spark, scratch_dir, monkeypatch):
    # Made-up twins: "aaa " has fewer bars than AAA and one of them on a day of its own; "tech" is a twin of Tech.
    fact, stock, sector = star(spark, [("AAA", "2026-05-01", 1.0, 1), ("AAA", "2026-05-04", 2.0, 1), ("AAA", "2026-05-05", 3.0, 1),
                                       ("aaa ", "2026-05-04", 9.0, 1), ("aaa ", "2026-05-06", 4.0, 1),
                                       ("BBB", "2026-05-01", 7.0, 1)], stocks={"BBB": "tech"})
    base = write_tables(f"{scratch_dir}/base", fact_prices=fact, dim_stock=stock, dim_sector=sector,
                        raw_bars=raw_rows(spark, []), company_names=spark.createDataFrame([], COMPANY_NAMES))
    target = f"{scratch_dir}/wh"
    warehouse = Warehouse(spark, target, base_dir=base)
    store = IndicatorStore(warehouse)
    store.update(stock, sector)
    with monkeypatch.context() as stop:
        stop.setattr(Warehouse, "commit_change", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.merge_twins(spark, base, target)
    assert (warehouse.table("fact_prices").count(), warehouse.table("dim_stock").count()) == (6, 3)
    want = [("AAA", "2026-05-01", 1.0), ("AAA", "2026-05-04", 2.0), ("AAA", "2026-05-05", 3.0), ("AAA", "2026-05-06", 4.0),
            ("BBB", "2026-05-01", 7.0)]
    for _ in range(2):
        rows = upkeep.merge_twins(spark, base, target).collect()
        assert _closes(rows) == want and {r.sector_name for r in rows} == {"Tech"}
        assert warehouse.version() == 1
    assert [r.sector_name for r in warehouse.table("dim_sector").collect()] == ["Tech"]
    store.update(warehouse.table("dim_stock"), warehouse.table("dim_sector"))
    assert _closes(store.current().collect()) == want
