"""The warehouse load: first write wins, seeding, rejects, idempotence and restart."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators import load as ld
from barlake.operators.star import star_join
from barlake.plans import loading
from barlake.plans.loading import resume_load
from barlake.plans.warehouse import Load, Warehouse, facts_with_ticker, load_runs, table_counts
from barlake.sources.files import read_raw_bars_csv
from barlake.sources.tables import COMPANY_NAMES, read_table
from tests.fixtures import raw_rows, star, write_tables

NAN = math.nan


@pytest.fixture
def base(spark, scratch_dir):
    """A stored warehouse: AAA (stock 0, with a bar on 2026-05-01), BBB (stock 1),
    and one orphan bar of stock 7."""
    fact, stock, sector = star(spark, [("AAA", "2026-05-01", 10.0, 100),
                                       ("BBB", "2026-05-01", 20.0, 200)])
    orphan = spark.createDataFrame([(7, fact.first().date, None, None, None, None, 5)],
                                   fact.schema)
    return write_tables(f"{scratch_dir}/base", fact_prices=fact.unionByName(orphan),
                        dim_stock=stock, dim_sector=sector)


@pytest.fixture
def names(spark):
    return spark.createDataFrame([("CCC", " Cee Corp ")], COMPANY_NAMES)


def _batch(spark):
    # Made-up raw rows: copies, restatements, bad dates, missing volume, odd tickers.
    return raw_rows(spark, [
        ("2026-05-04", 1, "2026-05-01", "AAA", "Tech", 99.0, 1.0),     # stored key: skipped
        ("2026-05-04", 2, "2026-05-04", "AAA", "Tech", 11.0, 12.0),    # inserted, volume 12
        ("2026-05-04", 3, "2026-05-04", "AAA", "Tech", 11.5, 13.0),    # later in batch: skipped
        ("2026-05-04", 4, "2026-05-04", "CCC", "Energy", 5.0, 7.0),    # new stock, new sector
        ("2026-05-04", 5, "2026-02-30", "DDD", "Retail", 1.0, 1.0),    # bad date, still seeds
        ("2026-05-04", 6, "2026-05-04", "EEE", "Retail", 1.0, None),   # no volume
        ("2026-05-04", 7, "2026-05-04", "FFF", "Retail", NAN, NAN),    # NaN volume
        ("2026-05-04", 8, "2026-05-04", "GGG", "Retail", NAN, 3.0),    # NaN price stored NULL
        ("2026-05-05", 1, "2026-05-05", "CCC", " Energy", 6.0, 8.0),   # second sector ignored
        ("2026-05-05", 2, "2026-05-04", "CCC", "Energy", 9.0, 9.0),    # key stored by run 1
        ("2026-05-05", 3, "2026-05-05", "aaa", "Tech", 1.0, 1.0),      # other ticker (case)
    ])


def _facts(wh):
    return {(r.ticker, r.date.isoformat()): r for r in facts_with_ticker(wh).collect()}


def test_first_write_wins_and_rejects(spark, base, names, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", base_dir=base)
    report = {r.run_date.isoformat(): r for r in load_runs(wh, _batch(spark), names).collect()}
    facts = _facts(wh)
    assert float(facts[("AAA", "2026-05-01")].close) == 10.0
    assert float(facts[("AAA", "2026-05-04")].close) == 11.0
    assert facts[("AAA", "2026-05-04")].volume == 12
    assert float(facts[("CCC", "2026-05-04")].close) == 5.0
    assert facts[("GGG", "2026-05-04")].close is None
    assert ("DDD", "2026-02-30") not in facts and ("EEE", "2026-05-04") not in facts
    assert ("aaa", "2026-05-05") in facts
    r1, r2 = report["2026-05-04"], report["2026-05-05"]
    assert (r1.n_read, r1.n_rejected, r1.n_attempted, r1.n_inserted, r1.n_skipped) == \
           (8, 3, 5, 3, 2)
    assert (r2.n_read, r2.n_rejected, r2.n_attempted, r2.n_inserted, r2.n_skipped) == \
           (3, 0, 3, 2, 1)


def test_seeding(spark, base, names, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", base_dir=base)
    load_runs(wh, _batch(spark), names)
    sectors = {r.sector_name: r.sector_id for r in wh.table("dim_sector").collect()}
    assert {"Tech", "Energy", " Energy", "Retail"} <= set(sectors)
    assert len(set(sectors.values())) == len(sectors)
    stocks = {r.ticker: r for r in wh.table("dim_stock").collect()}
    assert stocks["CCC"].company == " Cee Corp "
    assert stocks["DDD"].company == "DDD"
    assert stocks["CCC"].sector_id == sectors["Energy"]
    ids = [r.stock_id for r in stocks.values()]
    assert len(set(ids)) == len(ids) and 7 not in ids  # the orphan bar's key stays unused
    assert stocks["AAA"].stock_id == 0


def test_second_load_inserts_nothing(spark, base, names, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", base_dir=base)
    load_runs(wh, _batch(spark), names)
    before = sorted(facts_with_ticker(wh).collect())
    counts = sorted(table_counts(wh).collect())
    again = load_runs(wh, _batch(spark), names)
    assert again.count() == 0
    assert sorted(facts_with_ticker(wh).collect()) == before
    assert sorted(table_counts(wh).collect()) == counts


def test_stopped_attempt_is_invisible_and_restart_completes(spark, base, names, scratch_dir):
    whole = Warehouse(spark, f"{scratch_dir}/whole", base_dir=base)
    load_runs(whole, _batch(spark), names)
    expected = sorted(facts_with_ticker(whole).collect())

    wh = Warehouse(spark, f"{scratch_dir}/wh", base_dir=base)
    first = _batch(spark).where(F.col("run_date") == "2026-05-04")
    load_runs(wh, first, names)
    stopped = Load(wh, _batch(spark), names)
    stopped.seed_dimensions()
    stopped.insert_facts()          # stopped before the commit
    assert wh.table("dim_stock").where("ticker = 'aaa'").count() == 0
    assert sorted(resume_load(wh, _batch(spark), names).collect()) == expected
    assert sorted(resume_load(wh, _batch(spark), names).collect()) == expected
    stocks = wh.table("dim_stock").collect()
    assert len({r.ticker for r in stocks}) == len(stocks)
    ids = [r.stock_id for r in stocks]          # second load took its keys from the log
    assert len(set(ids)) == len(ids) and 7 not in ids


def test_split_input_gives_same_rows(spark, base, names, scratch_dir):
    batch = _batch(spark)
    wh = Warehouse(spark, f"{scratch_dir}/wh", base_dir=base)
    load_runs(wh, batch.repartition(4).orderBy(F.rand(3)), names)
    other = Warehouse(spark, f"{scratch_dir}/other", base_dir=base)
    load_runs(other, batch.coalesce(1), names)
    assert sorted(facts_with_ticker(wh).collect()) == sorted(facts_with_ticker(other).collect())


def test_type_fact_rows(spark):
    rows = {r.line_no: r for r in ld.type_fact_rows(_batch(spark)).collect()
            if r.run_date.isoformat() == "2026-05-04"}
    assert rows[5].reject_reason == "bad_date" and rows[5].bar_date is None
    assert rows[6].reject_reason == "no_volume" and rows[7].reject_reason == "no_volume"
    assert rows[2].volume == 12 and rows[8].close is None and rows[8].reject_reason is None


def test_ties_to_even_on_the_double(spark):
    raw = raw_rows(spark, [("2026-05-04", 1, "2026-05-04", "A", "S", 1.005, 1.0),
                           ("2026-05-04", 2, "2026-05-04", "A", "S", 2.675, 1.0),
                           ("2026-05-04", 3, "2026-05-04", "A", "S", -0.125, 1.9)])
    rows = {r.line_no: r for r in ld.type_fact_rows(raw).collect()}
    # rint(x * 100) / 100 on the double: 100.49999… → 1.00, 267.5 → 2.68, −12.5 → −0.12
    assert [float(rows[i].close) for i in (1, 2, 3)] == [1.0, 2.68, -0.12]
    assert rows[3].volume == 1


def test_dense_keys_after_base(spark):
    new = spark.createDataFrame([(n,) for n in ["b", "a", "c"]], "name string")
    base = spark.createDataFrame([(41,)], "_base long")
    keyed = {r.name: r.k for r in ld.assign_keys(new, "k", [F.asc("name")], base).collect()}
    assert keyed == {"a": 41, "b": 42, "c": 43}


def _stored(base, names, batch):
    """The stored tables with a batch and names beside them, as one table folder."""
    return write_tables(base, raw_bars=batch, company_names=names)


def test_seeding_twice_appends_nothing(spark, base, names, scratch_dir):
    folder = _stored(base, names, _batch(spark))
    for seed, key in ((loading.seed_sectors, "sector_name"), (loading.seed_stocks, "ticker")):
        target = f"{scratch_dir}/{seed.__name__}"
        first = {r[key]: r for r in seed(spark, folder, target).collect()}
        again = {r[key]: r for r in seed(spark, folder, target).collect()}
        assert any(r.is_new for r in first.values())
        assert not any(r.is_new for r in again.values())
        assert {k: r[1] for k, r in first.items()} == {k: r[1] for k, r in again.items()}


def test_seeds_leave_runs_to_load(spark, base, names, scratch_dir):
    folder = _stored(base, names, _batch(spark))
    target = f"{scratch_dir}/target"
    loading.seed_stocks(spark, folder, target)
    seeded = sorted(loading.load_warehouse(spark, folder, target).collect())
    assert seeded == sorted(loading.load_warehouse(spark, folder).collect())
    assert seeded == sorted(loading.load_warehouse(spark, folder, target).collect())
    counts = {r.table_name: r.n_rows
              for r in spark.read.parquet(f"{target}/table_counts").collect()}
    assert counts["fact_prices"] == 8           # three stored, one of them an orphan, five new


def test_refresh_again_and_after_a_stop_inserts_nothing_twice(spark, data_root, scratch_dir):
    folder, target = f"{data_root}/sf0.001", f"{scratch_dir}/refresh"
    loading.ingest_feeds(spark, folder, out_dir=target)
    stopped = Load(Warehouse(spark, f"{target}/warehouse", base_dir=folder),
                   read_raw_bars_csv(spark, f"{target}/raw_bars"),
                   read_table(spark, folder, "company_names"))
    stopped.seed_dimensions()
    stopped.insert_facts()          # stopped before the commit
    first = loading.daily_refresh(spark, folder, target).toPandas()
    again = loading.daily_refresh(spark, folder, target).toPandas()
    assert len(first) == len(again) == loading.daily_refresh(spark, folder).count()
    assert not again.duplicated(["ticker", "date"]).any()


def test_late_bars_change_only_what_their_windows_reach(spark):
    days = [f"2025-{month:02d}-{day:02d}" for month in range(1, 7) for day in range(1, 29)]
    fact, stock, sector = star(spark, [
        (ticker, day, 50 + (i * 7 + shift) % 31, 100 + (i * 13) % 17)
        for shift, ticker in enumerate(("AAA", "BBB", "CCC")) for i, day in enumerate(days)])
    late = fact.where("stock_id = 0 AND date = '2025-04-03' OR stock_id = 1 AND date >= '2025-06-20'")
    got = loading.changed_indicators(fact, late, stock, sector)
    whole = ind.indicator_panel(star_join(fact, stock, sector)).select(*ind.PANEL_COLUMNS)
    want = whole.where("ticker = 'AAA' AND date >= '2025-04-03' OR ticker = 'BBB' AND date >= '2025-06-20'")
    assert sorted(got.collect()) == sorted(want.collect())
