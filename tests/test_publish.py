"""What SQL users and the dashboard pages read: every view row by row, bound parameters, whole pages."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators import indicators as ind
from barlake.operators.star import star_join
from barlake.plans import dashboard, publish
from barlake.plans.views_sql import VIEW_SQL
from tests.fixtures import star, write_tables
from tests.oracle import assert_same, duck

LOOSE = {"volatility_30d": 1.01e-4, "avg_daily_return_pct": 1.01e-4}


@pytest.fixture
def folder(spark, scratch_dir):
    """AAA rises and has a volume spike on its last day; BBB falls and has none."""
    bars = [("AAA", "2026-05-04", 10.0, 100), ("AAA", "2026-05-05", 11.0, 100), ("AAA", "2026-05-06", 12.0, 1000),
            ("BBB", "2026-05-04", 4.0, 10), ("BBB", "2026-05-05", 3.0, 10)]
    fact, stock, sector = star(spark, bars, stocks={"BBB": "Food"})
    return write_tables(f"{scratch_dir}/data", fact_prices=fact, dim_stock=stock, dim_sector=sector)


@pytest.mark.parametrize("dataset", ("odd", "sf0.001"))
def test_each_view_holds_the_rows_of_its_query(spark, data_root, dataset):
    path = f"{data_root}/{dataset}"
    publish.publish_views(spark, path)
    for view, query in publish.VIEW_QUERIES.items():
        assert_same(spark.table(view).toPandas(), duck(path, VIEW_SQL[query]), loose=LOOSE)


def test_parameters_are_bound_as_values(spark, folder):
    rows = publish.param_query(spark, folder, "AAA", "2026-05-05").orderBy("date").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 5, 5), "AAA", 11.0, 10.5, 10.5, 10.0, None),
                                        (dt.date(2026, 5, 6), "AAA", 12.0, 11.0, 11.0, 9.0909, 0.6428)]
    assert publish.param_query(spark, folder, "AAA' OR '1'='1", "2026-05-05").isEmpty()
    assert publish.run_query(spark, "SELECT count(*) AS n FROM fact_prices WHERE close > ?", [10]).first().n == 2


def test_overview_page(spark, folder):
    rows = {(r.section, r.rank_no, r.key): (r.label, r.value) for r in dashboard.overview_report(spark, folder).collect()}
    assert rows == {
        ("kpi", 0, "n_stocks"): ("2", 2.0), ("kpi", 0, "n_sectors"): ("2", 2.0),
        ("kpi", 0, "date_range"): ("2026-05-04 → 2026-05-06", None),
        ("sector_return", 1, "Tech"): ("20.0%", 20.0), ("sector_return", 2, "Food"): ("-25.0%", -25.0),
        ("stock", 1, "AAA"): ("Tech | 10.0 → 12.0", 20.0), ("stock", 2, "BBB"): ("Food | 4.0 → 3.0", -25.0)}


def test_anomaly_page(spark, folder):
    rows = {tuple(r) for r in dashboard.anomaly_page(spark, folder).select(
        "section", "rank_no", "date", "key", "sector_name", "value").collect()}
    assert rows == {("kpi", 0, None, "n_days", None, 1.0), ("kpi", 0, None, "n_stocks", None, 1.0),
                    ("kpi", 0, None, "avg_ratio", None, 2.5), ("count", 1, None, "AAA", "Tech", 1.0),
                    ("timeline", 1, dt.date(2026, 5, 6), "AAA", "Tech", 2.5)}


def test_volumes_on_both_sides_of_the_wide_arithmetic(spark, scratch_dir):
    limit = ind.SAFE_VOLUME
    volumes = [limit, limit + 1, limit - 1, 30 * limit, limit]
    tables = star(spark, [("AAA", f"2026-05-{4 + i:02d}", 1.0, v) for i, v in enumerate(volumes)])
    want = []
    for i, volume in enumerate(volumes):
        total, n = sum(volumes[:i + 1]), i + 1
        want.append(((2 * total + n) // (2 * n), (200 * volume * n + total) // (2 * total) / 100, volume * n > 2 * total))
    columns = ["avg_volume_20d", "volume_ratio", "is_volume_spike"]
    panel = ind.indicator_panel(star_join(*tables)).orderBy("date").select(columns)
    assert [tuple(r) for r in panel.collect()] == want
    publish.publish_views(spark, write_tables(f"{scratch_dir}/data", **dict(zip(("fact_prices", "dim_stock", "dim_sector"), tables))))
    assert [tuple(r) for r in spark.table("vw_volume_anomaly").orderBy("date").select(columns).collect()] == want
