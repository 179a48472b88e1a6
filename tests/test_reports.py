"""Global positions, approximate quantiles and the page aggregates."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barlake.operators import reports as rep


def test_positions_are_a_permutation_in_order(spark):
    rows = [(i % 37, f"k{i:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(7)
    ranked = rep.rank_by(df, F.desc("v"), F.asc("k")).collect()
    assert sorted(r.rank_no for r in ranked) == list(range(1, 1001))
    ordered = sorted(ranked, key=lambda r: r.rank_no)
    assert ordered == sorted(ranked, key=lambda r: (-r.v, r.k))


def test_quantiles_within_rank_bound(spark):
    rng = random.Random(5)
    values = {"A": [rng.gauss(0, 2) for _ in range(3000)],
              "B": [rng.expovariate(1.0) for _ in range(400)] + [0.0] * 100,
              "C": [1.5]}
    rows = [(t, v) for t, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "ticker string, r double")
    out = {r.ticker: r for r in rep.return_quantiles(df).collect()}
    for t, vs in values.items():
        s = sorted(vs)
        n = len(s)
        assert out[t].n == n
        for q in rep.QUANTILES:
            got = getattr(out[t], f"p{int(round(q * 100)):02d}")
            positions = [i + 1 for i, v in enumerate(s) if v == got]
            assert positions, (t, q, got)
            assert min(abs(i - q * n) for i in positions) <= max(1, 0.01 * n), (t, q)


def test_anomaly_kpis_on_no_rows(spark):
    empty = spark.createDataFrame([], "date date, ticker string, sector_name string, "
                                      "actual_volume long, avg_volume_20d long, "
                                      "volume_ratio double, is_volume_spike boolean")
    row = rep.anomaly_kpis(empty).collect()[0]
    assert (row.n_days, row.n_stocks, row.avg_ratio) == (0, 0, None)


def test_market_kpis_label(spark):
    df = spark.createDataFrame([("A", "S", "2024-01-02"), ("B", "T", "2024-03-04")],
                               "ticker string, sector_name string, d string")
    row = rep.market_kpis(df.withColumn("date", F.to_date("d"))).collect()[0]
    assert (row.n_stocks, row.n_sectors, row.date_range) == (2, 2, "2024-01-02 → 2024-03-04")


def test_sector_correlation_of_a_constant_close_is_null(spark):
    from barlake.operators.sectors import sector_correlation
    # Made-up returns: A never moves, B does.
    rows = [(1, "A", f"2025-01-0{k}", "S", 0.0) for k in range(1, 6)]
    rows += [(2, "B", f"2025-01-0{k}", "S", float(k)) for k in range(1, 6)]
    panel = spark.createDataFrame(rows, "stock_id long, ticker string, date string, sector_name string, r double")
    found = sector_correlation(panel).orderBy("ticker", "date").collect()
    assert [r["return_corr_30d"] for r in found] == [None] * 6 + [1.0] * 4
