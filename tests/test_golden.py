"""Hand-worked values for the per-bar indicators and the sector and page aggregates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators import reports as rep
from barlake.operators import sectors as sec
from barlake.operators.star import star_join
from tests.fixtures import star

# Two stocks of one sector over four bars that span a weekend.
GOLDEN = [
    ("AAA", "2025-01-02", 100.00, 100), ("AAA", "2025-01-03", 110.00, 100),
    ("AAA", "2025-01-06", 99.00, 400), ("AAA", "2025-01-07", 99.00, 1000),
    ("BBB", "2025-01-02", 1000.00, 0), ("BBB", "2025-01-03", 1000.00, 0),
    ("BBB", "2025-01-06", 1100.00, 0), ("BBB", "2025-01-07", 1210.00, 50),
]

EXPECTED = {
    # ticker, date: ma_20, daily_return_pct, volatility_30d, avg_volume_20d, volume_ratio, spike
    ("AAA", "2025-01-02"): (100.00, None, None, 100, 1.00, False),
    ("AAA", "2025-01-03"): (105.00, 10.0, None, 100, 1.00, False),
    ("AAA", "2025-01-06"): (103.00, -10.0, 14.1421, 200, 2.00, False),
    ("AAA", "2025-01-07"): (102.00, 0.0, 10.0, 400, 2.50, True),
    ("BBB", "2025-01-02"): (1000.00, None, None, 0, None, False),
    ("BBB", "2025-01-03"): (1000.00, 0.0, None, 0, None, False),
    ("BBB", "2025-01-06"): (1033.33, 10.0, 7.0711, 0, None, False),
    ("BBB", "2025-01-07"): (1077.50, 10.0, 5.7735, 13, 4.00, True),
}


@pytest.fixture(scope="module")
def golden(spark):
    return star_join(*star(spark, GOLDEN))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-9)


def test_golden_panel(golden):
    rows = ind.indicator_panel(golden).collect()
    assert len(rows) == 8
    for r in rows:
        exp = EXPECTED[(r.ticker, r.date.isoformat())]
        got = (r.ma_20, r.daily_return_pct, r.volatility_30d, r.avg_volume_20d,
               r.volume_ratio, r.is_volume_spike)
        assert all(_close(g, e) if not isinstance(e, bool) else g == e
                   for g, e in zip(got, exp)), (r.ticker, r.date, got, exp)
        assert r.ma_50 == r.ma_20


def test_golden_sector_performance(golden):
    rows = {r.date.isoformat(): r for r in sec.sector_performance(golden).collect()}
    assert [rows[k].stock_count for k in sorted(rows)] == [2, 2, 2, 2]
    assert [rows[k].avg_daily_return_pct for k in sorted(rows)] == [None, 5.0, 0.0, 5.0]
    assert [rows[k].avg_close for k in sorted(rows)] == [550.0, 555.0, 599.5, 654.5]


def test_golden_sector_index(golden):
    rows = sec.sector_index(sec.sector_avg_close(golden)).orderBy("date").collect()
    assert [round(r.normalized, 6) for r in rows] == [100.0, 100.909091, 109.0, 119.0]


def test_golden_totals_and_sector_return(golden):
    totals = {r.ticker: r for r in rep.total_return(golden).collect()}
    assert _close(totals["AAA"].total_return_pct, -1.0)
    assert _close(totals["BBB"].total_return_pct, 21.0)
    avg = rep.sector_avg_return(rep.total_return(golden)).collect()[0]
    assert _close(avg.avg_return_pct, 10.0) and avg.label == "10.0%" and avg.rank_no == 1


def test_golden_sector_volatility(golden):
    row = sec.sector_volatility(ind.rolling_volatility(ind.indicator_panel(golden))).collect()[0]
    assert row.avg_annualised_volatility == 146.7864


def test_golden_anomaly_kpis(golden):
    anomaly = ind.volume_anomaly(ind.indicator_panel(golden))
    spikes = rep.anomaly_kpis(anomaly).collect()[0]
    assert (spikes.n_days, spikes.n_stocks, spikes.avg_ratio) == (2, 2, 3.25)
    every = rep.anomaly_kpis(anomaly, spikes_only=False).collect()[0]
    assert (every.n_days, every.n_stocks, every.avg_ratio) == (8, 2, 2.1)


def _series(spark, closes, volumes=None):
    days = [f"2024-{1 + i // 28:02d}-{1 + i % 28:02d}" for i in range(len(closes))]
    volumes = volumes or [100] * len(closes)
    bars = [("S", day, c, v) for day, c, v in zip(days, closes, volumes)]
    return ind.indicator_panel(star_join(*star(spark, bars))).orderBy("date").collect()


def test_sixty_bar_moving_averages(spark):
    last = _series(spark, list(range(1, 61)))[-1]
    assert (last.ma_20, last.ma_50) == (50.5, 35.5)


def test_tie_rounds_away_from_zero(spark):
    assert _series(spark, [1.00, 1.01])[1].ma_20 == 1.01


def test_zero_close_returns(spark):
    rows = _series(spark, [10, 0, 5])
    assert [r.daily_return_pct for r in rows] == [None, -100.0, None]


def test_one_bar(spark):
    rows = _series(spark, [7.5])
    assert rows[0].daily_return_pct is None and rows[0].volatility_30d is None


def test_constant_close_volatility(spark):
    rows = _series(spark, [5.0] * 6)
    assert [r.volatility_30d for r in rows] == [None, None, 0.0, 0.0, 0.0, 0.0]


def test_strict_spike_on_shown_two(spark):
    rows = _series(spark, [1, 1, 1], volumes=[1000, 1000, 4001])
    assert rows[2].volume_ratio == 2.0 and rows[2].is_volume_spike
    assert not rows[0].is_volume_spike and not rows[1].is_volume_spike


def test_null_first_close_skipped_in_total_return(spark):
    bars = [("S", "2024-01-01", None, 1), ("S", "2024-01-02", 10.0, 1),
            ("S", "2024-01-03", 12.0, 1)]
    row = rep.total_return(star_join(*star(spark, bars))).collect()[0]
    assert (row.first_close, row.last_close) == (10.0, 12.0)
    assert _close(row.total_return_pct, 20.0)


def test_missing_member_day(spark):
    bars = [("A", "2024-01-01", 10, 1), ("B", "2024-01-01", 30, 1),
            ("A", "2024-01-02", 11, 1), ("A", "2024-01-03", 12, 1),
            ("B", "2024-01-03", 33, 1)]
    b = star_join(*star(spark, bars))
    perf = {r.date.isoformat(): r for r in sec.sector_performance(b).collect()}
    assert perf["2024-01-02"].stock_count == 1
    idx = {r.date.isoformat(): r.normalized
           for r in sec.sector_index(sec.sector_avg_close(b)).collect()}
    assert idx["2024-01-01"] == 100.0 and _close(idx["2024-01-02"], 55.0)
    returns = {(r.ticker, r.date.isoformat()): r.daily_return_pct
               for r in ind.indicator_panel(b).collect()}
    assert returns[("B", "2024-01-03")] == 10.0


def test_histogram_counts_sum_and_bins(spark):
    rows = _series(spark, [100, 101, 99, 103, 100, 100, 104])
    panel = spark.createDataFrame([(0, "S", r.daily_return_pct) for r in rows],
                                  "stock_id long, ticker string, daily_return_pct double")
    hist = rep.return_histogram(panel).collect()
    assert sum(h.n for h in hist) == sum(1 for r in rows if r.daily_return_pct is not None)
    assert min(h.bin for h in hist) == 1 and max(h.bin for h in hist) == 60


def test_histogram_constant_returns_in_bin_one(spark):
    panel = spark.createDataFrame([(0, "S", 0.0), (0, "S", 0.0)],
                                  "stock_id long, ticker string, daily_return_pct double")
    hist = rep.return_histogram(panel).collect()
    assert [(h.bin, h.n, h.bin_lo, h.bin_hi) for h in hist] == [(1, 2, 0.0, 0.0)]


def test_later_bars_never_change_earlier_rows(spark):
    closes = [10, 11, 12, 11, 13, 14, 12, 15]
    short = _series(spark, closes[:5])
    full = _series(spark, closes)
    for a, b in zip(short, full):
        assert (a.ma_20, a.daily_return_pct, a.volatility_30d, a.volume_ratio) == \
               (b.ma_20, b.daily_return_pct, b.volatility_30d, b.volume_ratio)


def test_result_independent_of_partitioning(spark, golden):
    base = sorted(ind.indicator_panel(golden).collect())
    shuffled = sorted(ind.indicator_panel(golden.repartition(5).orderBy(F.rand(1))).collect())
    assert base == shuffled


def test_stock_drawdown(spark):
    bars = [("S", f"2024-01-0{i + 1}", c, 1) for i, c in enumerate([10, 12, 9, 11, 6, 13])]
    bars += [("F", "2024-01-01", 5, 1), ("F", "2024-01-02", 6, 1)]   # never below its peak
    bars += [("N", "2024-01-01", None, 1)]                            # no close at all
    rows = {r.ticker: r for r in rep.stock_drawdown(star_join(*star(spark, bars))).collect()}
    s = rows["S"]
    assert (s.max_drawdown_pct, s.peak_date.day, s.trough_date.day) == (-50.0, 2, 5)
    f = rows["F"]
    assert (f.max_drawdown_pct, f.peak_date.day, f.trough_date.day) == (0.0, 1, 1)
    assert rows["N"].max_drawdown_pct is None and rows["N"].trough_date is None


def test_sector_drawdown(spark):
    bars = [("A", "2024-01-01", 10, 1), ("B", "2024-01-01", 30, 1),
            ("A", "2024-01-02", 11, 1), ("A", "2024-01-03", 12, 1),
            ("B", "2024-01-03", 33, 1)]
    row = rep.sector_drawdown(sec.sector_avg_close(star_join(*star(spark, bars)))).collect()[0]
    # means 20, 11, 22.5: the member missing on day 2 makes the index fall 45 %
    assert (row.max_drawdown_pct, row.peak_date.day, row.trough_date.day) == (-45.0, 1, 2)


def test_sector_drawdown_never_below_peak(spark, golden):
    row = rep.sector_drawdown(sec.sector_avg_close(golden)).collect()[0]
    assert (row.max_drawdown_pct, row.peak_date.day, row.trough_date.day) == (0.0, 2, 2)


def test_spike_streaks(spark):
    vols = [100, 100, 1000, 2000, 100, 100, 5000, 100]
    closes = [1.0] * len(vols)
    rows = _series(spark, closes, volumes=vols)
    spikes = [r.is_volume_spike for r in rows]
    assert spikes == [False, False, True, True, False, False, True, False]
    panel = ind.indicator_panel(star_join(*star(spark, [("S", r.date.isoformat(), 1.0, v)
                                                        for r, v in zip(rows, vols)])))
    streaks = sorted((r.n_bars, r.start_date.day) for r in rep.spike_streaks(panel).collect())
    assert streaks == [(1, 7), (2, 3)]


def test_weekdays_between_matches_counting_days(spark):
    import datetime as dt
    import random

    from barlake.functions.numeric import weekdays_between
    rng = random.Random(11)
    pairs = []
    for _ in range(300):
        a = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(800))
        pairs.append((a, a + dt.timedelta(days=rng.randrange(-3, 40))))
    df = spark.createDataFrame(pairs, "a date, b date")
    got = {(r.a, r.b): r.n for r in df.select("a", "b", weekdays_between(F.col("a"), F.col("b"))
                                              .alias("n")).collect()}
    for a, b in pairs:
        brute = sum(1 for k in range((b - a).days + 1)
                    if (a + dt.timedelta(days=k)).weekday() < 5)
        assert got[(a, b)] == brute, (a, b)


def test_bar_gaps(spark):
    # Thu 4 → Fri 5 and Fri 5 → Mon 8 miss nothing; Mon 8 → Tue 16 misses
    # Tue 9 … Fri 12 and Mon 15: five weekdays.
    bars = [("S", "2024-01-04", 1, 1), ("S", "2024-01-05", 1, 1), ("S", "2024-01-08", 1, 1),
            ("S", "2024-01-16", 1, 1)]
    rows = rep.bar_gaps(star_join(*star(spark, bars))).collect()
    assert [(r.after_date.day, r.before_date.day, r.missing_weekdays) for r in rows] == \
        [(8, 16, 5)]


def test_sector_leadership(golden):
    rows = sorted(sec.sector_leadership(golden).collect())
    # day returns: Jan 3 → 5; Jan 6 → 0; Jan 7 → 5 (Jan 2 has none)
    assert [(r.week_start.isoformat(), r.mean_daily_return_pct, r.rank_no, r.is_leader,
             r.is_laggard) for r in rows] == [("2024-12-30", 5.0, 1, True, True),
                                              ("2025-01-06", 2.5, 1, True, True)]


def test_sector_breadth(golden):
    rows = {r.date.isoformat(): r for r in
            sec.sector_breadth(ind.indicator_panel(golden)).collect()}
    # AAA 99 < 103 on Jan 6, BBB 1100 > 1033.33: one of two above
    assert (rows["2025-01-06"].n_counted, rows["2025-01-06"].n_above,
            rows["2025-01-06"].breadth_pct) == (2, 1, 50.0)
    assert rows["2025-01-02"].breadth_pct == 0.0
