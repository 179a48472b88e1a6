"""Rescaled history over made-up deliveries around a split."""

from __future__ import annotations

import pytest

from barlake.operators.adjust import adjusted_history
from tests.fixtures import raw_rows, star


def _prices(rows):
    return {(r.ticker, r.date.day): r.close for r in rows.collect()}


def test_a_split_rescales_bars_that_were_not_delivered_again(spark):
    fact, stock, _ = star(spark, [("AAA", "2026-05-01", 100.0, 1), ("AAA", "2026-05-04", 102.0, 1), ("AAA", "2026-05-05", None, 1),
                                  ("AAA", "2026-05-06", 104.0, 1), ("BBB", "2026-05-01", 7.0, 1)])
    raw = raw_rows(spark, [
        ("2026-05-07", 1, "2026-05-04", "AAA", "Tech", 99.0, 1.0),       # a later line of the run corrects it
        ("2026-05-07", 2, "2026-05-04", "AAA", "Tech", 51.0, 1.0),
        ("2026-05-07", 3, "2026-05-06", "AAA", "Tech", 52.0, 1.0),
        ("2026-05-07", 4, "2026-05-07", "AAA", "Tech", 53.0, 1.0),
        ("2026-05-08", 1, "2026-05-08", "AAA", "Tech", 54.0, 1.0),       # no date in common: changes no older bar
        ("2026-05-08", 2, "2026-05-08", "CCC", "Tech", 5.0, 1.0)])
    assert _prices(adjusted_history(raw, stock, fact)) == {
        ("AAA", 1): 50.0, ("AAA", 4): 51.0, ("AAA", 5): None, ("AAA", 6): 52.0, ("AAA", 7): 53.0, ("AAA", 8): 54.0,
        ("BBB", 1): 7.0, ("CCC", 8): 5.0}


def test_prices_follow_the_level_of_the_last_deliveries(spark):
    fact, stock, _ = star(spark, [("AAA", f"2026-05-{day:02d}", 40.0 + day, 1) for day in range(1, 9)])

    def deliveries(level):
        """Two runs; the second quotes the stock at `level` times the price."""
        return raw_rows(spark, [("2026-05-10", day, f"2026-05-{day:02d}", "AAA", "Tech", 40.0 + day, 1.0) for day in (7, 8, 9)]
                        + [("2026-05-11", day, f"2026-05-{day:02d}", "AAA", "Tech", level * (40.0 + day), 1.0) for day in (8, 9, 10)])

    plain, scaled = (_prices(adjusted_history(deliveries(level), stock, fact)) for level in (1, 4))
    assert len(plain) == 10
    assert scaled == {key: pytest.approx(4 * price) for key, price in plain.items()}


def test_levels_carry_over_runs_that_leave_bars_out(spark):
    """A split in each of two runs, made up; the bar of the 4th is held through the second only."""
    fact, stock, _ = star(spark, [("AAA", f"2026-05-0{day}", 80.0, 1) for day in (1, 4, 5)])
    raw = raw_rows(spark, [
        ("2026-05-06", 1, "2026-05-04", "AAA", "Tech", 40.0, 1.0),
        ("2026-05-07", 1, "2026-05-06", "AAA", "Tech", 44.0, 1.0),
        ("2026-05-08", 1, "2026-05-05", "AAA", "Tech", 10.0, 1.0),        # a quarter of the 40 that 80 has become
        ("2026-05-08", 2, "2026-05-06", "AAA", "Tech", 22.0, 1.0)])       # half: the median of both is 0.375
    adjusted = adjusted_history(raw, stock, fact)
    assert _prices(adjusted) == {("AAA", 1): 15.0, ("AAA", 4): 15.0, ("AAA", 5): 10.0, ("AAA", 6): 22.0}
    # Work for each ticker in a Python call of its own takes hours for many tickers.
    assert "Pandas" not in adjusted._jdf.queryExecution().executedPlan().toString()
