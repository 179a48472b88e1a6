"""Jobs that judge figures by later prices."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from barlake.operators import outcomes as out
from barlake.operators.star import star_join
from barlake.plans import research
from barlake.plans.research_sql import RESEARCH_SQL
from tests.fixtures import star
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("dataset", ("odd", "sf0.001"))
@pytest.mark.parametrize("name", sorted(RESEARCH_SQL))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    keys = ["month"] if name == "leader_backtest" else ["sector_name", "horizon", "is_volume_spike"]
    assert_same(getattr(research, name)(spark, folder).toPandas(), duck(folder, RESEARCH_SQL[name]), keys=keys, rel=1e-7)


def test_leaders_are_picked_from_past_months_only(spark):
    # AAA doubles by June and halves in July; BBB stands still and has no bar in July.
    bars = star_join(*star(spark, [("AAA", "2025-12-15", 10.0, 1), ("AAA", "2026-06-15", 20.0, 1),
                                   ("AAA", "2026-07-15", 10.0, 1), ("BBB", "2025-12-01", 5.0, 1),
                                   ("BBB", "2026-06-01", 5.0, 1)]))
    rows = out.leader_backtest(bars).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 7, 1), 2, 1, 0.5, 0.75, 0.5, 0.75)]


def _swings(n: int, seed: int) -> list[float]:
    """Made-up closes whose size of swings differs between stocks."""
    close, closes = 100.0, []
    for i in range(n):
        close *= 1 + (((i * 7919 + seed * 104729) % 1009) / 1009 - 0.5) * 0.01 * (seed + 1)
        closes.append(round(close, 2))
    return closes


def test_forecast_uses_no_later_bar_and_beats_the_recent_figure(spark):
    start = dt.date(2025, 1, 1)
    series = {f"S{s}": _swings(260, s) for s in range(6)}
    rows = [(t, (start + dt.timedelta(days=i)).isoformat(), c, 1) for t, closes in series.items()
            for i, c in enumerate(closes)]
    got = {(r.as_of, r.ticker): r for r in out.volatility_forecast(star_join(*star(spark, rows))).collect()}
    last = start + dt.timedelta(days=259)
    early = last - dt.timedelta(days=60)
    assert len(got) == 12 and {day for day, _ in got} == {early, last}
    cut = {(r.as_of, r.ticker): r for r in out.volatility_forecast(
        star_join(*star(spark, [r for r in rows if r[1] <= early.isoformat()]))).collect()}
    errors = {"forecast": 0.0, "current": 0.0}
    for ticker, closes in series.items():
        returns = [(b - a) / a * 100 for a, b in zip(closes, closes[1:])]
        row = got[early, ticker]
        assert row.current_volatility == pytest.approx(statistics.stdev(returns[169:199]), rel=1e-6)
        assert row.realised_volatility == pytest.approx(statistics.stdev(returns[199:229]), rel=1e-6)
        assert cut[early, ticker].forecast_volatility == pytest.approx(row.forecast_volatility, rel=1e-12)
        assert got[last, ticker].realised_volatility is None
        errors["forecast"] += abs(row.forecast_volatility - row.realised_volatility)
        errors["current"] += abs(row.current_volatility - row.realised_volatility)
    assert errors["forecast"] < errors["current"]
