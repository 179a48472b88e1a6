"""Physical plans: one shuffle for all bar windows, pushdown, no Python evaluation."""

from __future__ import annotations

import re

from barlake.plans import dashboard, views


def _plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "Final Plan" in text:
        text = text.split("Final Plan", 1)[1].split("Initial Plan", 1)[0]
    return text


def test_panel_windows_share_one_shuffle(spark, data_root):
    plan = _plan(views.indicator_panel(spark, f"{data_root}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1, exchanges
    assert "stock_id" in exchanges[0] and "ticker" in exchanges[0]
    assert "Window" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ticker_filter_reaches_the_dimension_scan(spark, data_root):
    df = dashboard.ticker_moving_averages(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ticker,AAAAA.XQ)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = dashboard.sector_avg_close(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    fact_schema = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution()
                             .explainString(spark._jvm.org.apache.spark.sql.execution
                                            .ExplainMode.fromString("formatted")))
    assert any(s.startswith("stock_id") and "open" not in s and "volume" not in s
               for s in fact_schema), fact_schema
    assert "HashAggregate" in plan
