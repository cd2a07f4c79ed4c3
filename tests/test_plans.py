"""Shape of the physical plans: no Python evaluation, pushed-down filters, one ticker exchange for the features."""

import datetime as dt

from tidemark.operators.features import feature_table_own_calendar
from tidemark.operators.panel import canonical_price_panel
from tidemark.sources import tables


import re


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+\([^)]*\))", plan)


def test_feature_table_runs_without_python(spark, small_dir):
    plan = _plan(feature_table_own_calendar(canonical_price_panel(tables.price_downloads(spark, small_dir))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    keys = [re.sub(r"#\d+", "", e) for e in _exchanges(plan)]
    assert sorted(keys) == ["hashpartitioning(ticker, 8)", "hashpartitioning(ticker, date, 8)"]


def _window_partitions(plan: str) -> list[str]:
    """The partition spec of every Window node, as printed in the physical plan."""
    return re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)


def test_row_level_windows_are_partitioned(spark, small_dir):
    from tidemark.plans import backtest_jobs

    panel = canonical_price_panel(tables.price_downloads(spark, small_dir))
    for df in (feature_table_own_calendar(panel), backtest_jobs.signal_backtest(spark, small_dir)):
        specs = _window_partitions(_plan(df))
        assert specs and all(s.strip() for s in specs), specs


def test_deliveries_get_more_tasks_with_more_rows(spark, small_dir, monkeypatch):
    from tidemark.operators import panel as P
    from tidemark.plans import panel_jobs

    monkeypatch.setattr(P, "ROWS_PER_TASK", 200)
    tasks = -(-tables.price_downloads(spark, small_dir).count() // 200)
    assert tasks > 8
    plan = re.sub(r"#\d+", "", _plan(panel_jobs.load_panel(spark, small_dir).where("date >= DATE'2024-06-01'")))
    assert _exchanges(plan) == [f"hashpartitioning(ticker, date, {tasks})"]
    assert "GreaterThanOrEqual(date,2024-06-01)" in plan


def test_request_coverage_gets_more_tasks_with_more_rows(spark, small_dir, monkeypatch):
    from tidemark.operators import panel as P
    from tidemark.plans import audit_jobs

    monkeypatch.setattr(P, "ROWS_PER_TASK", 200)
    tasks = -(-tables.price_downloads(spark, small_dir).count() // 200)
    plan = re.sub(r"#\d+L?", "", _plan(audit_jobs.request_coverage(spark, small_dir)))
    assert f"hashpartitioning(batch_id, ticker, {tasks})" in _exchanges(plan)
    assert plan.count("price_downloads.parquet") == 1
