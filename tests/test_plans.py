"""Physical plans: one exchange of the bars, pushed filters, no Python in the data path."""

import pytest

from barforge.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def shuffles(plan: str) -> int:
    """Hash exchanges that run (a reused exchange reads an earlier one's output)."""
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "ReusedExchange" not in line)


def test_fact_exchanges_the_bars_once(spark, medium):
    plan = executed_plan(jobs.fact(spark, medium))
    # the bars by (symbol, chunk), the small edge set by symbol, the dimension's symbols before their broadcast
    assert shuffles(plan) == 3
    assert "ReusedExchange" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_symbol_selection_reaches_the_scan(spark, medium):
    plan = jobs.price_selection(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(symbol" in plan


def test_row_only_questions_skip_the_windows(spark, medium):
    for name in ["check_null_ohlc", "date_bounds", "check_duplicates"]:
        plan = executed_plan(getattr(jobs, name)(spark, medium))
        assert "Window" not in plan, name


@pytest.mark.parametrize("name", ["normalize_bars", "incremental_fetch", "distributed_fetch", "kpi_summary", "return_distribution_type5"])
def test_no_python_in_the_data_path(spark, medium, name):
    plan = executed_plan(getattr(jobs, name)(spark, medium))
    assert not any(node in plan for node in PYTHON_NODES)


def test_vendor_log_is_shuffled_once_on_reply(spark, medium):
    plan = executed_plan(jobs.normalize_bars(spark, medium))
    assert plan.count("Exchange hashpartitioning(reply_id") == 1
