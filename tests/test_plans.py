"""Plan shapes that matter at scale: pushdown, pruning, no Python in the core, partial limits."""

from __future__ import annotations

from conftest import data_dir
from glosaflow.plans import analytics, filing, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_projection_reach_the_scan(spark):
    plan = _plan(filing.clean_items(spark, data_dir("sf0.01")))
    assert "PushedFilters: [In(estatus1" in plan
    assert "observacion" not in plan


def test_classification_stays_in_the_jvm_without_cross_joins(spark):
    plan = _plan(filing.classify_invoices(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "partial_min" in plan and "partial_max" in plan


def test_report_has_no_python_and_no_cross_join(spark):
    plan = _plan(filing.filing_report(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_limits_each_partition_before_the_exchange(spark):
    plan = _plan(analytics.top_invoices_by_amount(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_copies_are_found_without_shuffling_whole_rows(spark):
    plan = _plan(quality.duplicate_item_rows(spark, data_dir("sf0.01")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("observacion" in line for line in exchanges)
