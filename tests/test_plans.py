"""Physical plans: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import os

import pytest

from segmint import jobs

CHECKED = ["product_views", "add_to_cart_features", "search_features", "screen_dwell", "device_sessions",
           "app_identity", "web_identity", "current_order_lines", "customer_value_ranking", "device_access_spans",
           "device_period_summary", "roc_curve", "batch_payloads"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_is_jvm_side_and_pair_free(spark, data_root, name):
    df = getattr(jobs, f"run_{name}")(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {name}"


def test_scan_reads_only_needed_columns(spark, data_root):
    from segmint.plans import features
    from segmint.sources.tables import ShopTables
    t = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(features.urban_features(t.app_events, t.web_sessions))
    assert "event_params" not in plan and "hits" not in plan
