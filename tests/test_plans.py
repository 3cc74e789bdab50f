"""Physical plans stay on the JVM, keep work partitioned and push filters to the scans."""

from __future__ import annotations

import os

import pytest

from basketry import jobs
from paths import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
SINGLE_TASK = ("SinglePartition", "Exchange SinglePartition")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "prior_order_lines",
        "purchase_sequence",
        "user_features",
        "product_features",
        "training_set",
        "serving_subset",
        "top_k_products",
        "enrich_recommendations",
        "validate_requests",
        "explode_cart",
        "attach_predictions",
        "build_cart_events",
        "assign_partition_key",
    ],
)
def test_no_python_and_no_single_task_stage(spark, sf, name):
    plan = plan_of(getattr(jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in SINGLE_TASK), plan


def test_top_k_limits_before_the_shuffle(spark, sf):
    plan = plan_of(jobs.top_k_products(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_eval_set_filter_reaches_the_scan(spark, sf):
    df = jobs.prior_order_lines(spark, sf)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(eval_set), EqualTo(eval_set,prior)" in plan
    scans = [line for line in plan.splitlines() if "shop_orders" in line and "ReadSchema" in line]
    assert scans and all("order_dow" not in line for line in scans)


def test_stored_counts_spare_the_lines(spark, sf):
    """Fitting the scaler, the training rows and the serving rows all start from one pass over the order lines."""
    tables = jobs._tables(spark, sf, reuse=True)
    for df in (tables.labels, tables.scaled_train, tables.serving):
        assert "order_products" not in plan_of(df)
