"""Physical-plan checks: no row-at-a-time Python UDF on the hot path, and
scans that read only the columns a query needs."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from rarelens.plans import evaluation, monitoring, preparation, profiling, requests

JVM_ONLY = [
    (evaluation, "confusion_matrix"), (evaluation, "binary_metrics"), (evaluation, "prediction_bias"),
    (evaluation, "merchant_fraud_profile"), (profiling, "quality_metrics"), (profiling, "missing_counts"),
    (monitoring, "label_drift"), (preparation, "ingest_transactions"), (requests, "validate_form_requests"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_no_python_udf(spark, mod, name):
    plan = plan_text(getattr(mod, name)(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark):
    plan = plan_text(evaluation.confusion_matrix(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<txn_id:bigint,Class:int>" in plan or "struct<txn_id:bigint,Class:int>" in plan
    assert "V1:" not in plan


def test_filters_reach_the_scan(spark):
    scored = evaluation._scored(spark, sf_dir("sf0.001"), [evaluation.CHAMPION])
    plan = plan_text(scored)
    assert "EqualTo(model_version,rs-2025.08.2)" in plan or "In(model_version, [rs-2025.08.2])" in plan
    assert "IsNotNull(score)" in plan and "IsNotNull(Class)" in plan
