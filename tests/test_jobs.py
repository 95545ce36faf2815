"""End-to-end jobs: the training run stops on invalid data and records the
run in the history, keeping five runs per dataset."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import sf_dir
from rarelens.plans import training
from rarelens.session import dir_key, work_path


def test_training_job_stops_on_invalid_data(spark):
    folder = sf_dir("odd")
    run = training.training_job(spark, folder).first()
    # The delivered table has missing cells, so validation fails.
    assert run.status == "failed" and run.ready is False and run.auc is None
    assert run.num_features == 30 and run.num_samples > 0
    base = work_path(spark, "training_history", dir_key(folder))
    hist = spark.read.parquet(os.path.join(base, f"after_run={run.run_id}"))
    counts = hist.groupBy("dataset").count().collect()
    assert all(r["count"] <= 5 for r in counts)
    assert hist.filter(F.col("run_id") == run.run_id).count() == 1


def test_snapshot_joins_the_training_history(spark):
    from rarelens.plans import preparation
    from rarelens.plans.monitoring import latest_run

    folder = sf_dir("sf0.001")
    snapshot = preparation.baseline_profile(spark, folder).first()
    latest = latest_run(training.training_history(spark, folder)).first()
    assert (latest.num_samples, latest.fraud_rate) == (snapshot.num_samples, snapshot.fraud_rate)
    assert latest.final_features == snapshot.final_features and latest.auc is None


def test_ingest_refuses_missing_columns_and_empty_tables(spark, tmp_path):
    import pytest
    from rarelens.operators.quality import InvalidInput
    from rarelens.plans import preparation
    from rarelens.sources import tables

    card = tables.card_txns(spark, sf_dir("sf0.001"))
    no_label = tmp_path / "no_label"
    card.drop("Class").write.parquet(str(no_label / "card_txns.parquet"))
    with pytest.raises(InvalidInput):
        preparation.ingest_transactions(spark, str(no_label))
    empty = tmp_path / "empty"
    card.limit(0).write.parquet(str(empty / "card_txns.parquet"))
    with pytest.raises(Exception):
        preparation.ingest_transactions(spark, str(empty)).collect()


def test_monitoring_rerun_replaces_its_log_record(spark):
    from rarelens.plans import monitoring

    folder = sf_dir("sf0.001")
    first = monitoring.monitoring_job(spark, folder).first()
    monitoring.monitoring_job(spark, folder)
    log = spark.read.json(work_path(spark, "monitoring_log", dir_key(folder)))
    assert log.filter(F.col("period_start") == monitoring.CURRENT_FROM).count() == 1
    assert first.status in ("HEALTHY", "WARNING")


def test_evaluate_model_names_every_table(spark):
    from rarelens.plans import scoring

    out = scoring.evaluate_model(spark, sf_dir("sf0.01"))
    tables_seen = {r.table for r in out.select("table").distinct().collect()}
    assert tables_seen == {"metrics", "confusion_matrix", "cv_summary", "roc_curve", "pr_curve",
                           "score_distribution", "bias", "high_value_disparity", "best_threshold_grid",
                           "best_threshold_curve", "feature_importance"}
    auc = out.filter((F.col("table") == "metrics") & (F.col("metric") == "roc_auc")).first().value
    assert 0 <= auc <= 1
