"""Sketched areas, folds without leaks, retraining week by week and ensembles,
on made-up rows and the smallest tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from rarelens.operators import metrics, models
from rarelens.plans import modeling, scoring


def test_sketched_area_of_skewed_scores(spark):
    x = spark.range(200_000).select(
        (F.col("id") % 50 == 0).cast("int").alias("Class"), (F.col("id") % 3).alias("m"), F.randn(5).alias("z"))
    # All but a few scores lie within a billionth of zero.
    df = x.select("m", "Class", F.exp(12 * (F.col("z") + F.col("Class") * F.col("m")) - 60).alias("score")).cache()
    exact = {r.m: r for r in metrics.roc_auc(df, ["m"]).collect()}
    found = metrics.sketched_roc_auc(df, ["m"]).collect()
    assert len(found) == 3
    for r in found:
        assert abs(r.roc_auc - exact[r.m].roc_auc) < 0.002
        assert (r.positives, r.negatives) == (exact[r.m].positives, exact[r.m].negatives)
    tied = df.select(F.lit(1).alias("m"), "Class", F.lit(0.25).alias("score"))
    assert metrics.sketched_roc_auc(tied, ["m"]).first().roc_auc == 0.5
    assert metrics.sketched_roc_auc(tied.where("Class = 0"), ["m"]).first().roc_auc is None


def test_saved_ensemble_is_the_mean_of_its_members(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 2))
    df = spark.createDataFrame([(i, int(a + b > 1), float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "txn_id long, Class int, a double, b double")
    members = {"one": models.fit_logistic(df, ["a", "b"]), "two": models.fit_forest(df, ["a", "b"], 5, 3),
               "three": models.fit_boosted(df, ["a", "b"], 3, 2)}
    version = models.save_ensemble(spark, members, str(tmp_path))
    mean = models.mean_probability(models.load_ensemble(spark, str(tmp_path), version), df)
    parts = [{r.txn_id: r.score for r in models.fraud_probability(m, df).collect()} for m in members.values()]
    assert mean.columns == [*df.columns, "score"]
    for r in mean.collect():
        assert r.score == pytest.approx(sum(p[r.txn_id] for p in parts) / 3)


def test_importance_is_that_of_the_trained_forest(spark):
    folder = sf_dir("sf0.01")
    before = modeling.feature_importance(spark, folder).collect()
    # Another model is promoted meanwhile.
    model = modeling.saved_forest(spark, folder)
    models.save_version(spark, models.refit_forest(model, modeling.complete_rows(spark, folder).limit(500)),
                        modeling.model_store(spark, folder, "promoted"), 0.3)
    assert modeling.feature_importance(spark, folder).collect() == before
    assert {r.threshold for r in scoring.score_new_delivery(spark, folder).where("error is null").collect()} == {0.3}
