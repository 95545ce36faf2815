"""Deciding on models: AUC differences, out-of-time scores, validation,
retraining and scoring of a newer delivery."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from rarelens.functions.columns import FEATURES, ID, LABEL
from rarelens.operators import inputs, metrics, models
from rarelens.plans import modeling, preparation, scoring, training
from rarelens.plans.monitoring import CURRENT_FROM
from rarelens.sources import tables


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def test_auc_difference_depends_on_order_alone(spark):
    rows = [(int(i % 7 == 0), ((i * 37) % 101) / 101, ((i * 53) % 97) / 97) for i in range(200)]
    df = spark.createDataFrame(rows, "Class int, a double, b double")
    plain = metrics.auc_difference(df, "a", "b").first()
    moved = metrics.auc_difference(df.select(LABEL, (F.exp("a") - 5).alias("a"), F.pow("b", 3).alias("b")), "a", "b").first()
    assert plain == moved and plain.std_error > 0
    assert plain.delta_auc == pytest.approx(plain.second_auc - plain.first_auc)


@pytest.mark.parametrize("rows, error", [
    ([(1, 0.9), (1, 0.2), (0, 0.3), (0, 0.4)], 0.0),  # equal scores never differ
    ([(1, 0.9), (0, 0.3), (0, 0.4)], None),
    ([(0, 0.3), (0, 0.4)], None),
])
def test_auc_difference_without_a_test(spark, rows, error):
    df = spark.createDataFrame(rows, "Class int, a double")
    out = metrics.auc_difference(df.withColumn("b", F.col("a")), "a", "b").first()
    assert (out.positives, out.negatives) == (sum(r[0] for r in rows), sum(1 - r[0] for r in rows))
    assert out.std_error == error and out.z is None


def test_out_of_time_scores_are_those_of_the_exact_fit(spark, folder):
    card = tables.card_txns(spark, folder)
    early = inputs.complete_transactions(card.where(F.col("ts") < CURRENT_FROM)).toPandas()
    x, y = early[FEATURES].to_numpy(), early[LABEL].to_numpy()
    mean, std = x.mean(0), x.std(0)
    x = np.hstack([(x - mean) / std, np.ones((len(x), 1))])
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    w = np.zeros(len(FEATURES) + 1)

    def loss(w):
        z = x @ w
        return (weight * (np.logaddexp(0, z) - y * z)).sum() + w @ penalty @ w / 2

    for _ in range(60):  # Newton's method, with steps halved while they lead upwards
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, x.T @ (weight * (p - y)) + penalty @ w)
        while loss(w - step) > loss(w) + 1e-9:
            step /= 2
        w = w - step

    out = scoring.out_of_time_scores(spark, folder).toPandas().set_index(ID)
    late = inputs.distinct_transactions(card.where(F.col("ts") >= CURRENT_FROM), FEATURES).toPandas().set_index(ID)
    assert set(out.index) == set(late.index) and len(out) == len(late)
    want = 1 / (1 + np.exp(-((late[FEATURES].fillna(0.0).to_numpy() - mean) / std @ w[:-1] + w[-1])))
    assert np.abs(out.loc[late.index, "fraud_probability"].to_numpy() - want).max() < 1e-4


def test_validation_refits_and_keeps_the_saved_model(spark, folder):
    rows = {r.metric: r for r in modeling.validate_fitted_model(spark, folder).collect()}
    assert set(rows) == {"auc", "precision", "recall", "f1"}
    assert len({(r.test_rows, r.test_frauds, r.overfit_warning, r.ready) for r in rows.values()}) == 1
    assert all(0 <= v <= 1 for r in rows.values() for v in (r.holdout, r.cv_mean, r.cv_std))
    test = modeling.split_rows(spark, folder).where("split = 'test'")
    scored = models.fraud_probability(modeling.saved_forest(spark, folder), test)
    assert metrics.roc_auc(scored).first().roc_auc == rows["auc"].holdout


def test_retraining_tests_both_models_on_the_same_rows(spark, folder):
    current, new = training.retrain_on_new_data(spark, folder).orderBy("model").collect()
    assert (current.test_rows, current.test_frauds) == (new.test_rows, new.test_frauds)
    assert new.train_rows > current.train_rows
    old = modeling.complete_rows(spark, folder).count()
    accepted = preparation.incoming_batch(spark, folder).where("status = 'accepted'")
    fit = accepted.where(~F.isnan("Time") & F.col("Time").isNotNull()).count()
    assert new.train_rows + new.test_rows <= old + fit


def test_new_delivery_scores(spark, folder):
    out = scoring.score_new_delivery(spark, folder)
    bad, good = out.where("error IS NOT NULL"), out.where("error IS NULL")
    parsed = preparation.incoming_batch(spark, folder)
    assert bad.count() == parsed.where("reason = 'bad_amount'").count() > 0
    assert bad.where("fraud_probability IS NOT NULL OR threshold IS NOT NULL OR is_fraud IS NOT NULL").count() == 0
    assert good.where("fraud_probability BETWEEN 0 AND 1 AND is_fraud = (fraud_probability >= threshold)").count() \
        == good.count() == parsed.count() - bad.count()
