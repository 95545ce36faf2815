"""Results of jobs that have no reference SQL, worked out again with pandas
and NumPy from the same tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from rarelens.functions.columns import FEATURES, ID, LABEL, V_FEATURES
from rarelens.operators import inputs, metrics, models, prepare
from rarelens.plans import evaluation, modeling, profiling, requests, scoring
from rarelens.sources import tables


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


@pytest.fixture(scope="module")
def txn(spark, folder):
    rows = inputs.distinct_transactions(tables.card_txns(spark, folder), [*FEATURES, LABEL])
    return rows.toPandas().set_index(ID)


@pytest.fixture(scope="module")
def complete(txn):
    return txn.dropna()


def _auc(label, score):
    pos, neg = np.sort(score[label == 1]), np.sort(score[label == 0])
    below, upto = np.searchsorted(neg, pos), np.searchsorted(neg, pos, "right")
    return (below + upto).sum() / 2 / len(pos) / len(neg)


def _logistic(x, y):
    """Weights and intercept with a penalty of |w|^2 / 2, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def _scaled(complete):
    rows = complete.copy()
    for c in ("Time", "Amount"):
        rows[c] = (rows[c] - rows[c].mean()) / rows[c].std(ddof=0)
    return rows


def test_class_density(spark, folder, txn):
    labelled = txn[txn[LABEL].notna()]
    r = labelled[[*V_FEATURES, "Amount"]].corrwith(labelled[LABEL].astype(float)).abs()
    chosen = set(r.sort_values(ascending=False, kind="stable").index[:6])
    out = profiling.class_density(spark, folder).toPandas()
    assert set(out.feature) == chosen and len(out) == 6 * 2 * 30
    for (feature, label), part in out.groupby(["feature", LABEL]):
        values = labelled.loc[labelled[LABEL] == label, feature].dropna()
        counts, edges = np.histogram(values, 30)
        part = part.sort_values("bin")
        assert np.abs(part["count"] - counts).max() <= 1 and part["count"].sum() == len(values)
        assert part.lo.to_numpy() == pytest.approx(edges[:-1])
        assert (part.density * (part.hi - part.lo)).sum() == pytest.approx(1)


def test_fold_summary(spark, folder):
    out = evaluation.fold_summary(spark, folder).toPandas()
    folds = prepare.stratified_folds(evaluation._scored(spark, folder, [evaluation.CHAMPION]), 5, 42).toPandas()
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    per = out[out.stat == "fold"].set_index("fold").sort_index()
    for fold, rows in folds.groupby("fold"):
        y, hit = rows[LABEL] == 1, rows.score >= 0.5
        precision, recall = (y & hit).sum() / max(hit.sum(), 1), (y & hit).sum() / y.sum()
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        assert tuple(per.loc[fold, ["auc", "precision", "recall", "f1"]]) == pytest.approx(
            (_auc(rows[LABEL].to_numpy(), rows.score.to_numpy()), precision, recall, f1))
    names = ["auc", "precision", "recall", "f1"]
    assert tuple(out[out.stat == "mean"][names].iloc[0]) == pytest.approx(tuple(per[names].mean()))
    assert tuple(out[out.stat == "std"][names].iloc[0]) == pytest.approx(tuple(per[names].std(ddof=0)))


def test_top_coefficients(spark, folder, complete):
    rows = _scaled(complete)
    w = _logistic(rows[FEATURES].to_numpy(), rows[LABEL].to_numpy())[:-1]
    best = np.argsort(-np.abs(w), kind="stable")[:10]
    out = modeling.top_coefficients(spark, folder).orderBy("rank").collect()
    assert [r.feature for r in out] == [FEATURES[i] for i in best]
    assert [r.coefficient for r in out] == pytest.approx(list(w[best]), abs=2e-3)
    assert all(r.abs_coefficient == abs(r.coefficient) for r in out)


def test_cross_validated_auc(spark, folder, complete):
    out = modeling.cross_val_auc(spark, folder).toPandas()
    rows = _scaled(complete)
    fold = modeling.fold_rows(spark, folder, scaled=False).select(ID, "fold").toPandas().set_index(ID).fold
    want = {}
    for f in range(5):
        fit, held = rows[fold.loc[rows.index] != f], rows[fold.loc[rows.index] == f]
        w = _logistic(fit[FEATURES].to_numpy(), fit[LABEL].to_numpy())
        want[f] = _auc(held[LABEL].to_numpy(), held[FEATURES].to_numpy() @ w[:-1])
    per = out[out.fold.notna()].set_index("fold").auc
    assert {int(f): a for f, a in per.items()} == pytest.approx(want, abs=5e-3)
    total = out[out.fold.isna()].iloc[0]
    assert (total.mean_auc, total.spread) == pytest.approx((per.mean(), 2 * per.std(ddof=0)))


def test_out_of_fold_predictions(spark, folder, complete):
    out = modeling.cross_val_predict(spark, folder).toPandas().set_index(ID)
    assert out.index.is_unique and set(out.index) == set(complete.index)
    assert out.oof_probability.between(0, 1).all()
    assert (out[LABEL] == complete.loc[out.index, LABEL]).all()
    # A model that had seen its rows would know nearly every fraud.
    seen = models.fraud_probability(modeling.saved_forest(spark, folder), modeling.split_rows(spark, folder)
                                    .where("split = 'train'")).toPandas()
    assert _auc(out[LABEL].to_numpy(), out.oof_probability.to_numpy()) < _auc(seen[LABEL].to_numpy(), seen.score.to_numpy())


def test_approximate_quantiles_and_auc_keep_their_bounds(spark, folder, txn):
    for r in profiling.approx_amount_quantiles(spark, folder).collect():
        amounts = np.sort(txn.loc[txn[LABEL] == r.Class, "Amount"].dropna().to_numpy())
        n = len(amounts)
        low, high = np.searchsorted(amounts, r.amount) + 1, np.searchsorted(amounts, r.amount, "right")
        assert r.n == n and high >= low
        assert low - 0.001 * n - 1 <= r.p * n <= high + 0.001 * n + 1
    exact = {r.model_version: r.roc_auc for r in evaluation.roc_auc(spark, folder).collect()}
    near = {r.model_version: r.roc_auc for r in evaluation.approx_roc_auc(spark, folder).collect()}
    assert near == pytest.approx(exact, abs=0.002)


def test_scores_are_those_of_the_saved_forest(spark, folder, txn):
    out = scoring.score_transactions(spark, folder).toPandas().set_index(ID)
    assert set(out.index) == set(txn.index) and out.index.is_unique
    forest = modeling.saved_forest(spark, folder)
    rows = spark.createDataFrame(txn[FEATURES].fillna(0.0).reset_index())
    want = models.fraud_probability(forest, rows).toPandas().set_index(ID).score
    assert np.allclose(out.fraud_probability, want.loc[out.index])
    assert (out.prediction == (out.fraud_probability > 0.5)).all() and (out.is_fraud == (out.prediction == 1)).all()

    forms = requests.validate_form_requests(spark, folder).toPandas().set_index("request_id")
    scored = scoring.score_form_requests(spark, folder).toPandas().set_index("request_id")
    assert set(forms.index) == set(scored.index)
    bad = scored[scored.error.notna()]
    assert bad.error.str.match("(Time|Amount): .").all() and bad.fraud_probability.isna().all() and len(bad)
    large = scored[scored.overridden.fillna(False).astype(bool)]
    assert (large.fraud_probability == 0.9).all() and (large.prediction == 1).all()


def test_boosted_trees_learn_the_training_part(spark, folder):
    test = modeling.split_rows(spark, folder).where("split = 'test'")
    frauds = test.where(F.col(LABEL) == 1).count()
    row = modeling.train_boosted(spark, folder).first()
    assert (row.test_rows, row.test_frauds) == (test.count(), frauds)
    forest = metrics.roc_auc(models.fraud_probability(modeling.saved_forest(spark, folder), test)).first().roc_auc
    assert row.auc > 0.5 and row.auc > forest - 0.2
