"""Model fitting: the logistic objective's optimum, planted signal, and
scores that survive a save and load."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES
from rarelens.operators import inputs, metrics, models
from rarelens.plans import modeling

COLS = ["a", "b"]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: the label depends on a + b through a logistic link.
    rng = np.random.default_rng(11)
    x = rng.normal(size=(600, 2))
    p = 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1] - 1)))
    y = (rng.uniform(size=600) < p).astype(int)
    return spark.createDataFrame([(i, int(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(600)],
                                 "txn_id long, Class int, a double, b double"), x, y


def test_logistic_reaches_the_optimum(planted):
    df, x, y = planted
    model = models.fit_logistic(df, COLS, C=1.0)
    lr = model.stages[-1]
    w, b = np.array(lr.coefficients.toArray()), lr.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = (p - y) @ x + w          # C = 1
    grad_b = np.sum(p - y)
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_forest_recovers_signal_and_round_trips(spark, planted, tmp_path):
    df, _, _ = planted
    model = models.fit_forest(df, COLS, trees=20, depth=5)
    scored = models.fraud_probability(model, df)
    auc = metrics.roc_auc(scored).first().roc_auc
    assert auc > 0.8
    path = str(tmp_path / "forest")
    models.save_model(model, path, 0.3)
    loaded, meta = models.load_model(spark, path)
    assert meta == {"threshold": 0.3, "features": COLS}
    a = {r.txn_id: r.score for r in scored.collect()}
    b = {r.txn_id: r.score for r in models.fraud_probability(loaded, df).collect()}
    assert a == b
    probs = list(a.values())
    assert min(probs) >= 0 and max(probs) <= 1


def test_rows_in_many_parts_are_fitted_in_a_few(spark, planted):
    df, _, _ = planted
    cores = spark.sparkContext.defaultParallelism
    rows = models._labelled(df.repartition(20 * cores), "Class")
    assert rows.rdd.getNumPartitions() <= 2 * cores
    assert sorted(r.txn_id for r in rows.collect()) == list(range(600))


def test_saved_model_is_not_replaced(spark, planted, tmp_path):
    df, _, _ = planted
    model = models.fit_forest(df, COLS, trees=5, depth=3)
    path = str(tmp_path / "m")
    models.save_model(model, path, 0.5)
    with pytest.raises(Exception):
        models.save_model(model, path, 0.5)


def test_load_or_train_trains_once(spark, planted, tmp_path):
    df, _, _ = planted
    calls = []

    def train():
        calls.append(1)
        return models.fit_forest(df, COLS, trees=5, depth=3)

    path = str(tmp_path / "prod")
    _, _, first = models.load_or_train(spark, path, train)
    _, _, second = models.load_or_train(spark, path, train)
    assert (first, second, len(calls)) == ("trained", "loaded", 1)


def test_newest_complete_version_serves(spark, planted, tmp_path):
    df, _, _ = planted
    store = str(tmp_path / "store")
    model = models.fit_scaled_logistic(df, COLS)
    with pytest.raises(models.NoModel):
        models.load_newest(spark, store)
    assert [models.save_version(spark, model, store, t, run_id=7) for t in (0.1, 0.2)] == [1, 2]
    # A save that broke off after its first stage.
    PipelineModel(model.stages[:1]).save(models.version_path(store, 3))
    _, meta = models.load_newest(spark, store)
    assert (meta["version"], meta["threshold"], meta["run_id"], list(meta["failed"])) == (2, 0.2, 7, [3])
    assert models.newest_version(spark, store) == 2
    # The next save leaves the broken one alone; then damage all but the first.
    assert models.save_version(spark, model, store, 0.4) == 4
    for version in (2, 4):
        for part in (tmp_path / "store" / f"version={version:06d}" / "metadata").glob("*part-*"):
            part.write_text("damaged for the test")
    _, meta = models.load_newest(spark, store)
    assert meta["version"] == 1 and sorted(meta["failed"]) == [2, 3, 4]


def test_first_copy_of_a_transaction_counts(spark):
    # Made-up rows: 1 is labelled only in a later copy, 2 loses a feature in one.
    row = {c: 1.0 for c in FEATURES}
    rows = [(1, 10, {**row}, None), (1, 20, {**row}, 1), (2, 10, {**row}, 0), (2, 20, {**row, "V3": None}, 0),
            (3, 20, {**row}, 1), (3, 10, {**row, "V3": None}, 1)]
    card = spark.createDataFrame([(i, at, y, *[f[c] for c in FEATURES]) for i, at, f, y in rows],
                                 "txn_id long, ingested_at long, Class int, " + ", ".join(f"`{c}` double" for c in FEATURES))
    assert [r.txn_id for r in inputs.complete_transactions(inputs.first_arrivals(card)).collect()] == [2]
    assert {r.txn_id for r in inputs.labelled_transactions(inputs.first_arrivals(card)).collect()} == {2, 3}


def test_a_forest_keeps_nodes_while_they_fit_in_memory(planted, monkeypatch):
    df, _, _ = planted
    kept = models.fit_forest(df, COLS, trees=10, depth=8)
    monkeypatch.setattr(models, "KEPT_NODES", 10)
    found = models.fit_forest(df, COLS, trees=10, depth=8)
    assert kept.stages[-1].getCacheNodeIds() and not found.stages[-1].getCacheNodeIds()
    assert kept.stages[-1].toDebugString.split("\n")[1:] == found.stages[-1].toDebugString.split("\n")[1:]


def test_large_fits_run_alone():
    assert modeling._at_once(30_000) == modeling.PARALLEL_FITS and modeling._at_once(3_000_000) == 1


def test_a_test_part_is_scored_once(spark, planted):
    df, _, _ = planted
    calls = spark.sparkContext.accumulator(0)

    def score(a):
        calls.add(1)
        return 1 / (1 + abs(a))

    scored = df.withColumn("score", F.udf(score, "double")("a"))
    found = modeling.holdout_metrics(scored).first()
    assert calls.value == df.count() == found.test_rows
    empty = modeling.holdout_metrics(df.withColumn("score", F.lit(0.5)).limit(0)).first()
    assert (empty.auc, empty.precision, empty.recall, empty.f1) == (None, 0.0, 0.0, 0.0)


def test_comparison_rebalances_the_training_part_once_a_sampler(spark, planted, tmp_path, monkeypatch):
    df, _, _ = planted
    df = df.withColumns({c: F.col("a") if i % 2 else F.col("b") for i, c in enumerate(FEATURES)}).drop("a", "b")
    train, test = df.where("txn_id % 3 > 0"), df.where("txn_id % 3 = 0")
    sizes = []

    def sampler(name, rows, near=None):
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(modeling, "three_way", lambda *_: (train, None, test))
    monkeypatch.setattr(modeling, "apply_sampler", sampler)
    monkeypatch.setattr(modeling, "_fit_family", lambda name, rows: models.fit_logistic(rows, FEATURES))
    board = modeling.compare_models(spark, str(tmp_path)).collect()
    assert sorted(r["rank"] for r in board) == [1, 2, 3, 4, 5] and len({r.auc for r in board}) == 1
    assert sizes.count(400) == len(modeling.SAMPLERS) and len(sizes) == len(modeling.SAMPLERS) + 5


def test_rows_for_fits_lie_in_even_parts(spark):
    rows = spark.range(200_000).withColumnRenamed("id", "txn_id")
    sizes = modeling.spread(rows, 200_000).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == 2 * spark.sparkContext.defaultParallelism and sizes.max() < 1.1 * sizes.min()
    assert modeling.spread(rows.limit(5), 5).rdd.getNumPartitions() == 1
