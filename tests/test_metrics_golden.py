"""Small hand-checked cases for the metric operators: ties, boundaries and
zero denominators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens.functions import ordered
from rarelens.operators import metrics, profile, quantiles

LABELS = [1, 0, 1, 0, 1, 0, 0, 0]
SCORES = [.9, .8, .8, .5, .5, .3, .2, .1]


@pytest.fixture(scope="module")
def tied(spark):
    rows = [(i, y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "txn_id long, Class int, score double")


def one(df, col):
    return df.collect()[0][col]


def test_auc_ap_and_trapezoid(tied):
    assert one(metrics.roc_auc(tied), "roc_auc") == pytest.approx(0.866667, abs=1e-6)
    assert one(metrics.average_precision(tied), "average_precision") == pytest.approx(0.755556, abs=1e-6)
    assert one(metrics.pr_auc_trapezoid(tied), "pr_auc") == pytest.approx(0.822222, abs=1e-6)


def test_f1_strict_and_inclusive(tied):
    assert one(metrics.binary_metrics(tied), "f1") == pytest.approx(0.666667, abs=1e-6)
    assert one(metrics.binary_metrics(tied, inclusive=True), "f1") == pytest.approx(0.75)


def test_threshold_search(tied):
    g = metrics.best_threshold_grid(tied).collect()[0]
    assert g.best_threshold == 0.30000000000000004 and g.best_f1 == pytest.approx(0.75)
    c = metrics.best_threshold_curve(tied).collect()[0]
    assert c.best_threshold == 0.5 and c.f1 == pytest.approx(0.75, abs=1e-6)


def test_roc_curve_shape(tied):
    pts = sorted(metrics.roc_curve(tied).collect(), key=lambda r: r.position)
    assert pts[0].threshold == float("inf") and (pts[0].fpr, pts[0].tpr) == (0, 0)
    assert (pts[-1].fpr, pts[-1].tpr) == (1, 1)
    fprs = [p.fpr for p in pts]
    assert fprs == sorted(fprs)


def test_auc_invariant_to_monotone_transform(tied):
    base = one(metrics.roc_auc(tied), "roc_auc")
    moved = tied.withColumn("score", F.col("score") * 3 + 7)
    assert one(metrics.roc_auc(moved), "roc_auc") == pytest.approx(base)
    flipped = tied.withColumn("score", -F.col("score"))
    assert one(metrics.roc_auc(flipped), "roc_auc") == pytest.approx(1 - base)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0, .3), (2, 0, .6)], "txn_id long, Class int, score double")
    assert one(metrics.roc_auc(df), "roc_auc") is None


def test_no_predicted_positive_gives_zero(spark):
    df = spark.createDataFrame([(1, 1, .3), (2, 0, .2)], "txn_id long, Class int, score double")
    r = metrics.binary_metrics(df).collect()[0]
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_one_column_statistics(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    long = profile.to_long(df, ["x"])
    q = {r.p: r.value for r in profile.exact_quantiles(long, ["feature"], [.25, .5, .75, .9]).collect()}
    assert (q[.25], q[.5], q[.75]) == (2, 3, 4) and q[.9] == pytest.approx(61.6)
    h = sorted(metrics.histogram_bins(long, ["feature"], "value", 3).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in h] == [4, 0, 1] and [r.lo for r in h] == [1, 34, 67]


def test_exact_quantiles_of_odd_values(spark):
    rng = np.random.default_rng(1)
    groups = {"repeated": np.concatenate([rng.normal(size=3000), np.full(2000, 0.25)]),
              "spread": rng.normal(size=999) * 10.0 ** rng.integers(-300, 300, 999),
              "neighbours": np.nextafter(1.0, [0, 2, 2, 0, 1]), "tiny": [5e-324, 0.0, -0.0, -5e-324, 1e-310],
              "endless": [float("-inf"), 1.0, 2.0, float("inf"), float("inf")], "single": [7.0]}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "feature string, value double")
    probs = [0.0, .1, .25, .5, .77, 1.0]
    got = {(r.feature, r.p): (r.n, r.value) for r in quantiles.exact_quantiles(df, ["feature"], probs).collect()}
    assert len(got) == len(groups) * len(probs)
    for name, values in groups.items():
        ordered_values = sorted(values)
        for p in probs:
            at = p * (len(values) - 1)
            low, high = ordered_values[math.floor(at)], ordered_values[min(math.floor(at) + 1, len(values) - 1)]
            want = low if low == high else low + (at - math.floor(at)) * (high - low)
            assert got[name, p][0] == len(values)
            assert got[name, p][1] == want or math.isnan(want), (name, p)
    assert quantiles.exact_quantiles(df.limit(0), ["feature"], probs).count() == 0


def test_curves_do_not_depend_on_how_scores_are_split(spark, monkeypatch):
    scored = spark.range(3000).select(
        F.col("id").alias("txn_id"), (F.col("id") % 7 == 0).cast("int").alias("Class"),
        F.round(F.pmod(F.xxhash64("id"), F.lit(997)) / 997.0, 3).alias("score"))
    curves = (metrics.roc_curve, metrics.pr_curve)
    whole = [sorted(map(tuple, curve(scored).collect())) for curve in curves]
    monkeypatch.setattr(ordered, "SMALL_SCAN_ROWS", 0)
    assert [sorted(map(tuple, curve(scored).collect())) for curve in curves] == whole
