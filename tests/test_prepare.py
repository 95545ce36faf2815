"""Properties of the exact stratified splits, folds and reference sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rarelens.operators import prepare


@pytest.fixture(scope="module")
def labelled(spark):
    # 1000 rows, 20 positives, ids not contiguous.
    rows = [(i * 7 + 3, 1 if i % 50 == 0 else 0) for i in range(1000)]
    return spark.createDataFrame(rows, "txn_id long, Class int")


def counts(df, col):
    return {(r[col], r.Class): r["count"] for r in df.groupBy(col, "Class").count().collect()}


def test_split_is_exact_and_stratified(labelled):
    s = prepare.stratified_split(labelled, 0.2, 42)
    c = counts(s, "split")
    assert c[("test", 1)] == 4 and c[("test", 0)] == 196
    assert c[("train", 1)] == 16 and c[("train", 0)] == 784
    assert s.select("txn_id").distinct().count() == 1000


def test_split_repeatable_and_partition_independent(labelled):
    a = {r.txn_id for r in prepare.stratified_split(labelled, 0.2, 42).filter("split = 'test'").collect()}
    b = {r.txn_id for r in prepare.stratified_split(labelled.repartition(7), 0.2, 42)
         .filter("split = 'test'").collect()}
    c = {r.txn_id for r in prepare.stratified_split(labelled, 0.2, 43).filter("split = 'test'").collect()}
    assert a == b and a != c


def test_split_with_many_ranges_matches_single_range(labelled):
    a = {r.txn_id for r in prepare.stratified_split(labelled, 0.3, 42).filter("split = 'test'").collect()}
    b = {r.txn_id for r in prepare.stratified_split(labelled, 0.3, 42, n_rows_hint=10 ** 9)
         .filter("split = 'test'").collect()}
    assert a == b


def test_split_leaves_rows_where_they_lie(labelled):
    plan = prepare.stratified_split(labelled, 0.2, 42)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_split_takes_the_first_drawn_of_each_class(labelled):
    ranked = prepare.rank_within_class(labelled, 42, "split")
    first = ranked.filter("rank <= IF(Class = 1, 4, 196)")
    test = prepare.stratified_split(labelled, 0.2, 42).filter("split = 'test'")
    assert {r.txn_id for r in first.collect()} == {r.txn_id for r in test.collect()}


def test_split_is_exact_where_ids_repeat_or_lack(spark):
    for key in ("CAST(1 AS BIGINT)", "CAST(NULL AS BIGINT)", "id % 3"):
        df = spark.range(100).selectExpr(f"{key} AS txn_id", "CAST(id % 10 = 0 AS INT) AS Class")
        c = counts(prepare.stratified_split(df, 0.2, 42), "split")
        assert c == {("test", 0): 18, ("test", 1): 2, ("train", 0): 72, ("train", 1): 8}


def test_split_of_no_rows(labelled):
    assert prepare.stratified_split(labelled.limit(0), 0.2, 42).count() == 0


def test_largest_remainder_ties_to_class_zero(spark):
    # 5 + 5 rows, test size ceil(0.3 * 10) = 3: floors 1 and 1, equal remainders.
    df = spark.createDataFrame([(i, i % 2) for i in range(10)], "txn_id long, Class int")
    q = {r.Class: r.quota for r in prepare.class_quotas(df, 0.3).collect()}
    assert q == {0: 2, 1: 1}


def test_three_way_split(labelled):
    c = counts(prepare.train_val_test_split(labelled, seed=42), "split")
    assert sum(v for (s, _), v in c.items() if s == "test") == 200
    assert sum(v for (s, _), v in c.items() if s == "validation") == math.ceil(0.25 * 800)


def test_folds_balanced(labelled):
    f = prepare.stratified_folds(labelled, 5, 42)
    c = counts(f, "fold")
    for cls in (0, 1):
        sizes = [c.get((k, cls), 0) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    totals = [sum(v for (k, _), v in c.items() if k == fold) for fold in range(5)]
    assert max(totals) - min(totals) <= 1


def test_balanced_weights_sum(labelled):
    w = prepare.balanced_weights(labelled).groupBy("Class").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == pytest.approx(500.0) for r in w)


def test_reference_sample_size_and_repeatability(labelled):
    a = [r.txn_id for r in prepare.reference_sample(labelled, 100, 42).collect()]
    b = [r.txn_id for r in prepare.reference_sample(labelled.repartition(5), 100, 42).collect()]
    assert len(set(a)) == 100 and set(a) == set(b)
    assert prepare.reference_sample(labelled, 5000, 42).count() == 1000


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in (1, 2, 3, 4, 100)], "Amount double, Time double")
    out = prepare.standardize(df).collect()
    vals = [r.Amount for r in out]
    assert sum(vals) == pytest.approx(0, abs=1e-9)
    assert (sum(v * v for v in vals) / 5) == pytest.approx(1)
    assert all(r.Time == 0 for r in out)
