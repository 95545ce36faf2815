"""Frame helpers, the split writer and the synthetic generator."""

from __future__ import annotations

from pyspark.sql import functions as F

from rarelens.operators import frames
from rarelens.sources import sinks, synthetic


def test_generator_shape_and_repeatability(spark):
    a = synthetic.generate_transactions(spark, 2000, seed=1)
    assert len(a.columns) == 32 and a.count() == 2000
    first = [r.Time for r in a.limit(5).collect()]
    assert first == sorted(first)
    b = synthetic.generate_transactions(spark, 2000, seed=1)
    assert a.agg(F.sum("Amount")).first()[0] == b.agg(F.sum("Amount")).first()[0]
    assert a.agg(F.max("Amount")).first()[0] <= synthetic.AMOUNT_MAX * 3


def test_select_filter_head_best(spark):
    df = synthetic.generate_transactions(spark, 500, seed=2)
    assert frames.select_features(df).columns == [c for c in df.columns if c not in ("txn_id", "Class")]
    assert frames.filter_class(df, 0).columns == ["Time", "Amount"]
    assert [r.txn_id for r in frames.head_rows(df, 3).collect()] == [0, 1, 2]
    res = spark.createDataFrame([("a", 0, 0.9), ("b", 1, 0.95), ("c", 2, 0.95)],
                                "name string, position int, auc double")
    assert frames.best_candidate(res).first().name == "b"


def test_write_splits_round_trip(spark, tmp_path):
    df = synthetic.generate_transactions(spark, 300, seed=3)
    train, test = df.filter("Time < 100000"), df.filter("Time >= 100000")
    sinks.write_splits(train, test, str(tmp_path), fmt="csv")
    back = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / "test"))
    assert back.count() == test.count() and back.columns == df.columns
