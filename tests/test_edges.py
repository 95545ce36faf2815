"""Odd inputs: constant columns, strict request bodies, tables of part files,
datasets without an earlier run and rescaled features."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from rarelens.functions.columns import FEATURES, ID, LABEL
from rarelens.operators import models, profile, quality
from rarelens.plans import modeling, training
from rarelens.session import folders, materialize, scratch, work_path
from rarelens.sources import requests, tables


def _transactions(spark, n=400, frauds=40):
    """Clean transactions made up for the test; V1 tells fraud from the rest."""
    fraud = (F.col(ID) < frauds).cast("int")
    noise = {f"V{i}": (F.pmod(F.xxhash64(ID, F.lit(i)), F.lit(1000)) / 1000.0) for i in range(1, 29)}
    df = spark.range(n).withColumnRenamed("id", ID).withColumns(noise)
    return (df.withColumn("V1", F.col("V1") + 5 * fraud).withColumn("Time", F.col(ID) * 1000.0)
            .withColumn("Amount", F.col("V2") * 100 + 1).withColumn(LABEL, fraud)
            .withColumn("merchant_id", F.lit(1).cast("long"))
            .withColumn("ts", F.timestamp_seconds(F.lit(1756684800) + F.col("Time")))
            .withColumn("ingested_at", F.col("ts")))


def test_constant_feature_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0), (1.0, 3.0, 1), (1.0, 5.0, 1)], "a double, b double, y int")
    got = {r.a: r.r for r in profile.pearson_pairs(df, [("a", "y"), ("b", "y")]).collect()}
    assert got["a"] is None
    assert got["b"] == pytest.approx(df.corr("b", "y"))


@pytest.mark.parametrize("body, error", [
    ('{"Time": 1}', None), (' {"Time": "1"} ', None), ('{}', requests.NO_DATA), (None, requests.NO_DATA),
    ("{'Time': 1}", requests.INVALID), ('{"Time": 1} junk', requests.INVALID), ('{"Time": NaN}', requests.INVALID),
    ('{"Time": 1}, {"Time": 2}', requests.INVALID), ('{"Time": 1}] x', requests.INVALID),
    ('{"Time": 1}} x', requests.INVALID), ('[1]', requests.INVALID), ('5', requests.INVALID), ('', requests.INVALID),
])
def test_only_one_json_object_is_a_request(spark, body, error):
    df = spark.createDataFrame([(body,)], "payload string")
    assert requests.parse_payload(df).first()["error"] == error


def test_validation_without_earlier_run(spark):
    none = spark.createDataFrame([], "fraud_rate double, num_features int")
    verdict = quality.validate(_transactions(spark), none).collect()
    assert len(verdict) == 1 and verdict[0].is_valid and not verdict[0].drift_detected


def test_rebalancing_does_not_depend_on_the_unit_of_time(spark):
    df = _transactions(spark, 300, 20).select(ID, *FEATURES, LABEL)
    slow = modeling.rebalanced(df.withColumn("Time", F.col("Time") * 1000))
    fast = modeling.rebalanced(df)
    key = lambda d: sorted(round(r.V3, 6) for r in d.select("V3").collect())
    assert key(slow) == key(fast)


def test_training_keeps_history_and_serves_the_promoted_model(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _transactions(spark, 3000, 60).write.parquet(f"{folder}/card_txns.parquet")
    spark.read.parquet(f"{sf_dir('sf0.001')}/training_runs.parquet").limit(0).write.parquet(
        f"{folder}/training_runs.parquet")
    search = modeling.search_forest
    monkeypatch.setattr(modeling, "search_forest", lambda s, d: search(s, d, trials=1))
    runs = [training.training_job(spark, folder).first() for _ in range(2)]
    assert [r.status for r in runs] == ["promoted", "promoted"]
    history = training.training_history(spark, folder)
    assert {r.run_id for r in history.collect()} == {r.run_id for r in runs}
    _, meta = modeling.promoted_model(spark, folder)
    assert meta["run_id"] == runs[-1].run_id and meta["threshold"] == pytest.approx(runs[-1].threshold)


def test_unreadable_model_is_not_replaced(spark, tmp_path):
    store = str(tmp_path / "store")
    broken = f"{models.version_path(store, 1)}/decision"
    spark.createDataFrame([("{}",)], "meta string").write.text(broken)
    rows = _transactions(spark, 200, 40)
    _, meta, source = models.load_or_train(spark, store, lambda: models.fit_logistic(rows, FEATURES))
    assert (source, meta["version"]) == ("trained", 2)
    assert spark.read.text(broken).first()[0] == "{}"


def test_scratch_tables_last_until_the_end_of_their_block(spark):
    place = work_path(spark, "scratch")
    before = folders(spark, place)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was = spark.conf.get(setting)
    with pytest.raises(ZeroDivisionError), scratch(spark):
        rows = materialize(spark.range(100).repartition(3, "id"))
        own = set(folders(spark, place)) - set(before)
        assert rows.count() == 100 and len(own) == 1
        assert rows.inputFiles()[0].split(os.sep)[-3] in own
        1 / 0
    assert folders(spark, place) == before
    assert spark.conf.get(setting) == was
    assert materialize(spark.range(5)).count() == 5
