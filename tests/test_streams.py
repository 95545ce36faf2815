"""Streaming jobs equal their batch counterparts and survive a restart from
their checkpoint without losing or duplicating rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import sf_dir
from rarelens.functions.columns import FEATURES
from rarelens.operators import models
from rarelens.sources import tables
from rarelens.streaming import requests


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_new_requests_get_the_promoted_model(spark, tmp_path):
    rows = tables.score_requests(spark, sf_dir("sf0.001")).where("channel = 'api'").dropDuplicates(["request_id"])
    half = F.col("request_id") <= rows.approxQuantile("request_id", [0.5], 0)[0]
    source, store, out = [str(tmp_path / n) for n in ("source", "store", "out")]
    # Two made-up models that score everything alike, the first low and the second high.
    x = spark.createDataFrame([(i, int(i < 5), *[float(i % 2)] * len(FEATURES)) for i in range(100)],
                              "txn_id long, Class int, " + ", ".join(f"`{c}` double" for c in FEATURES))
    low = models.fit_logistic(x, FEATURES, C=1e-9)
    high = models.fit_logistic(x.withColumn("Class", 1 - F.col("Class")), FEATURES, C=1e-9)

    def deliver(part):
        part.coalesce(1).write.mode("append").parquet(source)
        requests.start(spark, source, out, str(tmp_path / "checkpoint"), store).awaitTermination()
        return {r.request_id: r.fraud_probability for r in requests.results(spark, out).where("error is null").collect()}

    models.save_version(spark, low, store, 0.5)
    first = deliver(rows.where(half))
    models.save_version(spark, high, store, 0.5)
    both = deliver(rows.where(~half))
    assert first and len(both) > len(first)
    assert all(p < 0.5 for p in first.values()) and first.items() <= both.items()
    assert all(p > 0.5 for i, p in both.items() if i not in first)
    assert deliver(rows.limit(0)) == both
