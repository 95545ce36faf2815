"""Continuous scoring of scoring requests.

The request log is read as a file stream with a declared schema.  A request
that arrives twice is scored once (``dropDuplicates`` on the id; the only
state is the set of ids seen, and nothing is dropped for lateness).  Each
micro-batch is parsed, aligned and scored in one narrow stage and written
to two sinks, scored and rejected rows, under a folder named by the batch
id.  A batch replayed after a failure overwrites its own folder, so
restarting from the checkpoint neither loses nor duplicates rows.

Each micro-batch is scored by the newest complete version of the model store,
so a promotion takes effect without a restart.  The version is noted before the
batch is scored, and a replay uses the one noted.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.operators import models
from rarelens.session import path_exists
from rarelens.sources import requests
from rarelens.sources.tables import SCORE_REQUESTS_SCHEMA, stream_path

OUTPUT_COLUMNS = ["request_id", "error", "prediction", "fraud_probability", "normal_probability",
                  "is_fraud"]


#: Ids seen are kept on local disk, with snapshots in the checkpoint, so their
#: number is not bound by the memory of the executors.
_STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _version_for(spark: SparkSession, out_dir: str, batch_id: int, store: str) -> int:
    """The model version of a batch: the one noted for it, else the newest."""
    note = os.path.join(out_dir, "versions", f"batch={batch_id}")
    if path_exists(spark, os.path.join(note, "_SUCCESS")):
        return int(spark.read.text(note).first()[0])
    version = models.newest_version(spark, store)
    if version is None:
        raise models.NoModel(f"no complete version in {store}")
    spark.createDataFrame([(str(version),)], "version string").coalesce(1).write.mode("overwrite").text(note)
    return version


def start(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
          store: str, channel: str = "api", files_per_trigger: int = 1000):
    """Starts the scoring stream over ``source``, a file or a folder of part
    files, and returns the running query (trigger: all available data, then
    stop).  ``store`` is the model store to score with."""
    from rarelens.plans.scoring import score_requests_with

    stream = (spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(stream_path(source)))
    picked = (stream.filter(F.col("channel") == channel).select("request_id", "payload")
              .dropDuplicates(["request_id"]))

    loaded: dict[int, PipelineModel] = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = _version_for(spark, out_dir, batch_id, store)
        if version not in loaded:
            loaded.clear()
            loaded[version], _ = models.load_model(spark, models.version_path(store, version))
        model = loaded[version]
        scored = score_requests_with(model, requests.parse_payload(batch)).persist()
        ok = F.col("error").isNull()
        scored.filter(ok).write.mode("overwrite").parquet(
            os.path.join(out_dir, "scored", f"batch={batch_id}"))
        scored.filter(~ok).write.mode("overwrite").parquet(
            os.path.join(out_dir, "rejected", f"batch={batch_id}"))
        scored.unpersist()

    # A query takes its settings when it starts; the session keeps its own.
    before = {k: spark.conf.get(k, None) for k in _STATE_STORE}
    for k, v in _STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        return (picked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def results(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scored and rejected rows written so far."""
    parts = []
    for sink in ("scored", "rejected"):
        try:
            parts.append(spark.read.parquet(os.path.join(out_dir, sink)).select(*OUTPUT_COLUMNS))
        except AnalysisException:
            # Nothing written to this sink yet.
            continue
    if not parts:
        return spark.createDataFrame([], "request_id long, error string, prediction int, "
                                         "fraud_probability double, normal_probability double, "
                                         "is_fraud boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
