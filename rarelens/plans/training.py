"""The end-to-end training run.

ingest -> validate -> (stop if invalid) -> exact 80/20 split -> forest
search for validation recall on the training part (rebalanced) -> refit ->
test at the tuned threshold -> promotion gate -> save the model only when
ready -> append the run to the training history, keeping the five latest
runs per dataset.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES, ID, LABEL
from rarelens.operators import inputs, models, prepare, quality
from rarelens.plans import modeling, preparation
from rarelens.plans.modeling import READY_AUC, READY_RECALL
from rarelens.plans.monitoring import MAIN_DATASET, latest_run
from rarelens.plans.runs import append_run, training_history
from rarelens.session import materialize
from rarelens.sources import tables

RUN_COLUMNS = ("run_id long, run_date timestamp, num_samples long, num_features int, fraud_rate double, "
               "auc double, precision double, recall double, f1 double, threshold double, "
               "ready boolean, status string")


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training run over the transaction table; one row describing it."""
    run_id = time.time_ns() // 1000
    card = tables.card_txns(spark, data_dir)
    ingest = quality.ingest_summary(card).first()
    base = latest_run(training_history(spark, data_dir)).select("fraud_rate", "num_features")
    verdict = quality.validate(card, base).first()
    row = {"run_id": run_id, "num_samples": ingest.num_samples, "num_features": ingest.num_features,
           "fraud_rate": ingest.fraud_rate, "auc": None, "precision": None, "recall": None, "f1": None,
           "threshold": None, "ready": False, "status": "failed"}
    if verdict.is_valid:
        rows, best_i, model, scored = modeling.search_forest(spark, data_dir)
        threshold = rows[best_i][5]
        m = modeling._metric_row(scored, threshold, inclusive=True)
        row.update(auc=m["auc"], precision=m["precision"], recall=m["recall"], f1=m["f1"],
                   threshold=threshold)
        ready = (row["auc"] or 0) >= READY_AUC and (row["recall"] or 0) >= READY_RECALL
        row.update(ready=ready, status="promoted" if ready else "rejected")
        if ready:
            models.save_version(spark, model, modeling.model_store(spark, data_dir, "promoted"), threshold,
                                run_id=run_id)
    run_date = datetime.datetime.now(datetime.timezone.utc)
    out = spark.createDataFrame([(row["run_id"], run_date, row["num_samples"], row["num_features"],
                                  row["fraud_rate"], row["auc"], row["precision"], row["recall"],
                                  row["f1"], row["threshold"], row["ready"], row["status"])], RUN_COLUMNS)
    append_run(spark, data_dir, out.withColumns({
        "dataset": F.lit(MAIN_DATASET), "trigger": F.lit("manual"),
        "final_features": F.array(*[F.lit(c) for c in FEATURES])}), run_id)
    return out.select(*[c.split()[0] for c in RUN_COLUMNS.split(", ")])


def retrain_on_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production forest fitted without and with the newer delivery, both
    tested on the same held-out rows of the old and the new transactions.

    The retrained model is saved only if it is ready."""
    accepted = preparation.incoming_batch(spark, data_dir).where("status = 'accepted'")
    new = inputs.complete_transactions(accepted.select(
        ID, *[F.col(c).alias(c) for c in FEATURES if c != "V28"], F.lit(0.0).alias("V28"), LABEL))
    new = materialize(modeling.spread(prepare.stratified_split(
        materialize(new.select(ID, *FEATURES, LABEL)), 0.2, modeling.SEED)))
    old = modeling.split_rows(spark, data_dir, first=True)
    train = {"current": old.where("split = 'train'"), "retrained": old.unionByName(new).where("split = 'train'")}
    test = materialize(old.unionByName(new).where("split = 'test'"))

    def one(name: str) -> DataFrame:
        model = models.fit_forest(train[name], FEATURES, 100, 10, 1, True, modeling.SEED)
        found = materialize(modeling.holdout_metrics(models.fraud_probability(model, test)))
        ready = F.coalesce((F.col("auc") >= READY_AUC) & (F.col("recall") >= READY_RECALL), F.lit(False))
        out = found.withColumn("ready", ready)
        if name == "retrained" and out.first().ready:
            models.save_version(spark, model, modeling.model_store(spark, data_dir, "retrained"), 0.5)
        size = train[name].agg(F.count("*").alias("train_rows"), F.count_if(F.col(LABEL) == 1).alias("train_frauds"))
        return size.crossJoin(out).select(F.lit(name).alias("model"), "train_rows", "train_frauds", *out.columns)

    return one("current").unionByName(one("retrained"))
