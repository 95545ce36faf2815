"""Scoring jobs: decision rules on the score log, and batch scoring of
transactions and scoring requests with the production model.

Scoring serves the balanced forest of ``train_forest``, kept in a model store
in the shared work folder; a job loads the newest version that loads and trains
and saves one only when none does.  A newer delivery is scored by the model that
the latest training run promoted.  Scoring is one narrow stage (parse, align, transform) with no
shuffle; each row's result depends on that row alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES, ID, LABEL, clean, utc_timestamp
from rarelens.operators import inputs, metrics, models, quality
from rarelens.plans import evaluation, modeling, requests as request_jobs
from rarelens.plans.evaluation import CHAMPION
from rarelens.plans.monitoring import CURRENT_FROM
from rarelens.session import dir_key, materialize, work_path
from rarelens.sources import requests, tables

SERVED_THRESHOLD = 0.105
OVERRIDE_LIMIT = 10000.0
OVERRIDE_FRAUD_PROBABILITY = 0.9


# ---------------------------------------------------------------- score-log rules

def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = SERVED_THRESHOLD) -> DataFrame:
    """Logged scores flagged at the served threshold (score >= 0.105)."""
    pairs = inputs.score_pairs(tables.model_scores(spark, data_dir))
    return pairs.select(ID, "model_version", "score",
                        (F.col("score") >= threshold).cast("int").alias("prediction"))


APPLY_THRESHOLD_SQL = """
SELECT txn_id, model_version, max(score) AS score, CAST(max(score) >= 0.105 AS INTEGER) AS prediction
FROM model_scores WHERE score IS NOT NULL GROUP BY txn_id, model_version
"""


def override_rule(df: DataFrame, limit: float = OVERRIDE_LIMIT) -> DataFrame:
    """Large-amount rule over (Amount, score): above ``limit`` the payment is
    flagged with fixed probabilities 0.9 / 0.1; otherwise the score decides
    with ``> 0.5``."""
    over = F.coalesce(F.col("Amount") > limit, F.lit(False))
    fraud_p = F.when(over, F.lit(OVERRIDE_FRAUD_PROBABILITY)).otherwise(F.col("score"))
    return df.select(
        "*", F.when(over, F.lit(1)).otherwise((F.col("score") > 0.5).cast("int")).alias("prediction"),
        fraud_p.alias("fraud_probability"), (1 - fraud_p).alias("normal_probability"),
        over.alias("overridden"))


def _champion_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), ["Amount"])
    pairs = inputs.score_pairs(tables.model_scores(spark, data_dir), [CHAMPION]).drop("model_version")
    return txn.join(pairs, ID)


def amount_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion's decisions with payments above 10,000 always flagged."""
    return override_rule(_champion_amounts(spark, data_dir)).select(
        ID, "prediction", "fraud_probability", "normal_probability", "overridden")


_OVERRIDE_BASE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, Amount FROM card_txns),
p AS (SELECT txn_id, max(score) AS score FROM model_scores
      WHERE score IS NOT NULL AND model_version = '{CHAMPION}' GROUP BY txn_id),
j AS (SELECT t.txn_id, coalesce(t.Amount > 10000, false) AS over, p.score FROM t JOIN p USING (txn_id)),
o AS (SELECT txn_id, CASE WHEN over THEN 1 ELSE CAST(score > 0.5 AS INTEGER) END AS prediction,
             CASE WHEN over THEN 0.9 ELSE score END AS fraud_probability,
             1 - CASE WHEN over THEN 0.9 ELSE score END AS normal_probability, over AS overridden FROM j)
"""

AMOUNT_OVERRIDE_SQL = _OVERRIDE_BASE_SQL + "SELECT * FROM o"


def decision_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict text and confidence for each scored transaction."""
    o = override_rule(_champion_amounts(spark, data_dir))
    verdict = F.when(F.col("prediction") == 1, F.lit("FRAUDULENT TRANSACTION")).otherwise(
        F.lit("NORMAL TRANSACTION"))
    return o.select(ID, verdict.alias("verdict"),
                    (100 * F.greatest("fraud_probability", "normal_probability")).alias("confidence"),
                    F.round(100 * F.col("fraud_probability"), 2).alias("fraud_pct"),
                    F.round(100 * F.col("normal_probability"), 2).alias("normal_pct"))


DECISION_CONFIDENCE_SQL = _OVERRIDE_BASE_SQL + """
SELECT txn_id, CASE WHEN prediction = 1 THEN 'FRAUDULENT TRANSACTION' ELSE 'NORMAL TRANSACTION' END AS verdict,
       100 * greatest(fraud_probability, normal_probability) AS confidence,
       round(100 * fraud_probability, 2) AS fraud_pct, round(100 * normal_probability, 2) AS normal_pct
FROM o
"""


# ---------------------------------------------------------------- model scoring

def decision_columns(scored: DataFrame, prob: str = "fraud_probability") -> DataFrame:
    """prediction (probability > 0.5; exactly 0.5 gives 0), normal
    probability and fraud flag next to a fraud probability."""
    return scored.withColumns({
        "prediction": (F.col(prob) > 0.5).cast("int"),
        "normal_probability": 1 - F.col(prob),
    }).withColumn("is_fraud", F.col("prediction") == 1)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction scored by the production model; missing
    features count as 0.0."""
    model, _, _ = modeling.served_forest(spark, data_dir)
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), FEATURES)
    filled = txn.select(ID, *[F.coalesce(clean(c), F.lit(0.0)).alias(c) for c in FEATURES])
    scored = decision_columns(models.fraud_probability(model, filled, "fraud_probability"))
    return scored.select(ID, "prediction", "fraud_probability", "normal_probability", "is_fraud")


def fit_baseline(spark: SparkSession, data_dir: str, before: str) -> PipelineModel:
    """The baseline model, which carries its scaling, fitted on the complete
    transactions with ``ts`` before a time."""
    earlier = tables.card_txns(spark, data_dir).where(F.col("ts") < utc_timestamp(before))
    fit = materialize(inputs.complete_transactions(inputs.first_arrivals(earlier, [*FEATURES, LABEL])))
    if fit.select(LABEL).distinct().count() < 2:
        raise quality.InvalidInput("fitting needs transactions of both classes")
    return models.fit_scaled_logistic(fit, FEATURES)


def score_from(spark: SparkSession, data_dir: str, since: str, model: PipelineModel) -> DataFrame:
    """Every transaction with ``ts`` from a time on, labelled or not, scored by
    a baseline model; missing features count as 0.0."""
    later = tables.card_txns(spark, data_dir).where(F.col("ts") >= utc_timestamp(since))
    filled = inputs.first_arrivals(later, [*FEATURES, LABEL]).select(
        ID, LABEL, *[F.coalesce(clean(c), F.lit(0.0)).alias(c) for c in FEATURES])
    return decision_columns(models.fraud_probability(model, filled, "fraud_probability"))


def out_of_time_scores(spark: SparkSession, data_dir: str, cut: str = CURRENT_FROM) -> DataFrame:
    """The baseline model fitted on the transactions before ``cut`` and tried
    on all later ones.  It is saved with its scaling and scores as loaded."""
    store = modeling.model_store(spark, data_dir, "baseline")
    version = models.save_version(spark, fit_baseline(spark, data_dir, cut), store, 0.5)
    model, _ = models.load_model(spark, models.version_path(store, version))
    return score_from(spark, data_dir, cut, model).select(ID, LABEL, "fraud_probability", "prediction")


def score_with_newest(spark: SparkSession, data_dir: str, store: str, since: str) -> DataFrame:
    """Transactions from a time on, scored by the newest version in a model
    store that loads, with its number.  Versions that do not load are logged;
    the job fails if none does."""
    model, meta = models.load_newest(spark, store)
    return score_from(spark, data_dir, since, model).select(
        ID, F.lit(int(meta["version"])).alias("model_version"), "fraud_probability", "prediction")


def score_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction of the newer delivery scored by the last promoted model
    at the threshold saved with it.  An amount that is no number is an error;
    other missing features, and those the delivery lacks, count as 0.0."""
    model, meta = modeling.promoted_model(spark, data_dir)
    rows = inputs.distinct_transactions(tables.incoming_txns(spark, data_dir))
    rows = rows.withColumn("Amount", quality.parse_amount(F.col("Amount")))
    known = [F.coalesce(clean(c), F.lit(0.0)).alias(c) if c in rows.columns else F.lit(0.0).alias(c)
             for c in meta["features"]]
    ok = F.col("error").isNull()
    scored = models.fraud_probability(
        model, rows.select(ID, F.when(F.col("Amount").isNull(), F.lit("bad_amount")).alias("error"), *known), "p")
    return scored.select(ID, "error", F.when(ok, F.col("p")).alias("fraud_probability"),
                         F.when(ok, F.lit(float(meta["threshold"]))).alias("threshold"),
                         F.when(ok, F.col("p") >= float(meta["threshold"])).alias("is_fraud"))


def score_requests_with(model, parsed: DataFrame) -> DataFrame:
    """Scores parsed API requests (``fields``, ``error``): well-formed ones
    get the model's outputs, the others their error and null outputs."""
    aligned = requests.aligned_features(parsed.select("request_id", "fields", "error"))
    prob = models.fraud_probability(model, aligned, "fraud_probability")
    prob = prob.withColumn("fraud_probability",
                           F.when(F.col("error").isNull(), F.col("fraud_probability")))
    out = decision_columns(prob).withColumn(
        "prediction", F.when(F.col("error").isNull(), F.col("prediction"))).withColumn(
        "is_fraud", F.when(F.col("error").isNull(), F.col("is_fraud")))
    return out.select("request_id", "error", "prediction", "fraud_probability",
                      "normal_probability", "is_fraud")


def score_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """API scoring requests scored by the production model; malformed or
    empty requests carry their error and go to a reject table too."""
    model, _, _ = modeling.served_forest(spark, data_dir)
    out = score_requests_with(model, request_jobs.api_requests(spark, data_dir))
    base = work_path(spark, "scored_requests", dir_key(data_dir))
    written = out.withColumn("status", F.when(F.col("error").isNull(), "scored").otherwise("rejected"))
    written.write.mode("overwrite").partitionBy("status").parquet(base)
    return spark.read.parquet(base).select("request_id", "error", "prediction", "fraud_probability",
                                           "normal_probability", "is_fraud")


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web-form requests: field errors, the large-amount rule, else the
    production model on Time and Amount with V1-V28 at 0.0."""
    model, _, _ = modeling.served_forest(spark, data_dir)
    forms = request_jobs.form_requests(spark, data_dir)
    err = (F.when(F.col("time_error").isNotNull(), F.concat(F.lit("Time: "), F.col("time_error")))
           .when(F.col("amount_error").isNotNull(), F.concat(F.lit("Amount: "), F.col("amount_error"))))
    rows = forms.select("request_id", err.alias("error"),
                        F.col("time_value").alias("Time"), F.col("amount_value").alias("Amount"),
                        *[F.lit(0.0).alias(c) for c in FEATURES if c not in ("Time", "Amount")])
    rows = rows.withColumns({"Time": F.coalesce("Time", F.lit(0.0)), "Amount_in": F.col("Amount"),
                             "Amount": F.coalesce("Amount", F.lit(0.0))})
    prob = models.fraud_probability(model, rows, "model_p")
    ok = F.col("error").isNull()
    over = ok & (F.col("Amount_in") > OVERRIDE_LIMIT)
    fraud_p = F.when(~ok, F.lit(None)).when(over, F.lit(OVERRIDE_FRAUD_PROBABILITY)).otherwise(F.col("model_p"))
    out = prob.select(
        "request_id", "error",
        F.when(~ok, F.lit(None)).when(over, F.lit(1)).otherwise((F.col("model_p") > 0.5).cast("int"))
        .alias("prediction"),
        fraud_p.alias("fraud_probability"), (1 - fraud_p).alias("normal_probability"),
        F.when(ok, over).alias("overridden"))
    return out


def load_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the saved production model, training and saving it when none
    loads; reports where it came from, its features and threshold."""
    model, meta, source = modeling.served_forest(spark, data_dir)
    path = models.version_path(modeling.model_store(spark, data_dir, "forest"), meta["version"])
    forest = model.stages[-1]
    return spark.createDataFrame(
        [(path, source, meta["features"], float(meta["threshold"]), int(forest.getNumTrees))],
        "model_path string, source string, features array<string>, threshold double, trees int")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full evaluation of the saved forest on its test part as named tables
    in long form (table, item, metric, value): metrics, confusion counts,
    cross-validation by refits, ROC and PR curves, score distribution, bias,
    high-value disparity, best thresholds and feature importances."""
    split = modeling.split_rows(spark, data_dir)
    model = modeling.saved_forest(spark, data_dir, split)
    test = split.filter(F.col("split") == "test").drop("split")
    scored = materialize(models.fraud_probability(model, test).select(LABEL, "score"))
    counts = metrics.summarize(scored)

    def long(df: DataFrame, table: str, item: F.Column, cols) -> DataFrame:
        return df.select(F.lit(table).alias("table"), item.cast("string").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(c).alias("metric"),
                                                     F.col(c).cast("double").alias("value"))
                                            for c in cols])))

    item = F.lit("forest")
    m = metrics.binary_metrics(counts)
    rates = scored.agg(F.avg((F.col("score") > 0.5).cast("double")).alias("prediction_fraud_rate"),
                       F.avg(F.col(LABEL).cast("double")).alias("actual_fraud_rate"))
    parts = [
        long(m.crossJoin(metrics.roc_auc(counts)).join(metrics.average_precision(counts), how="left"), "metrics", item,
             ["accuracy", "precision", "recall", "f1", "specificity", "false_positive_rate",
              "false_negative_rate", "roc_auc", "average_precision"]),
        long(m, "confusion_matrix", item, ["tn", "fp", "fn", "tp"]),
        long(evaluation.fold_metrics(modeling.refit_by_fold(model, test)), "cv_summary",
             F.concat_ws(":", "stat", "fold"), ["auc", "precision", "recall", "f1"]),
        long(metrics.roc_curve(counts), "roc_curve", F.col("position"), ["threshold", "fpr", "tpr"]),
        long(metrics.pr_curve(counts), "pr_curve", F.col("position"), ["threshold", "precision", "recall"]),
        long(metrics.density_histogram(scored, [LABEL], "score", 50), "score_distribution",
             F.concat_ws(":", LABEL, "bin"), ["lo", "hi", "count", "density"]),
        long(rates.withColumn("prediction_bias", F.col("prediction_fraud_rate") - F.col("actual_fraud_rate")),
             "bias", item, ["prediction_fraud_rate", "actual_fraud_rate", "prediction_bias"]),
        long(evaluation.high_value_disparity(spark, data_dir), "high_value_disparity", F.lit("amount"),
             ["q", "high_rows", "high_value_fraud_rate", "low_rows", "low_value_fraud_rate"]),
        long(metrics.best_threshold_grid(counts), "best_threshold_grid", item, ["best_threshold", "best_f1"]),
        long(metrics.best_threshold_curve(counts), "best_threshold_curve", item,
             ["best_threshold", "f1", "precision", "recall"]),
        long(models.importances(model, spark), "feature_importance", F.col("feature"), ["importance"]),
    ]
    return reduce(DataFrame.unionByName, parts)
