"""Monitoring jobs: feature, label and schema drift, performance decay of the
champion model, and the periodic health report with its log.

The monitored span is split at ``CURRENT_FROM``: transactions before it are
the reference period, the rest the current one.  Each job takes
``(spark, data_dir)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import LABEL, V_FEATURES, utc_timestamp
from rarelens.operators import drift, inputs, metrics
from rarelens.plans.evaluation import CHAMPION
from rarelens.plans.history import LEVELS, level_name, level_rank
from rarelens.session import dir_key, work_path
from rarelens.sources import tables

CURRENT_FROM = "2025-09-16T00:00:00Z"
DRIFT_FEATURES = [*V_FEATURES, "Amount"]
MAIN_DATASET = "cards-main"
# Used when no training run recorded metrics.
FALLBACK_BASELINE = {"auc": 0.85, "precision": 0.8, "recall": 0.75}


def _periods(spark: SparkSession, data_dir: str, cols) -> tuple[DataFrame, DataFrame]:
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), ["ts", *cols])
    cut = utc_timestamp(CURRENT_FROM)
    return txn.filter(F.col("ts") < cut), txn.filter(F.col("ts") >= cut)


def _period_drift(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), ["ts", *DRIFT_FEATURES])
    return drift.period_drift(txn, F.col("ts") < utc_timestamp(CURRENT_FROM), DRIFT_FEATURES, threshold)


_DISTINCT_CARD_SQL = "(SELECT DISTINCT ON (txn_id) * FROM card_txns)"
_CUT_SQL = "TIMESTAMPTZ '2025-09-16 00:00:00+00'"


def _drift_sql(ref: str, cur: str, cols) -> str:
    def clean(c):
        return f'CASE WHEN isnan(CAST(CAST("{c}" AS VARCHAR) AS DOUBLE)) THEN NULL ELSE "{c}" END'
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS feature,
  (SELECT avg({clean(c)}) FROM {ref}) AS ref_mean, (SELECT stddev_samp({clean(c)}) FROM {ref}) AS ref_std,
  (SELECT avg({clean(c)}) FROM {cur}) AS cur_mean, (SELECT stddev_samp({clean(c)}) FROM {cur}) AS cur_std""")
    return " UNION ALL ".join(parts)


def feature_drift(spark: SparkSession, data_dir: str, threshold: float = drift.DRIFT_THRESHOLD) -> DataFrame:
    """Per feature (V1-V28, Amount): moments of the recent half-month against
    the earlier one, drift score and flag."""
    d = _period_drift(spark, data_dir, threshold)
    return d.select("feature", "ref_mean", "ref_std", "cur_mean", "cur_std", "drift_score", "drifted")


_FEATURE_DRIFT_BASE_SQL = f"""
WITH ref AS (SELECT * FROM {_DISTINCT_CARD_SQL} WHERE ts < {_CUT_SQL}),
cur AS (SELECT * FROM {_DISTINCT_CARD_SQL} WHERE ts >= {_CUT_SQL}),
m AS ({_drift_sql("ref", "cur", DRIFT_FEATURES)}),
s AS (SELECT *, greatest(abs(cur_mean - ref_mean), abs(cur_std - ref_std)) / (ref_std + 1e-6) AS drift_score FROM m)
"""

FEATURE_DRIFT_SQL = _FEATURE_DRIFT_BASE_SQL + """
SELECT feature, ref_mean, ref_std, cur_mean, cur_std, drift_score, drift_score > 0.1 AS drifted FROM s
"""


def incoming_feature_drift(spark: SparkSession, data_dir: str,
                           threshold: float = drift.DRIFT_THRESHOLD) -> DataFrame:
    """Drift of the newer delivery against the labelled table on the numeric
    features both share (V1-V27)."""
    cols = V_FEATURES[:27]
    ref = inputs.distinct_transactions(tables.card_txns(spark, data_dir), cols)
    cur = inputs.distinct_transactions(tables.incoming_txns(spark, data_dir), cols)
    return drift.feature_drift(ref, cur, cols, threshold).select("feature", "drift_score", "drifted")


INCOMING_FEATURE_DRIFT_SQL = f"""
WITH ref AS {_DISTINCT_CARD_SQL},
cur AS (SELECT DISTINCT ON (txn_id) * FROM incoming_txns),
m AS ({_drift_sql("ref", "cur", V_FEATURES[:27])}),
s AS (SELECT *, greatest(abs(cur_mean - ref_mean), abs(cur_std - ref_std)) / (ref_std + 1e-6) AS drift_score FROM m)
SELECT feature, drift_score, drift_score > 0.1 AS drifted FROM s
"""


def latest_run(runs: DataFrame, dataset: str = MAIN_DATASET, need: str | None = None) -> DataFrame:
    """The dataset's training run with the latest run_date (ties to the larger
    run_id), optionally among runs where ``need`` is not null; one row."""
    r = runs.filter(F.col("dataset") == dataset)
    if need:
        r = r.filter(F.col(need).isNotNull())
    cols = [c for c in runs.columns if c not in ("run_date", "run_id")]
    best = r.agg(F.max(F.struct("run_date", "run_id", *cols)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in ["run_date", "run_id", *cols]]).filter(
        F.col("run_id").isNotNull())


def _label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cur = _periods(spark, data_dir, [LABEL])
    rate = cur.filter(F.col(LABEL).isNotNull()).agg(
        F.avg(F.col(LABEL).cast("double")).alias("current_fraud_rate"))
    base = latest_run(tables.training_runs(spark, data_dir)).select(
        F.col("fraud_rate").alias("baseline_fraud_rate"))
    return drift.label_drift(rate, base)


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fraud rate against the rate of the latest training run."""
    return _label_drift(spark, data_dir)


_LABEL_DRIFT_BASE_SQL = f"""
cur_rate AS (SELECT avg(Class) AS current_fraud_rate FROM {_DISTINCT_CARD_SQL}
             WHERE ts >= {_CUT_SQL} AND Class IS NOT NULL),
base AS (SELECT arg_max(fraud_rate, (run_date, run_id)) AS baseline_fraud_rate FROM training_runs
         WHERE dataset = 'cards-main'),
ld AS (SELECT current_fraud_rate, baseline_fraud_rate,
              abs(current_fraud_rate - baseline_fraud_rate) / (baseline_fraud_rate + 1e-6) AS fraud_rate_drift
       FROM cur_rate, base)
"""

LABEL_DRIFT_SQL = "WITH " + _LABEL_DRIFT_BASE_SQL + """
SELECT current_fraud_rate, baseline_fraud_rate, fraud_rate_drift, fraud_rate_drift > 0.1 AS drifted FROM ld
"""


def _verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _period_drift(spark, data_dir, drift.DRIFT_THRESHOLD)
    return drift.drift_verdict(features, _label_drift(spark, data_dir))


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict for the current period: type, level, drifted features."""
    return _verdict(spark, data_dir)


_FEATURE_ORDER_SQL = "VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(DRIFT_FEATURES))

_VERDICT_BASE_SQL = _FEATURE_DRIFT_BASE_SQL + ", " + _LABEL_DRIFT_BASE_SQL + f""",
df AS (SELECT coalesce(list(s.feature ORDER BY o.pos) FILTER (WHERE s.drift_score > 0.1), []) AS drifted_features
       FROM s JOIN ({_FEATURE_ORDER_SQL}) o(feature, pos) ON o.feature = s.feature),
v AS (SELECT drifted_features, fraud_rate_drift, coalesce(fraud_rate_drift > 0.1, false) AS label_drifted,
             len(drifted_features) AS k FROM df, ld),
verdict AS (
  SELECT CASE WHEN k > 0 THEN 'distribution_drift' WHEN label_drifted THEN 'class_imbalance_drift' END AS drift_type,
         CASE WHEN label_drifted OR k > 3 THEN 'high' WHEN k >= 1 THEN 'medium' ELSE 'low' END AS alert_level,
         drifted_features, fraud_rate_drift FROM v)
"""

DRIFT_VERDICT_SQL = "WITH " + _VERDICT_BASE_SQL.lstrip().removeprefix("WITH ") + """
SELECT drift_type IS NOT NULL AS drift_detected, drift_type, alert_level, drifted_features, fraud_rate_drift
FROM verdict
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the newer delivery against the labelled table."""
    ref = spark.read.parquet(tables.table_path(data_dir, "card_txns")).columns
    cur = spark.read.parquet(tables.table_path(data_dir, "incoming_txns")).columns
    return drift.schema_drift(ref, cur, spark)


SCHEMA_DRIFT_SQL = """
WITH r AS (SELECT column_name AS c FROM information_schema.columns WHERE table_name = 'card_txns'),
n AS (SELECT column_name AS c FROM information_schema.columns WHERE table_name = 'incoming_txns'),
m AS (SELECT coalesce((SELECT list(c ORDER BY c) FROM r WHERE c NOT IN (SELECT c FROM n)), []) AS missing_columns,
             coalesce((SELECT list(c ORDER BY c) FROM n WHERE c NOT IN (SELECT c FROM r)), []) AS new_columns)
SELECT missing_columns, new_columns, len(missing_columns) + len(new_columns) > 0 AS schema_drift,
       CASE WHEN len(missing_columns) + len(new_columns) > 0 THEN 'critical' ELSE 'low' END AS alert_level
FROM m
"""


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """auc, precision, recall and f1 of the latest training run that recorded
    metrics, or else fixed ones; one row."""
    last = latest_run(tables.training_runs(spark, data_dir), need="auc").select("auc", "precision", "recall", "f1")
    fallback = spark.createDataFrame(
        [(FALLBACK_BASELINE["auc"], FALLBACK_BASELINE["precision"], FALLBACK_BASELINE["recall"], None)],
        "auc double, precision double, recall double, f1 double")
    # The fallback applies only when no run recorded metrics.
    no_run = last.agg(F.count("*").alias("_k")).filter(F.col("_k") == 0)
    return last.unionByName(fallback.crossJoin(no_run).drop("_k"))


def _decay(spark: SparkSession, data_dir: str, model: str = CHAMPION) -> DataFrame:
    card, scores = tables.card_txns(spark, data_dir), tables.model_scores(spark, data_dir)
    s = metrics.summarize(
        inputs.scored_set(card.filter(F.col("ts") >= utc_timestamp(CURRENT_FROM)), scores, [model]))
    auc = metrics.roc_auc(s).select(F.col("roc_auc").alias("auc"))
    m = metrics.binary_metrics(s).select("precision", "recall", "f1")
    cur = auc.crossJoin(m).unpivot([], ["auc", "precision", "recall", "f1"], "metric", "current")
    base = baseline_metrics(spark, data_dir).unpivot([], ["auc", "precision", "recall", "f1"], "metric", "baseline")
    return drift.performance_decay(cur, base)


def performance_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative drop of the champion's AUC, precision, recall and F1 in the
    current period against the latest recorded training metrics."""
    return _decay(spark, data_dir)


PERFORMANCE_DECAY_SQL = f"""
WITH k_txn AS (SELECT txn_id, any_value(Class) AS Class FROM card_txns
             WHERE Class IS NOT NULL AND ts >= {_CUT_SQL} GROUP BY txn_id),
k_pairs AS (SELECT txn_id, max(score) AS score FROM model_scores
          WHERE score IS NOT NULL AND model_version = '{CHAMPION}' GROUP BY txn_id),
k_scored AS (SELECT t.Class, p.score FROM k_txn t JOIN k_pairs p USING (txn_id)),
k_per_score AS (SELECT score, count(*) FILTER (WHERE Class = 1) AS pos,
                     count(*) FILTER (WHERE Class <> 1) AS neg FROM k_scored GROUP BY score),
k_cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tps FROM k_per_score),
k_auc AS (SELECT CAST(sum(neg * (tps - pos / 2.0)) AS DOUBLE) / nullif(sum(pos) * sum(neg), 0) AS v FROM k_cum),
k_c AS (SELECT count(*) FILTER (WHERE Class = 1 AND score > 0.5) AS tp,
             count(*) FILTER (WHERE Class = 0 AND score > 0.5) AS fp,
             count(*) FILTER (WHERE Class = 1 AND NOT score > 0.5) AS fn FROM k_scored),
k_pr AS (SELECT coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p,
              coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r FROM k_c),
k_cur AS (SELECT 'auc' AS metric, v AS current FROM k_auc
        UNION ALL SELECT 'precision', p FROM k_pr UNION ALL SELECT 'recall', r FROM k_pr
        UNION ALL SELECT 'f1', coalesce(2 * p * r / nullif(p + r, 0), 0.0) FROM k_pr),
k_last AS (SELECT arg_max(auc, (run_date, run_id)) AS auc, arg_max(precision, (run_date, run_id)) AS precision,
                arg_max(recall, (run_date, run_id)) AS recall, arg_max(f1, (run_date, run_id)) AS f1,
                count(*) AS k
         FROM training_runs WHERE dataset = 'cards-main' AND auc IS NOT NULL),
k_chosen AS (SELECT auc, precision, recall, f1 FROM k_last WHERE k > 0
           UNION ALL SELECT 0.85, 0.8, 0.75, NULL FROM k_last WHERE k = 0),
k_base AS (SELECT 'auc' AS metric, auc AS baseline FROM k_chosen UNION ALL SELECT 'precision', precision FROM k_chosen
         UNION ALL SELECT 'recall', recall FROM k_chosen UNION ALL SELECT 'f1', f1 FROM k_chosen),
k_d AS (SELECT b.metric, b.baseline, c.current, (b.baseline - c.current) / (b.baseline + 1e-6) AS decay
      FROM k_base b LEFT JOIN k_cur c USING (metric) WHERE b.baseline IS NOT NULL)
SELECT metric, baseline, current, decay, coalesce(decay > 0.05, false) AS decayed,
       coalesce(bool_or(decay > 0.05) OVER (), false) AS retraining_required
FROM k_d
"""


# ---------------------------------------------------------------- the job

def monitoring_report(verdict: DataFrame, decay: DataFrame) -> DataFrame:
    """Status, alert level, alerts and recommendations from a drift verdict
    and a decay table (one output row)."""
    d = decay.agg(F.coalesce(F.bool_or("decayed"), F.lit(False)).alias("decay_fired"),
                  F.coalesce(F.bool_or("retraining_required"), F.lit(False)).alias("retraining_required"))
    j = verdict.crossJoin(d)
    lvl = F.greatest(level_rank(F.col("alert_level")),
                     F.when(F.col("decay_fired"), F.lit(LEVELS.index("high"))).otherwise(F.lit(0)))
    alerts = F.array_compact(F.array(F.when(F.col("drift_detected"), F.lit("DATA_DRIFT")),
                                     F.when(F.col("decay_fired"), F.lit("PERFORMANCE_DECAY"))))
    recs = F.array_compact(F.array(F.when(F.col("retraining_required"), F.lit("RETRAIN_MODEL")),
                                   F.when(F.col("alert_level") == "critical", F.lit("UPDATE_DATA_SCHEMA"))))
    status = F.when(F.col("drift_detected") | F.col("retraining_required"), "WARNING").otherwise("HEALTHY")
    return j.select(status.alias("status"), "drift_detected", "drift_type",
                    level_name(lvl).alias("alert_level"), "drifted_features", "retraining_required",
                    alerts.alias("alerts"), recs.alias("recommendations"))


def append_monitoring_log(report: DataFrame, log_dir: str, period_start: str) -> None:
    """Writes one timestamped JSON record for the period into a folder
    partitioned by day.  Only that day's partition is replaced, so a rerun
    of the same period replaces its record instead of adding a second."""
    day = period_start[:10]
    rec = report.select(F.current_timestamp().alias("timestamp"), F.lit(period_start).alias("period_start"),
                        "*", F.size("alerts").alias("alert_count"),
                        F.size("recommendations").alias("recommendation_count"),
                        F.lit(day).alias("day"))
    (rec.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").json(log_dir))


def run_monitoring(spark: SparkSession, data_dir: str, log_dir: str,
                   retrain: Callable[[], object] | None = None) -> DataFrame:
    """Drift, decay, report and log for the current period; calls
    ``retrain`` when the report requires retraining (drift alone never
    does).  Returns the report (one row)."""
    report = monitoring_report(_verdict(spark, data_dir), _decay(spark, data_dir)).cache()
    append_monitoring_log(report, log_dir, CURRENT_FROM)
    needs = report.select("retraining_required").first()
    if needs is not None and needs[0] and retrain is not None:
        retrain()
    return report


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic health check of the transaction data and the champion model;
    starts a training run when performance decayed."""
    from rarelens.plans import training
    log_dir = work_path(spark, "monitoring_log", dir_key(data_dir))
    return run_monitoring(spark, data_dir, log_dir,
                          retrain=lambda: training.training_job(spark, data_dir).collect())


MONITORING_JOB_SQL = "WITH " + _VERDICT_BASE_SQL.lstrip().removeprefix("WITH ") + ", " + \
    PERFORMANCE_DECAY_SQL.strip().removeprefix("WITH ").rsplit("SELECT metric", 1)[0].rstrip().rstrip(",") + """,
dd AS (SELECT coalesce(bool_or(decay > 0.05), false) AS fired FROM k_d),
j AS (SELECT verdict.*, dd.fired, drift_type IS NOT NULL AS drift_detected FROM verdict, dd)
SELECT CASE WHEN drift_detected OR fired THEN 'WARNING' ELSE 'HEALTHY' END AS status, drift_detected, drift_type,
       (['low', 'medium', 'high', 'critical'])[1 + greatest(CASE alert_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1
         WHEN 'high' THEN 2 WHEN 'critical' THEN 3 END, CASE WHEN fired THEN 2 ELSE 0 END)] AS alert_level,
       drifted_features, fired AS retraining_required,
       list_filter([CASE WHEN drift_detected THEN 'DATA_DRIFT' END, CASE WHEN fired THEN 'PERFORMANCE_DECAY' END],
                   lambda x: x IS NOT NULL) AS alerts,
       list_filter([CASE WHEN fired THEN 'RETRAIN_MODEL' END,
                    CASE WHEN alert_level = 'critical' THEN 'UPDATE_DATA_SCHEMA' END],
                   lambda x: x IS NOT NULL) AS recommendations
FROM j
"""
