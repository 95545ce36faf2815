"""Jobs over the stored histories: monitoring reports, training runs and
hyper-parameter search trials.

These tables grow by one row per run or per monitored day, so they stay
small; the jobs still avoid collecting anything to the driver.  Picking the
latest report of a day or the best trial of a study is a bounded ``max``
over a struct, which Spark computes partially in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import utc_day
from rarelens.sources import tables

# Drift alert levels from lowest to highest.
LEVELS = ["low", "medium", "high", "critical"]


def level_rank(c: F.Column) -> F.Column:
    """Ordinal of an alert level (low 0 ... critical 3), null if unknown."""
    expr = None
    for i, name in enumerate(LEVELS):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def level_name(c: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in LEVELS]), c + 1)


def latest_reports(reports: DataFrame) -> DataFrame:
    """One report per (dataset, period_start): the latest generated_at, ties
    to the larger report_id."""
    cols = [c for c in reports.columns if c not in ("dataset", "period_start")]
    pick = F.max(F.struct("generated_at", "report_id",
                          *[c for c in cols if c not in ("generated_at", "report_id")])).alias("_r")
    kept = reports.groupBy("dataset", "period_start").agg(pick)
    return kept.select("dataset", "period_start", *[F.col(f"_r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- reports

def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts of every report carrying a critical or high alert."""
    r = tables.monitor_reports(spark, data_dir)

    def sev(level: str) -> F.Column:
        return F.size(F.filter("alerts", lambda a: a["severity"] == level))

    out = r.select("report_id", "dataset", "period_start", "status",
                   F.size("alerts").alias("total_alerts"),
                   sev("critical").alias("critical_alerts"), sev("high").alias("high_alerts"))
    return out.filter(F.col("critical_alerts") + F.col("high_alerts") > 0)


ALERT_SUMMARY_SQL = """
SELECT report_id, dataset, period_start, status, CAST(len(alerts) AS INTEGER) AS total_alerts,
       CAST(len(list_filter(alerts, lambda a: a.severity = 'critical')) AS INTEGER) AS critical_alerts,
       CAST(len(list_filter(alerts, lambda a: a.severity = 'high')) AS INTEGER) AS high_alerts
FROM monitor_reports
WHERE len(list_filter(alerts, lambda a: a.severity IN ('critical', 'high'))) > 0
"""

_LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, period_start
                                 ORDER BY generated_at DESC, report_id DESC) AS rn
    FROM monitor_reports) WHERE rn = 1)
"""


def drifted_feature_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many monitored days reported each feature as drifted, per dataset."""
    r = latest_reports(tables.monitor_reports(spark, data_dir))
    e = r.select("dataset", "period_start",
                 F.explode(F.array_distinct("drifted_features")).alias("feature"))
    return e.groupBy("dataset", "feature").agg(
        F.count("*").alias("days"), F.min("period_start").alias("first_day"),
        F.max("period_start").alias("last_day"))


DRIFTED_FEATURE_FREQUENCY_SQL = "WITH " + _LATEST_SQL + """,
e AS (SELECT dataset, period_start, unnest(list_distinct(drifted_features)) AS feature FROM latest)
SELECT dataset, feature, count(*) AS days, min(period_start) AS first_day, max(period_start) AS last_day
FROM e GROUP BY dataset, feature
"""


def monitoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly health per dataset: days checked, warnings, critical and high
    days, retraining recommendations and the highest drift level."""
    r = latest_reports(tables.monitor_reports(spark, data_dir))
    retrain = F.exists("recommendations", lambda x: x["action"] == "RETRAIN_MODEL")
    m = r.withColumn("month", F.trunc(utc_day("period_start"), "month"))
    out = m.groupBy("dataset", "month").agg(
        F.count("*").alias("days"),
        F.count_if(F.col("status") == "WARNING").cast("long").alias("warnings"),
        F.count_if(F.col("drift_level") == "critical").cast("long").alias("critical_days"),
        F.count_if(F.col("drift_level") == "high").cast("long").alias("high_days"),
        F.count_if(retrain).cast("long").alias("retrain_recommended"),
        F.max(level_rank(F.col("drift_level"))).alias("_lvl"))
    return out.withColumn("max_level", level_name(F.col("_lvl"))).drop("_lvl")


MONITORING_HISTORY_SQL = "WITH " + _LATEST_SQL + """
SELECT dataset, CAST(date_trunc('month', CAST(timezone('UTC', period_start) AS DATE)) AS DATE) AS month,
       count(*) AS days, count(*) FILTER (WHERE status = 'WARNING') AS warnings,
       count(*) FILTER (WHERE drift_level = 'critical') AS critical_days,
       count(*) FILTER (WHERE drift_level = 'high') AS high_days,
       count(*) FILTER (WHERE len(list_filter(recommendations, lambda x: x.action = 'RETRAIN_MODEL')) > 0)
         AS retrain_recommended,
       (['low', 'medium', 'high', 'critical'])[1 + max(CASE drift_level WHEN 'low' THEN 0
          WHEN 'medium' THEN 1 WHEN 'high' THEN 2 WHEN 'critical' THEN 3 END)] AS max_level
FROM latest GROUP BY ALL
"""


# ---------------------------------------------------------------- tuning

def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best completed trial per study by the study's objective metric,
    ties to the smallest trial number."""
    t = tables.tuning_trials(spark, data_dir).filter(F.col("state") == "complete")
    value = F.when(F.col("objective") == "auc", F.col("auc")).when(
        F.col("objective") == "recall", F.col("recall"))
    t = t.withColumn("value", value)
    best = F.max(F.when(F.col("value").isNotNull(),
                        F.struct("value", (-F.col("trial_no")).alias("neg_trial"), "family",
                                 "sampler", "objective", "params"))).alias("b")
    out = t.groupBy("study_id").agg(best, F.count("*").alias("completed"))
    return out.filter(F.col("b").isNotNull()).select(
        "study_id", (-F.col("b.neg_trial")).cast("int").alias("trial_no"),
        F.col("b.family").alias("family"), F.col("b.sampler").alias("sampler"),
        F.col("b.objective").alias("objective"), F.col("b.value").alias("value"),
        F.col("b.params").alias("params"), "completed")


BEST_TRIAL_SQL = """
WITH c AS (SELECT *, CASE objective WHEN 'auc' THEN auc WHEN 'recall' THEN recall END AS value
           FROM tuning_trials WHERE state = 'complete'),
n AS (SELECT study_id, count(*) AS completed FROM c GROUP BY study_id),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY value DESC, trial_no) AS rn
                     FROM c WHERE value IS NOT NULL) WHERE rn = 1)
SELECT b.study_id, b.trial_no, family, sampler, objective, value, params, completed
FROM b JOIN n USING (study_id)
"""


# ---------------------------------------------------------------- training runs

def distinct_runs(runs: DataFrame) -> DataFrame:
    """Identical rows (a run logged twice) count once."""
    return runs.dropDuplicates()


def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the dataset's previous run and how fraud rate and feature
    count changed since."""
    r = distinct_runs(tables.training_runs(spark, data_dir))
    w = Window.partitionBy("dataset").orderBy("run_date", "run_id")
    prev_rate = F.lag("fraud_rate").over(w)
    drift = F.try_divide(F.abs(F.col("fraud_rate") - prev_rate), prev_rate)
    out = r.select("run_id", "dataset", F.lag("run_id").over(w).alias("prev_run_id"),
                   drift.alias("fraud_rate_drift"),
                   F.coalesce(F.col("num_features") != F.lag("num_features").over(w), F.lit(False))
                   .alias("features_changed"))
    return out.select("run_id", "dataset", "prev_run_id", "fraud_rate_drift",
                      (F.col("fraud_rate_drift") > 0.1).alias("rate_drifted"), "features_changed")


RUN_OVER_RUN_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM training_runs),
l AS (SELECT run_id, dataset, fraud_rate, num_features,
             lag(run_id) OVER w AS prev_run_id, lag(fraud_rate) OVER w AS prev_rate,
             lag(num_features) OVER w AS prev_nf
      FROM r WINDOW w AS (PARTITION BY dataset ORDER BY run_date, run_id))
SELECT run_id, dataset, prev_run_id, abs(fraud_rate - prev_rate) / nullif(prev_rate, 0) AS fraud_rate_drift,
       abs(fraud_rate - prev_rate) / nullif(prev_rate, 0) > 0.1 AS rate_drifted,
       coalesce(num_features <> prev_nf, false) AS features_changed
FROM l
"""


def keep_recent_runs_of(history: DataFrame, n: int = 5) -> DataFrame:
    """The n latest runs of each dataset (ties to the larger run_id), every
    column kept, plus rank (1 = latest)."""
    r = distinct_runs(history)
    w = Window.partitionBy("dataset").orderBy(F.col("run_date").desc(), F.col("run_id").desc())
    return r.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def keep_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest training runs of each dataset."""
    return keep_recent_runs_of(tables.training_runs(spark, data_dir), 5)


KEEP_RECENT_RUNS_SQL = """
SELECT * REPLACE (CAST(rank AS INTEGER) AS rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY run_date DESC, run_id DESC) AS rank
  FROM (SELECT DISTINCT * FROM training_runs)) WHERE rank <= 5
"""
