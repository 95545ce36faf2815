"""Readers for the transaction, score, request and history tables.

Every reader declares its schema, so a file whose columns drifted fails at
the scan instead of silently changing types downstream.  Parquet is the
storage format; the scan prunes columns and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rarelens.functions.columns import V_FEATURES

_V = [T.StructField(v, T.DoubleType()) for v in V_FEATURES]

CARD_TXNS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType(), False),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("Time", T.DoubleType()),
    *_V,
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Class", T.IntegerType()),
])

INCOMING_TXNS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType(), False),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("Time", T.DoubleType()),
    *_V[:27],
    T.StructField("Amount", T.StringType()),
    T.StructField("Class", T.IntegerType()),
    T.StructField("entry_mode", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType(), False),
    T.StructField("model_version", T.StringType(), False),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType(), False),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("txn_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

TRAINING_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("run_date", T.TimestampType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("num_samples", T.LongType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("fraud_rate", T.DoubleType()),
    T.StructField("processed_train_samples", T.LongType()),
    T.StructField("processed_test_samples", T.LongType()),
    T.StructField("final_features", T.ArrayType(T.StringType())),
    T.StructField("amount_mean", T.DoubleType()),
    T.StructField("amount_mean_fraud", T.DoubleType()),
    T.StructField("amount_mean_normal", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("cv_auc", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

TUNING_TRIALS_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("trial_no", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("sampler", T.StringType()),
    T.StructField("objective", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_s", T.DoubleType()),
])

_ALERT = T.StructType([T.StructField(n, T.StringType())
                       for n in ("type", "severity", "description")])
_RECOMMENDATION = T.StructType([T.StructField(n, T.StringType())
                                for n in ("action", "priority", "reason")])

MONITOR_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("drift_detected", T.BooleanType()),
    T.StructField("drift_type", T.StringType()),
    T.StructField("drift_level", T.StringType()),
    T.StructField("drifted_features", T.ArrayType(T.StringType())),
    T.StructField("auc_decay", T.DoubleType()),
    T.StructField("recall_decay", T.DoubleType()),
    T.StructField("alerts", T.ArrayType(_ALERT)),
    T.StructField("recommendations", T.ArrayType(_RECOMMENDATION)),
])

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "incoming_txns": INCOMING_TXNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "tuning_trials": TUNING_TRIALS_SCHEMA,
    "monitor_reports": MONITOR_REPORTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def incoming_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_txns")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_trials")


def monitor_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_reports")


def read_transactions_csv(spark: SparkSession, path: str,
                          schema: T.StructType | None = None) -> DataFrame:
    """CSV transactions with a header (the classic export format).

    With no schema the types are inferred, which costs an extra pass; pass
    a schema for production reads.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def stream_path(path: str) -> str:
    """``path`` for a file stream over a table that is one file or a folder of
    part files: as a pattern that only it matches, because a stream takes a
    plain path for a folder."""
    return f"{path[:-1]}[{path[-1]}]"
