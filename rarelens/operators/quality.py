"""Ingestion checks and validation verdicts for transaction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES, LABEL
from rarelens.operators.profile import quality_metrics

REQUIRED = (LABEL, "Time", "Amount")
BOOKKEEPING = ("txn_id", "merchant_id", "ts", "ingested_at")
MIN_FRAUD_RATE, MAX_FRAUD_RATE = 0.001, 0.1
RATE_DRIFT = 0.1


class InvalidInput(ValueError):
    """The input cannot be used: empty, or required columns are missing."""


def check_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED) -> None:
    """Raises ``InvalidInput`` naming the required columns that are absent."""
    absent = [c for c in required if c not in set(columns)]
    if absent:
        raise InvalidInput(f"required columns missing: {', '.join(absent)}")


def feature_count(columns: Sequence[str]) -> int:
    """Feature columns present: Time, V1-V28, Amount (label and bookkeeping
    columns are not features)."""
    cols = set(columns)
    return sum(1 for c in FEATURES if c in cols)


def ingest_summary(df: DataFrame) -> DataFrame:
    """One row: num_samples, num_features, fraud_rate, labelled_rows,
    first_ts, last_ts.  Raises at execution when the table is empty."""
    check_columns(df.columns)
    nf = feature_count(df.columns)
    s = df.agg(F.count("*").alias("num_samples"),
               F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
               F.count(LABEL).alias("labelled_rows"),
               F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    guard = F.when(F.col("num_samples") == 0, F.raise_error(F.lit("input table is empty")))
    return s.select(F.coalesce(guard.cast("long"), F.col("num_samples")).alias("num_samples"),
                    F.lit(nf).alias("num_features"), "fraud_rate", "labelled_rows",
                    "first_ts", "last_ts")


def validate(df: DataFrame, baseline: DataFrame | None, num_features: int = len(FEATURES)) -> DataFrame:
    """Validation verdict for a transaction table.

    Errors (invalid): any missing cell in the data columns; feature count
    different from the baseline's.  Warnings: fraud rate outside
    [0.001, 0.1]; relative change from the baseline rate above 0.1.  Both
    baseline checks set ``drift_detected``; duplicates and negative values
    are reported but never invalidate.  ``baseline`` is one row with
    fraud_rate and num_features, no row, or None.
    """
    q = quality_metrics(df)
    rate = df.agg(F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"))
    j = q.crossJoin(rate)
    if baseline is not None:
        # A dataset without an earlier run is validated all the same.
        j = j.join(F.broadcast(baseline.select(F.col("fraud_rate").alias("_base_rate"),
                                               F.col("num_features").alias("_base_nf"))), F.lit(True), "left")
    else:
        j = j.withColumn("_base_rate", F.lit(None).cast("double")).withColumn(
            "_base_nf", F.lit(None).cast("int"))
    drift = F.try_divide(F.abs(F.col("fraud_rate") - F.col("_base_rate")), F.col("_base_rate"))
    nf_changed = F.coalesce(F.col("_base_nf") != F.lit(num_features), F.lit(False))
    rate_drift = F.coalesce(F.col("fraud_rate_drift") > RATE_DRIFT, F.lit(False))
    j = j.withColumn("fraud_rate_drift", drift)
    errors = F.array_compact(F.array(
        F.when(F.col("missing_values") > 0, F.lit("Missing values detected in dataset")),
        F.when(nf_changed, F.lit("Number of features changed"))))
    warnings = F.array_compact(F.array(
        F.when((F.col("fraud_rate") < MIN_FRAUD_RATE) | (F.col("fraud_rate") > MAX_FRAUD_RATE),
               F.lit("Unusual fraud rate")),
        F.when(rate_drift, F.lit("Fraud rate drift"))))
    return j.select((F.size(errors) == 0).alias("is_valid"), (nf_changed | rate_drift).alias("drift_detected"),
                    "missing_values", "duplicate_rows", "negative_amounts", "invalid_time_values",
                    "fraud_rate", "fraud_rate_drift", errors.alias("errors"), warnings.alias("warnings"))


# An amount written as text: optional minus, digits (optionally grouped in
# threes by commas), optional decimal point followed by digits.
AMOUNT_PATTERN = r"^-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$"


def parse_amount(text: F.Column) -> F.Column:
    """The number in an amount text, or null when it is not a plain decimal
    (empty, 'N/A', a currency suffix, null ...).  Spaces around it are
    ignored; thousands separators are dropped."""
    t = F.trim(text)
    ok = t.rlike(AMOUNT_PATTERN)
    return F.when(ok, F.regexp_replace(t, ",", "").cast("double"))


def classify_incoming(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``amount`` (parsed), ``status`` ('accepted' or 'rejected') and
    ``reason`` (first of bad_amount, missing_label, missing_feature)."""
    amount = parse_amount(F.col("Amount"))
    any_missing = None
    for c in features:
        m = F.col(c).isNull()
        any_missing = m if any_missing is None else (any_missing | m)
    out = df.withColumn("amount", amount)
    reason = (F.when(F.col("amount").isNull(), F.lit("bad_amount"))
              .when(F.col(LABEL).isNull(), F.lit("missing_label"))
              .when(any_missing, F.lit("missing_feature")))
    return out.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
