"""Ingestion, validation and data-preparation jobs: reading with a declared
schema, validation verdicts, the newer delivery's quarantine, scaling,
exact stratified splits, folds, class weights, the drift reference sample
and the training-data snapshot.

Each job takes ``(spark, data_dir)``.  Jobs that keep a table for later runs
write it below the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES, ID, LABEL, V_FEATURES, clean, utc_timestamp
from rarelens.operators import drift, inputs, prepare, quality
from rarelens.plans.monitoring import CURRENT_FROM, latest_run
from rarelens.plans.runs import append_run
from rarelens.session import dir_key, work_path
from rarelens.sources import tables

SEED = 42


def _labelled(spark: SparkSession, data_dir: str, cols=()) -> DataFrame:
    return inputs.labelled_transactions(tables.card_txns(spark, data_dir), [LABEL, *cols])


# ---------------------------------------------------------------- ingestion

def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, feature count, fraud rate and time span of the raw table.

    The file's own column list is checked first (footer metadata only), so a
    table missing Class, Time or Amount is refused instead of being read
    with null-filled columns; an empty table fails when the job runs."""
    path = tables.table_path(data_dir, "card_txns")
    quality.check_columns(spark.read.parquet(path).columns)
    return quality.ingest_summary(tables.card_txns(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness for training against the latest 'cards-main' training run."""
    base = latest_run(tables.training_runs(spark, data_dir)).select("fraud_rate", "num_features")
    return quality.validate(tables.card_txns(spark, data_dir), base)


_CLEAN = 'CASE WHEN isnan(CAST(CAST("{c}" AS VARCHAR) AS DOUBLE)) THEN NULL ELSE "{c}" END'
_MISSING = " + ".join(
    f'count(*) FILTER (WHERE "{c}" IS NULL OR isnan(CAST(CAST("{c}" AS VARCHAR) AS DOUBLE)))'
    for c in FEATURES) + ' + count(*) FILTER (WHERE "Class" IS NULL)'
_DATA_COLS = ", ".join(f'"{c}"' for c in [*FEATURES, LABEL])

VALIDATE_TRANSACTIONS_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM card_txns GROUP BY {_DATA_COLS}),
b AS (SELECT arg_max(fraud_rate, (run_date, run_id)) AS base_rate,
             arg_max(num_features, (run_date, run_id)) AS base_nf
      FROM training_runs WHERE dataset = 'cards-main'),
q AS (SELECT ({_MISSING}) AS missing_values,
             count(*) FILTER (WHERE Amount < 0) AS negative_amounts,
             count(*) FILTER (WHERE "Time" < 0) AS invalid_time_values,
             avg(Class) AS fraud_rate FROM card_txns),
v AS (SELECT q.*, (SELECT sum(n - 1) FROM g) AS duplicate_rows,
             abs(fraud_rate - base_rate) / nullif(base_rate, 0) AS fraud_rate_drift,
             coalesce(base_nf <> 30, false) AS nf_changed FROM q, b)
SELECT len(list_filter([CASE WHEN missing_values > 0 THEN 'x' END, CASE WHEN nf_changed THEN 'x' END],
                       lambda e: e IS NOT NULL)) = 0 AS is_valid,
       nf_changed OR coalesce(fraud_rate_drift > 0.1, false) AS drift_detected,
       missing_values, duplicate_rows, negative_amounts, invalid_time_values, fraud_rate, fraud_rate_drift,
       list_filter([CASE WHEN missing_values > 0 THEN 'Missing values detected in dataset' END,
                    CASE WHEN nf_changed THEN 'Number of features changed' END], lambda e: e IS NOT NULL) AS errors,
       list_filter([CASE WHEN fraud_rate < 0.001 OR fraud_rate > 0.1 THEN 'Unusual fraud rate' END,
                    CASE WHEN fraud_rate_drift > 0.1 THEN 'Fraud rate drift' END], lambda e: e IS NOT NULL) AS warnings
FROM v
"""

INGEST_TRANSACTIONS_SQL = """
SELECT count(*) AS num_samples, 30 AS num_features, avg(Class) AS fraud_rate, count(Class) AS labelled_rows,
       min(ts) AS first_ts, max(ts) AS last_ts FROM card_txns
"""


def incoming_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newer delivery, one row per txn_id, aligned to the transaction
    schema: amount parsed from text, V28 added as null, status and reason."""
    inc = inputs.distinct_transactions(tables.incoming_txns(spark, data_dir))
    c = quality.classify_incoming(inc, V_FEATURES[:27])
    return c.withColumn("V28", F.lit(None).cast("double"))


def ingest_incoming_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce, quarantine and align the newer delivery.

    Accepted rows are written with the transaction schema, rejected rows to
    a quarantine table with their reason, and the schema difference as a
    one-row report, all below the shared work folder (one write of the
    classified rows, partitioned by status).  Returns per txn_id the parsed
    amount, status and reason."""
    out = work_path(spark, "incoming", dir_key(data_dir))
    batch = incoming_batch(spark, data_dir).withColumn("ingested_at", F.current_timestamp())
    card_cols = ["txn_id", "merchant_id", "ts", "ingested_at", "Time", *V_FEATURES]
    aligned = batch.select(*card_cols, F.col("amount").alias("Amount"), LABEL, "reason", "status")
    aligned.write.mode("overwrite").partitionBy("status").parquet(os.path.join(out, "batch"))
    ref_cols = spark.read.parquet(tables.table_path(data_dir, "card_txns")).columns
    cur_cols = spark.read.parquet(tables.table_path(data_dir, "incoming_txns")).columns
    drift.schema_drift(ref_cols, cur_cols, spark).write.mode("overwrite").json(
        os.path.join(out, "schema_difference"))
    written = spark.read.parquet(os.path.join(out, "batch"))
    return written.select(ID, "ts", F.col("Amount").alias("amount"), "status", "reason", "V28")


_AMOUNT_RE = r"^-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$"

INGEST_INCOMING_BATCH_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM incoming_txns),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(Amount, ' '), '{_AMOUNT_RE}')
                     THEN CAST(replace(trim(Amount, ' '), ',', '') AS DOUBLE) END AS parsed FROM t),
r AS (SELECT *, CASE WHEN parsed IS NULL THEN 'bad_amount' WHEN Class IS NULL THEN 'missing_label'
                     WHEN {" OR ".join(f'"{c}" IS NULL' for c in V_FEATURES[:27])} THEN 'missing_feature' END AS reason
      FROM p)
SELECT txn_id, ts, parsed AS amount, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       NULL::DOUBLE AS V28 FROM r
"""


# ---------------------------------------------------------------- scaling

def standardize_amount_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Time standardised over the distinct transactions."""
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), ["Time", "Amount"])
    return prepare.standardize(txn, ["Time", "Amount"]).select(ID, "Time", "Amount")


def _scale_sql(cols, fit_where: str, source: str) -> str:
    stats = ", ".join(f'avg({_CLEAN.format(c=c)}) AS "m_{c}", stddev_pop({_CLEAN.format(c=c)}) AS "s_{c}"'
                      for c in cols)
    scaled = ", ".join(
        f'("{c}" - "m_{c}") / CASE WHEN "s_{c}" = 0 OR "s_{c}" IS NULL THEN 1 ELSE "s_{c}" END AS "{c}"'
        for c in cols)
    return (f"WITH src AS {source}, st AS (SELECT {stats} FROM src {fit_where}) "
            f"SELECT txn_id, {{extra}}{scaled} FROM src, st")


_DISTINCT_SRC = "(SELECT DISTINCT ON (txn_id) * FROM card_txns)"
STANDARDIZE_AMOUNT_TIME_SQL = _scale_sql(["Time", "Amount"], "", _DISTINCT_SRC).format(extra="")


def scale_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features scaled with statistics of the rows before the split date
    only; later rows reuse those statistics."""
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), ["ts", *FEATURES])
    cut = utc_timestamp(CURRENT_FROM)
    fit = txn.filter(F.col("ts") < cut)
    role = F.when(F.col("ts") < cut, F.lit("fit")).otherwise(F.lit("apply"))
    scaled = prepare.scale_from_train(fit, txn.withColumn("role", role), FEATURES)
    return scaled.select(ID, "role", *FEATURES)


SCALE_FROM_TRAIN_SQL = _scale_sql(
    FEATURES, "WHERE ts < TIMESTAMPTZ '2025-09-16 00:00:00+00'", _DISTINCT_SRC).format(
    extra="CASE WHEN ts < TIMESTAMPTZ '2025-09-16 00:00:00+00' THEN 'fit' ELSE 'apply' END AS role, ")


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 stratified split of the labelled transactions (seed 42)."""
    return prepare.stratified_split(_labelled(spark, data_dir), 0.2, SEED).select(ID, LABEL, "split")


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/20/20 stratified split of the labelled transactions (seed 42)."""
    return prepare.train_val_test_split(_labelled(spark, data_dir), seed=SEED).select(ID, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified cross-validation folds (seed 42)."""
    return prepare.stratified_folds(_labelled(spark, data_dir), 5, SEED).select(ID, LABEL, "fold")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights n / (2 n_c) for the labelled transactions."""
    return prepare.balanced_weights(_labelled(spark, data_dir)).select(ID, LABEL, "weight")


BALANCED_WEIGHTS_SQL = """
WITH t AS (SELECT txn_id, any_value(Class) AS Class FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
c AS (SELECT Class, count(*) AS nc FROM t GROUP BY Class)
SELECT t.txn_id, t.Class, (SELECT count(*) FROM t) / (2.0 * c.nc) AS weight FROM t JOIN c USING (Class)
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, class counts and fraud rate of each part of the 80/20 split."""
    s = prepare.stratified_split(_labelled(spark, data_dir), 0.2, SEED)
    return s.groupBy("split").agg(
        F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).cast("long").alias("frauds"),
        F.count_if(F.col(LABEL) == 0).cast("long").alias("normals")).withColumn(
        "fraud_rate", F.col("frauds") / F.col("rows"))


SPLIT_SUMMARY_SQL = """
WITH t AS (SELECT txn_id, any_value(Class) AS Class FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
c AS (SELECT Class, count(*) AS nc FROM t GROUP BY Class),
tot AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) * 0.2) AS BIGINT) AS part FROM c),
q AS (SELECT Class, nc, part, n, (nc * part) // n AS base, (nc * part) % n AS rem FROM c, tot),
q2 AS (SELECT *, part - sum(base) OVER () AS missing, row_number() OVER (ORDER BY rem DESC, Class) AS pos FROM q),
quota AS (SELECT Class, nc, base + CASE WHEN pos <= missing THEN 1 ELSE 0 END AS test FROM q2),
parts AS (SELECT 'test' AS split, Class, test AS k FROM quota UNION ALL SELECT 'train', Class, nc - test FROM quota)
SELECT split, sum(k) AS rows, sum(k) FILTER (WHERE Class = 1) AS frauds, sum(k) FILTER (WHERE Class = 0) AS normals,
       sum(k) FILTER (WHERE Class = 1) / sum(k) AS fraud_rate
FROM parts GROUP BY split
"""


# ---------------------------------------------------------------- snapshots

def drift_reference_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The fixed-size reference sample for later drift checks, kept as a
    stored table below the shared work folder."""
    card = tables.card_txns(spark, data_dir)
    # The ids are drawn first, so that only the sample's rows are read in full.
    ids = prepare.reference_sample(card.select(ID).distinct(), n, SEED)
    sample = inputs.first_arrivals(card.join(F.broadcast(ids), ID, "left_semi"))
    path = work_path(spark, "drift_reference", dir_key(data_dir))
    sample.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_snapshot(txn: DataFrame) -> DataFrame:
    """Sizes, feature list, fraud rate, amount means and per-feature mean and
    sample std of a transaction table (one row)."""
    means = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.avg(clean(c)))])
    stds = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.stddev_samp(clean(c)))])
    y = F.col(LABEL)
    return txn.agg(
        F.count("*").alias("num_samples"), F.lit(len(FEATURES)).alias("num_features"),
        F.array(*[F.lit(c) for c in FEATURES]).alias("final_features"),
        F.avg(y.cast("double")).alias("fraud_rate"), F.avg("Amount").alias("amount_mean"),
        F.avg(F.when(y == 1, F.col("Amount"))).alias("amount_mean_fraud"),
        F.avg(F.when(y == 0, F.col("Amount"))).alias("amount_mean_normal"),
        means.alias("feature_means"), stds.alias("feature_stds"))


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the transaction data for later validation and drift
    checks; appended to the training history as a new run.  The means and
    deviations of the features, which the history has no columns for, are
    kept beside it."""
    txn = inputs.distinct_transactions(tables.card_txns(spark, data_dir), [*FEATURES, LABEL])
    snap = training_snapshot(txn)
    run_id = time.time_ns() // 1000
    record = snap.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_date"),
                         F.lit("cards-main").alias("dataset"), "*")
    path = work_path(spark, "training_snapshots", dir_key(data_dir))
    record.write.mode("append").parquet(path)
    stored = spark.read.parquet(path).filter(F.col("run_id") == run_id)
    append_run(spark, data_dir, stored.withColumn("trigger", F.lit("manual")), run_id)
    return stored.select(*snap.columns)


BASELINE_PROFILE_SQL = f"""
WITH t AS {_DISTINCT_SRC}
SELECT count(*) AS num_samples, 30 AS num_features,
       [{", ".join(f"'{c}'" for c in FEATURES)}] AS final_features,
       avg(Class) AS fraud_rate, avg(Amount) AS amount_mean,
       avg(Amount) FILTER (WHERE Class = 1) AS amount_mean_fraud,
       avg(Amount) FILTER (WHERE Class = 0) AS amount_mean_normal,
       MAP {{{", ".join(f"'{c}': avg({_CLEAN.format(c=c)})" for c in FEATURES)}}} AS feature_means,
       MAP {{{", ".join(f"'{c}': stddev_samp({_CLEAN.format(c=c)})" for c in FEATURES)}}} AS feature_stds
FROM t
"""
