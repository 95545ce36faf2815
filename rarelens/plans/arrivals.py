"""Daily monitoring that reads each delivered row once.

A cycle is a UTC day of arrivals.  What a cycle adds is stored in a form that
adds up: moments of every feature, class counts, counts of fraud and normal
transactions per score, and the ids seen with their label or score.  A report
sums the cycles up to its day and so equals one over all data, while a run reads
only rows that arrived after the last reported cycle, however many days that is.

Everything stored is partitioned by cycle, and reports are written last.  A run
that breaks off is repeated from the last report and replaces what it left.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import ID, LABEL, clean, utc_day, utc_timestamp
from rarelens.operators import drift, metrics
from rarelens.operators.inputs import ARRIVAL
from rarelens.plans.evaluation import CHAMPION
from rarelens.plans.monitoring import (_CUT_SQL, CURRENT_FROM, DRIFT_FEATURES, _FEATURE_ORDER_SQL, baseline_metrics)
from rarelens.session import dir_key, folders, materialize, work_path
from rarelens.sources import tables

#: The first day that is reported; earlier arrivals count as the day before.
FIRST_CYCLE = datetime.date(2025, 9, 16)
_REPORT = ("new_txns long, current_txns long, fraud_rate double, drifted_features array<string>, auc double, "
           "retraining_required boolean")
_CYCLE = "cycle_date"


class Ledger:
    """The stored tables of one monitored folder, partitioned by cycle."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def last_cycle(self) -> datetime.date | None:
        """The latest cycle with a report."""
        found = folders(self.spark, os.path.join(self.path, "reports"))
        days = [datetime.date.fromisoformat(f.removeprefix(f"{_CYCLE}=")) for f in found if f.startswith(_CYCLE)]
        return max(days, default=None)

    def write(self, name: str, rows: DataFrame) -> None:
        """Replaces the cycles that ``rows`` holds, and no others."""
        (rows.repartition(_CYCLE, F.pmod(F.xxhash64(*rows.columns), F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_CYCLE)
         .parquet(os.path.join(self.path, name)))

    def read(self, name: str, schema: str, upto: datetime.date | None) -> DataFrame:
        """The cycles up to a day; none for None."""
        schema += f", {_CYCLE} date"
        if upto is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, name)).where(F.col(_CYCLE) <= F.lit(upto))


def _arrived(when: str, after: datetime.date | None, upto: datetime.date | None) -> Column:
    """Rows of the days after one and up to another, as a range that Parquet
    can skip by."""
    start = F.lit(True) if after is None else F.col(when) >= utc_timestamp(f"{after + datetime.timedelta(1)}T00:00:00Z")
    return start if upto is None else start & (F.col(when) < utc_timestamp(f"{upto + datetime.timedelta(1)}T00:00:00Z"))


def _cycle(when: str | Column) -> Column:
    return F.greatest(utc_day(when), F.lit(FIRST_CYCLE - datetime.timedelta(1)))


def _moments(rows: DataFrame) -> DataFrame:
    """n, mean and m2 of every feature, by cycle and period."""
    found = []
    for c in DRIFT_FEATURES:
        v = clean(c)
        found.append(F.struct(F.lit(c).alias("feature"), F.count(v).alias("n"), F.avg(v).alias("mean"),
                              (F.var_pop(v) * F.count(v)).alias("m2")))
    return (rows.groupBy(_CYCLE, "current").agg(F.array(*found).alias("f")).select(_CYCLE, "current", F.inline("f"))
            .where("n > 0"))


def add_cycles(ledger: Ledger, card: DataFrame, scores: DataFrame, baseline: DataFrame,
               upto: datetime.date | None = None) -> None:
    """Takes in the transactions and scores that arrived after the last cycle
    (and not after ``upto``) and writes a report for each day with arrivals."""
    last = ledger.last_cycle()
    fresh = card.where(_arrived(ARRIVAL, last, upto))
    days = materialize(fresh.groupBy(_cycle(ARRIVAL).alias(_CYCLE)).count().select(_CYCLE))
    if days.where(F.col(_CYCLE) >= F.lit(FIRST_CYCLE)).isEmpty():
        return

    seen = ledger.read("transactions", f"{ID} long, {LABEL} int, current boolean", last)
    cols = ["ts", LABEL, *DRIFT_FEATURES]
    rows = materialize(
        fresh.groupBy(ID).agg(F.min(ARRIVAL).alias(ARRIVAL), *[F.min_by(c, ARRIVAL).alias(c) for c in cols])
        .join(seen.select(ID), ID, "left_anti")
        .withColumns({_CYCLE: _cycle(ARRIVAL), "current": F.col("ts") >= utc_timestamp(CURRENT_FROM)}))
    ledger.write("transactions", rows.select(ID, LABEL, "current", _CYCLE))
    ledger.write("moments", _moments(rows))
    is_current = F.col("current")
    ledger.write("sizes", rows.groupBy(_CYCLE).agg(
        F.count("*").alias("new_txns"), F.count_if(is_current).alias("current_txns"),
        F.count(F.when(is_current, F.col(LABEL))).alias("labelled"),
        F.coalesce(F.sum(F.when(is_current, F.col(LABEL))), F.lit(0)).alias("frauds")))

    scored = ledger.read("scores", f"{ID} long, score double", last)
    first = F.min(F.struct("scored_at", (-F.col("score")).alias("less")))
    new_scores = materialize(
        scores.where((F.col("model_version") == CHAMPION) & F.col("score").isNotNull() & _arrived("scored_at", last, upto))
        .groupBy(ID).agg(first.alias("s")).join(scored.select(ID), ID, "left_anti")
        .select(ID, (-F.col("s.less")).alias("score"), _cycle("s.scored_at").alias(_CYCLE)))
    ledger.write("scores", new_scores)

    # A score counts from the day on which both it and its transaction are there.
    labelled = [t.where(F.col("current") & F.col(LABEL).isNotNull()).select(ID, LABEL, F.col(_CYCLE).alias("_t"))
                for t in (rows, seen)]
    pairs = (labelled[0].join(new_scores.unionByName(scored), ID)
             .unionByName(labelled[1].join(new_scores, ID))
             .withColumn(_CYCLE, F.greatest(_CYCLE, "_t")))
    ledger.write("score_counts", metrics.score_counts(pairs, [_CYCLE]))
    _report(ledger, days.where(F.col(_CYCLE) >= F.lit(FIRST_CYCLE)), last, baseline)


def _report(ledger: Ledger, days: DataFrame, last: datetime.date | None, baseline: DataFrame) -> None:
    """Writes the reports of ``days``, each from all cycles up to it."""
    end = days.agg(F.max(_CYCLE)).first()[0]
    day = F.broadcast(days.select(F.col(_CYCLE).alias("day")))

    def upto_day(parts: DataFrame) -> DataFrame:
        return parts.join(day, F.col(_CYCLE) <= F.col("day"))

    sizes = ledger.read("sizes", "new_txns long, current_txns long, labelled long, frauds long", end)
    size = upto_day(sizes).groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col(_CYCLE) == F.col("day"), F.col("new_txns"))), F.lit(0)).alias("new_txns"),
        F.sum("current_txns").alias("current_txns"), F.try_divide(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate"))

    moments = drift.merge_moments(
        upto_day(ledger.read("moments", "current boolean, feature string, n long, mean double, m2 double", end)),
        ["day", "feature", "current"])
    ref, cur = [moments.where(F.col("current") == c).select(
        "day", "feature", F.col("mean").alias(f"{p}_mean"), F.col("std").alias(f"{p}_std"))
        for c, p in ((False, "ref"), (True, "cur"))]
    place = F.array_position(F.array(*[F.lit(c) for c in DRIFT_FEATURES]), F.col("feature"))
    moved = F.when(drift.drift_score() > drift.DRIFT_THRESHOLD, F.struct(place.alias("at"), "feature"))
    drifted = ref.join(cur, ["day", "feature"]).groupBy("day").agg(
        F.transform(F.array_sort(F.collect_list(moved)), lambda s: s["feature"]).alias("drifted_features"))

    # Counts of earlier cycles are summed up first, so that they are repeated
    # for each day as one.
    counts = ledger.read("score_counts", "score double, pos long, neg long", end)
    past = F.lit(last).cast("date")
    counts = counts.withColumn(_CYCLE, F.when(F.col(_CYCLE) <= past, past).otherwise(F.col(_CYCLE)))
    sums = [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]
    counts = materialize(upto_day(counts.groupBy(_CYCLE, "score").agg(*sums)).groupBy("day", "score").agg(*sums))
    names = ["auc", "precision", "recall", "f1"]
    now = (metrics.roc_auc(counts, ["day"]).select("day", F.col("roc_auc").alias("auc"))
           .join(metrics.binary_metrics(counts, ["day"]).select("day", *names[1:]), "day"))
    base = baseline.select(*[F.col(c).alias(f"base_{c}") for c in names])
    decays = F.array(*[(F.col(f"base_{c}") - F.col(c)) / (F.col(f"base_{c}") + drift.EPSILON) for c in names])
    decayed = F.exists(decays, lambda d: F.coalesce(d > drift.DECAY_THRESHOLD, F.lit(False)))
    decay = now.crossJoin(F.broadcast(base)).select(
        "day", "auc", F.when(F.col("auc").isNotNull(), decayed).alias("retraining_required"))

    report = (day.join(size, "day", "left").join(drifted, "day", "left").join(decay, "day", "left")
              .withColumn("drifted_features", F.coalesce("drifted_features", F.array().cast("array<string>")))
              .withColumnRenamed("day", _CYCLE))
    (report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_CYCLE)
     .json(os.path.join(ledger.path, "reports")))


def reports(ledger: Ledger) -> DataFrame:
    """All reports written so far, one for each cycle."""
    columns = [_CYCLE, *[c.split()[0] for c in _REPORT.split(", ")]]
    if ledger.last_cycle() is None:
        return ledger.spark.createDataFrame([], f"{_CYCLE} date, {_REPORT}").select(*columns)
    return (ledger.spark.read.schema(f"{_REPORT}, {_CYCLE} date").json(os.path.join(ledger.path, "reports"))
            .select(*columns))


def monitor_new_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift and performance of the champion after each day of arrivals, from
    stored statistics and the rows that came in since the last run."""
    ledger = Ledger(spark, work_path(spark, "arrivals", dir_key(data_dir)))
    add_cycles(ledger, tables.card_txns(spark, data_dir), tables.model_scores(spark, data_dir),
               baseline_metrics(spark, data_dir))
    return reports(ledger)


_LONG = ", ".join(f'CASE WHEN isnan(CAST(CAST("{c}" AS VARCHAR) AS DOUBLE)) THEN NULL ELSE "{c}" END AS "{c}"'
                  for c in DRIFT_FEATURES)

# From all data anew for every day.
MONITOR_NEW_ARRIVALS_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day, ts >= {_CUT_SQL} AS current
           FROM (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id, ingested_at)),
d AS (SELECT DISTINCT CAST(timezone('UTC', ingested_at) AS DATE) AS cycle_date FROM card_txns
      WHERE ingested_at >= {_CUT_SQL}),
size AS (SELECT cycle_date, count(*) FILTER (WHERE day = cycle_date) AS new_txns,
                count(*) FILTER (WHERE current) AS current_txns, avg(Class) FILTER (WHERE current) AS fraud_rate
         FROM d JOIN t ON day <= cycle_date GROUP BY cycle_date),
long AS (UNPIVOT (SELECT day, current, {_LONG} FROM t) ON {", ".join(f'"{c}"' for c in DRIFT_FEATURES)}
         INTO NAME feature VALUE value),
m AS (SELECT cycle_date, feature, avg(value) FILTER (WHERE NOT current) AS rm,
             stddev_samp(value) FILTER (WHERE NOT current) AS rs, avg(value) FILTER (WHERE current) AS cm,
             stddev_samp(value) FILTER (WHERE current) AS cs
      FROM d JOIN long ON day <= cycle_date GROUP BY cycle_date, feature),
moved AS (SELECT cycle_date, list(feature ORDER BY pos) AS drifted_features
          FROM m JOIN ({_FEATURE_ORDER_SQL}) o(feature, pos) USING (feature)
          WHERE greatest(abs(cm - rm), abs(cs - rs)) / (rs + 1e-6) > 0.1 AND cs IS NOT NULL GROUP BY cycle_date),
s AS (SELECT DISTINCT ON (txn_id) txn_id, score, CAST(timezone('UTC', scored_at) AS DATE) AS scored FROM model_scores
      WHERE model_version = '{CHAMPION}' AND score IS NOT NULL ORDER BY txn_id, scored_at, score DESC),
per AS (SELECT cycle_date, score, count(*) FILTER (WHERE Class = 1) AS pos, count(*) FILTER (WHERE Class <> 1) AS neg
        FROM d JOIN (SELECT * FROM t JOIN s USING (txn_id) WHERE current AND Class IS NOT NULL) p
          ON greatest(day, scored) <= cycle_date GROUP BY cycle_date, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY cycle_date ORDER BY score DESC) AS tps FROM per),
q AS (SELECT cycle_date, CAST(sum(neg * (tps - pos / 2.0)) AS DOUBLE) / nullif(sum(pos) * sum(neg), 0) AS auc,
             coalesce(sum(pos) FILTER (WHERE score > 0.5), 0) AS tp, coalesce(sum(neg) FILTER (WHERE score > 0.5), 0) AS fp,
             sum(pos) AS p FROM cum GROUP BY cycle_date),
pr AS (SELECT cycle_date, auc, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS pre,
              coalesce(CAST(tp AS DOUBLE) / nullif(p, 0), 0) AS rec FROM q),
b AS (SELECT coalesce(max(auc), 0.85) AS b_auc, coalesce(max(precision), 0.8) AS b_pre, coalesce(max(recall), 0.75) AS b_rec,
             max(f1) AS b_f1
      FROM (SELECT * FROM training_runs WHERE dataset = 'cards-main' AND auc IS NOT NULL
            ORDER BY run_date DESC, run_id DESC LIMIT 1))
SELECT cycle_date, new_txns, current_txns, fraud_rate, coalesce(drifted_features, []) AS drifted_features, auc,
       CASE WHEN auc IS NOT NULL THEN (b_auc - auc) / (b_auc + 1e-6) > 0.05 OR (b_pre - pre) / (b_pre + 1e-6) > 0.05
         OR (b_rec - rec) / (b_rec + 1e-6) > 0.05
         OR coalesce((b_f1 - coalesce(2 * pre * rec / nullif(pre + rec, 0), 0)) / (b_f1 + 1e-6) > 0.05, false) END
         AS retraining_required
FROM size LEFT JOIN moved USING (cycle_date) LEFT JOIN pr USING (cycle_date), b
"""
