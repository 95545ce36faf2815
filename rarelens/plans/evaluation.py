"""Evaluation jobs over the score log of deployed models.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds ``card_txns`` and
``model_scores``.  The scored set is the labelled transactions (one row per
``txn_id``) joined to each model's non-null score; the default decision rule
is ``score > 0.5``.  The ``*_SQL`` constants state the same results in plain
SQL over the raw tables and serve as reference answers in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import ID, LABEL, utc_day
from rarelens.operators import inputs, metrics, prepare
from rarelens.operators.quantiles import exact_quantiles
from rarelens.session import materialize
from rarelens.sources import tables

CHAMPION = "rs-2025.08.2"
CHALLENGER = "rs-2025.09.0-rc1"
MV = ["model_version"]


def _scored(spark: SparkSession, data_dir: str, models=None, cols=()) -> DataFrame:
    return inputs.scored_set(tables.card_txns(spark, data_dir),
                             tables.model_scores(spark, data_dir), models, cols)


SCORED_SET_SQL = """
WITH txn AS (
  SELECT txn_id, any_value(Class) AS Class
  FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
pairs AS (
  SELECT txn_id, model_version, max(score) AS score
  FROM model_scores WHERE score IS NOT NULL GROUP BY txn_id, model_version),
scored AS (
  SELECT p.model_version, t.txn_id, t.Class, p.score
  FROM txn t JOIN pairs p ON t.txn_id = p.txn_id),
counts AS (
  SELECT model_version,
         count(*) FILTER (WHERE Class = 0 AND NOT score > 0.5) AS tn,
         count(*) FILTER (WHERE Class = 0 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE Class = 1 AND NOT score > 0.5) AS fn,
         count(*) FILTER (WHERE Class = 1 AND score > 0.5) AS tp
  FROM scored GROUP BY model_version),
per_score AS (
  SELECT model_version, score,
         count(*) FILTER (WHERE Class = 1) AS pos,
         count(*) FILTER (WHERE Class <> 1) AS neg
  FROM scored GROUP BY model_version, score),
cum AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS tps,
    sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS fps,
    row_number() OVER (PARTITION BY model_version ORDER BY score DESC) AS idx,
    sum(pos) OVER (PARTITION BY model_version) AS P,
    sum(neg) OVER (PARTITION BY model_version) AS N,
    count(*) OVER (PARTITION BY model_version) AS D
  FROM per_score)
"""


def _div(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0.0)"


# ---------------------------------------------------------------- confusion

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each model at ``score > 0.5``."""
    return metrics.confusion_counts(_scored(spark, data_dir), MV)


CONFUSION_MATRIX_SQL = SCORED_SET_SQL + "SELECT model_version, tn, fp, fn, tp FROM counts"


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, specificity and error rates per model."""
    m = metrics.binary_metrics(_scored(spark, data_dir), MV)
    return m.select("model_version", "n", "accuracy", "precision", "recall", "f1",
                    "specificity", "false_positive_rate", "false_negative_rate")


BINARY_METRICS_SQL = SCORED_SET_SQL + f"""
, r AS (SELECT model_version, tn + fp + fn + tp AS n,
        {_div('tp + tn', 'tn + fp + fn + tp')} AS accuracy,
        {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
        {_div('tn', 'tn + fp')} AS specificity,
        {_div('fp', 'fp + tn')} AS false_positive_rate,
        {_div('fn', 'fn + tp')} AS false_negative_rate FROM counts)
SELECT model_version, n, accuracy, precision, recall,
       {_div('2 * precision * recall', 'precision + recall')} AS f1,
       specificity, false_positive_rate, false_negative_rate FROM r
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and the macro
    and weighted averages, per model."""
    return metrics.classification_report(_scored(spark, data_dir), MV)


CLASSIFICATION_REPORT_SQL = SCORED_SET_SQL + f"""
, r AS (SELECT model_version, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
        {_div('tp + tn', 'tn + fp + fn + tp')} AS acc,
        {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
        {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1 FROM counts),
f AS (SELECT *, {_div('2 * p0 * r0', 'p0 + r0')} AS f0,
             {_div('2 * p1 * r1', 'p1 + r1')} AS f1 FROM r)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')},
  {_div('r0 * s0 + r1 * s1', 'n')}, {_div('f0 * s0 + f1 * s1', 'n')}, n FROM f
"""


# ---------------------------------------------------------------- curves

def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve per model, collinear interior points dropped."""
    return metrics.roc_curve(_scored(spark, data_dir), MV)


ROC_CURVE_SQL = SCORED_SET_SQL + """
, marked AS (
  SELECT *, lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg
  FROM cum WHERE P > 0 AND N > 0
  WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)),
kept AS (
  SELECT * FROM marked
  WHERE idx = 1 OR npos IS NULL OR npos <> pos OR nneg <> neg)
SELECT model_version,
       CAST(row_number() OVER (PARTITION BY model_version ORDER BY score DESC) AS INTEGER) AS position,
       score AS threshold, CAST(fps AS DOUBLE) / N AS fpr, CAST(tps AS DOUBLE) / P AS tpr
FROM kept
UNION ALL
SELECT DISTINCT model_version, 0, 'Infinity'::DOUBLE, 0.0, 0.0 FROM cum WHERE P > 0 AND N > 0
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model, ties counted half."""
    return metrics.roc_auc(_scored(spark, data_dir), MV)


ROC_AUC_SQL = SCORED_SET_SQL + """
SELECT model_version, any_value(P) AS positives, any_value(N) AS negatives,
       CAST(sum(neg * (tps - pos / 2.0)) AS DOUBLE) / nullif(any_value(P) * any_value(N), 0) AS roc_auc
FROM cum GROUP BY model_version
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve per model with the (0, 1) end point."""
    return metrics.pr_curve(_scored(spark, data_dir), MV)


PR_CURVE_SQL = SCORED_SET_SQL + """
SELECT model_version, CAST(D - idx AS INTEGER) AS position, score AS threshold,
       CAST(tps AS DOUBLE) / (tps + fps) AS precision, CAST(tps AS DOUBLE) / P AS recall
FROM cum WHERE P > 0
UNION ALL
SELECT DISTINCT model_version, CAST(D AS INTEGER), NULL::DOUBLE, 1.0, 0.0 FROM cum WHERE P > 0
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per model."""
    return metrics.average_precision(_scored(spark, data_dir), MV)


AVERAGE_PRECISION_SQL = SCORED_SET_SQL + """
SELECT model_version, sum(pos * CAST(tps AS DOUBLE) / (tps + fps)) / any_value(P) AS average_precision
FROM cum WHERE P > 0 GROUP BY model_version
"""


def pr_auc_trapezoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's precision-recall curve."""
    return metrics.pr_auc_trapezoid(_scored(spark, data_dir), MV)


PR_AUC_TRAPEZOID_SQL = SCORED_SET_SQL + """
, pts AS (
  SELECT model_version, pos, P, CAST(tps AS DOUBLE) / (tps + fps) AS prec,
         coalesce(lag(CAST(tps AS DOUBLE) / (tps + fps))
                  OVER (PARTITION BY model_version ORDER BY score DESC), 1.0) AS prev
  FROM cum WHERE P > 0)
SELECT model_version, sum(CAST(pos AS DOUBLE) / P * (prec + prev) / 2) AS pr_auc
FROM pts GROUP BY model_version
"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class, the density of scores over 50 equal-width bins of
    that class's own score range."""
    counts = metrics.summarize(_scored(spark, data_dir), MV)
    per_class = counts.select(*MV, "score", F.inline(F.array(
        F.struct(F.lit(1).alias(LABEL), F.col("pos").alias("rows")),
        F.struct(F.lit(0).alias(LABEL), F.col("neg").alias("rows")))))
    h = metrics.density_histogram(per_class, [*MV, LABEL], "score", 50, weight="rows")
    return h.select("model_version", LABEL, "bin", "lo", "hi", "count", "density")


SCORE_DISTRIBUTION_SQL = SCORED_SET_SQL + """
, rng AS (
  SELECT model_version, Class, count(*) AS n,
         CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo0,
         CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi0
  FROM scored GROUP BY model_version, Class),
binned AS (
  SELECT s.model_version, s.Class,
         CAST(least(floor((s.score - r.lo0) / ((r.hi0 - r.lo0) / 50)), 49) AS INTEGER) AS bin,
         count(*) AS c
  FROM scored s JOIN rng r USING (model_version, Class) GROUP BY ALL),
grid AS (SELECT r.*, CAST(b.bin AS INTEGER) AS bin FROM rng r, range(50) b(bin))
SELECT g.model_version, g.Class, g.bin, g.lo0 + g.bin * (g.hi0 - g.lo0) / 50 AS lo,
       g.lo0 + (g.bin + 1) * (g.hi0 - g.lo0) / 50 AS hi, coalesce(b.c, 0) AS count,
       coalesce(b.c, 0) / (g.n * ((g.hi0 - g.lo0) / 50)) AS density
FROM grid g LEFT JOIN binned b USING (model_version, Class, bin)
"""


# ---------------------------------------------------------------- thresholds

def best_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the grid threshold (0.1 to 0.85 by 0.05) with the best F1."""
    return metrics.best_threshold_grid(_scored(spark, data_dir), MV)


BEST_THRESHOLD_GRID_SQL = SCORED_SET_SQL + """
, grid AS (SELECT 0.1::DOUBLE + k * 0.05::DOUBLE AS t FROM range(16) g(k)),
f AS (
  SELECT s.model_version, g.t,
         count(*) FILTER (WHERE Class = 1 AND score >= g.t) AS tp,
         count(*) FILTER (WHERE Class = 0 AND score >= g.t) AS fp,
         count(*) FILTER (WHERE Class = 1 AND score < g.t) AS fn
  FROM scored s, grid g GROUP BY s.model_version, g.t),
f1 AS (SELECT model_version, t,
       coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1 FROM f)
SELECT model_version,
       CASE WHEN max(f1) > 0 THEN arg_min(t, (-f1, t)) ELSE 0.5 END AS best_threshold,
       max(f1) AS best_f1
FROM f1 GROUP BY model_version
"""


def best_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the distinct score maximising 2PR / (P + R + 1e-8)."""
    return metrics.best_threshold_curve(_scored(spark, data_dir), MV)


BEST_THRESHOLD_CURVE_SQL = SCORED_SET_SQL + """
, pts AS (
  SELECT model_version, score, CAST(tps AS DOUBLE) / (tps + fps) AS p, CAST(tps AS DOUBLE) / P AS r
  FROM cum WHERE P > 0),
f AS (SELECT *, 2 * p * r / (p + r + 1e-8) AS f1 FROM pts)
SELECT model_version, arg_min(score, (-f1, score)) AS best_threshold, max(f1) AS f1,
       arg_min(p, (-f1, score)) AS precision, arg_min(r, (-f1, score)) AS recall
FROM f GROUP BY model_version
"""


def compare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per model at the default rule and at its
    F1-best threshold."""
    scored = metrics.summarize(_scored(spark, data_dir), MV)
    default = metrics.binary_metrics(scored, MV).select(
        "model_version", F.lit("default").alias("rule"), F.lit(0.5).alias("threshold"),
        "precision", "recall", "f1")
    best = metrics.best_threshold_curve(scored, MV).select("model_version", "best_threshold")
    # One row per model; Spark broadcasts it when its measured size allows.
    tuned_in = scored.join(best, MV)
    tuned = (metrics.binary_metrics(tuned_in, [*MV, "best_threshold"],
                                    threshold="best_threshold", inclusive=True)
             .select("model_version", F.lit("tuned").alias("rule"),
                     F.col("best_threshold").alias("threshold"), "precision", "recall", "f1"))
    return default.unionByName(tuned)


COMPARE_THRESHOLDS_SQL = SCORED_SET_SQL + f"""
, pts AS (
  SELECT model_version, score, CAST(tps AS DOUBLE) / (tps + fps) AS p, CAST(tps AS DOUBLE) / P AS r
  FROM cum WHERE P > 0),
best AS (SELECT model_version, arg_min(score, (-(2 * p * r / (p + r + 1e-8)), score)) AS t
         FROM pts GROUP BY model_version),
c AS (
  SELECT 'default' AS rule, model_version, 0.5 AS threshold,
         count(*) FILTER (WHERE Class = 1 AND score > 0.5) AS tp,
         count(*) FILTER (WHERE Class = 0 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE Class = 1 AND NOT score > 0.5) AS fn
  FROM scored GROUP BY model_version
  UNION ALL
  SELECT 'tuned', s.model_version, b.t,
         count(*) FILTER (WHERE Class = 1 AND score >= b.t),
         count(*) FILTER (WHERE Class = 0 AND score >= b.t),
         count(*) FILTER (WHERE Class = 1 AND score < b.t)
  FROM scored s JOIN best b USING (model_version) GROUP BY s.model_version, b.t),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT model_version, rule, threshold, precision, recall,
       {_div('2 * precision * recall', 'precision + recall')} AS f1 FROM m
"""


# ---------------------------------------------------------------- model health

def prediction_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rate against actual fraud rate per model."""
    s = _scored(spark, data_dir)
    return (s.groupBy(*MV)
            .agg(F.avg((F.col("score") > 0.5).cast("double")).alias("prediction_fraud_rate"),
                 F.avg((F.col(LABEL) == 1).cast("double")).alias("actual_fraud_rate"))
            .withColumn("prediction_bias",
                        F.col("prediction_fraud_rate") - F.col("actual_fraud_rate")))


PREDICTION_BIAS_SQL = SCORED_SET_SQL + """
SELECT model_version, avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) AS prediction_fraud_rate,
       avg(CASE WHEN Class = 1 THEN 1.0 ELSE 0.0 END) AS actual_fraud_rate,
       avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) - avg(CASE WHEN Class = 1 THEN 1.0 ELSE 0.0 END)
         AS prediction_bias
FROM scored GROUP BY model_version
"""


def promotion_gate(spark: SparkSession, data_dir: str, cv_auc: DataFrame | None = None,
                   min_auc: float = 0.85, min_recall: float = 0.75,
                   ready_recall: float = 0.8) -> DataFrame:
    """Per model: AUC >= 0.85 and recall >= 0.75 meet the criteria; ready also
    needs recall >= 0.8.  ``cv_auc`` (model_version, cv_auc) feeds the
    overfitting warning; without it cv_auc equals auc."""
    s = metrics.summarize(_scored(spark, data_dir), MV)
    auc = metrics.roc_auc(s, MV).select(*MV, "roc_auc")
    m = metrics.binary_metrics(s, MV).select(*MV, "precision", "recall")
    out = m.join(auc, MV)
    if cv_auc is not None:
        out = out.join(cv_auc, MV, "left")
    else:
        out = out.withColumn("cv_auc", F.lit(None).cast("double"))
    cv = F.coalesce(F.col("cv_auc"), F.col("roc_auc"))
    meets = F.coalesce((F.col("roc_auc") >= min_auc) & (F.col("recall") >= min_recall), F.lit(False))
    return out.select(
        *MV, F.col("roc_auc").alias("auc"), "precision", "recall",
        meets.alias("meets_criteria"),
        (meets & (F.col("recall") >= ready_recall)).alias("ready"),
        F.coalesce(F.abs(F.col("roc_auc") - cv) / cv > 0.1, F.lit(False)).alias("overfit_warning"))


PROMOTION_GATE_SQL = SCORED_SET_SQL + f"""
, auc AS (
  SELECT model_version,
         CAST(sum(neg * (tps - pos / 2.0)) AS DOUBLE) / nullif(any_value(P) * any_value(N), 0) AS auc
  FROM cum GROUP BY model_version),
m AS (SELECT model_version, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall
      FROM counts)
SELECT model_version, auc, precision, recall,
       coalesce(auc >= 0.85 AND recall >= 0.75, false) AS meets_criteria,
       coalesce(auc >= 0.85 AND recall >= 0.75 AND recall >= 0.8, false) AS ready,
       false AS overfit_warning
FROM m JOIN auc USING (model_version)
"""


def champion_challenger(spark: SparkSession, data_dir: str, champion: str = CHAMPION,
                        challenger: str = CHALLENGER) -> DataFrame:
    """Champion against challenger on exactly the transactions both scored."""
    s = _scored(spark, data_dir, [champion, challenger])
    both = (s.groupBy(ID).agg(F.countDistinct("model_version").alias("k"))
            .filter(F.col("k") == 2).select(ID))
    common = metrics.summarize(s.join(both, ID, "left_semi"), MV)
    auc = metrics.roc_auc(common, MV)
    ap = metrics.average_precision(common, MV)
    m = metrics.binary_metrics(common, MV).select(*MV, "precision", "recall")
    out = (auc.join(ap, MV, "left").join(m, MV)
           .select(*MV, (F.col("positives") + F.col("negatives")).alias("rows"),
                   F.col("positives").alias("frauds"), "roc_auc", "average_precision",
                   "precision", "recall"))
    w = Window.partitionBy()
    delta = (F.max(F.when(F.col("model_version") == challenger, F.col("roc_auc"))).over(w)
             - F.max(F.when(F.col("model_version") == champion, F.col("roc_auc"))).over(w))
    return out.withColumn("delta_auc", delta)


CHAMPION_CHALLENGER_SQL = SCORED_SET_SQL.replace(
    "counts AS (", f"""common AS (
  SELECT * FROM scored WHERE txn_id IN (
    SELECT txn_id FROM scored WHERE model_version IN ('{CHAMPION}', '{CHALLENGER}')
    GROUP BY txn_id HAVING count(DISTINCT model_version) = 2)
  AND model_version IN ('{CHAMPION}', '{CHALLENGER}')),
counts AS (""").replace("FROM scored GROUP BY model_version),\nper_score", "FROM common GROUP BY model_version),\nper_score").replace(
    "FROM scored GROUP BY model_version, score)", "FROM common GROUP BY model_version, score)") + f"""
, auc AS (
  SELECT model_version, any_value(P) + any_value(N) AS rows, any_value(P) AS frauds,
         CAST(sum(neg * (tps - pos / 2.0)) AS DOUBLE) / nullif(any_value(P) * any_value(N), 0) AS roc_auc,
         CASE WHEN any_value(P) > 0 THEN sum(pos * CAST(tps AS DOUBLE) / (tps + fps)) / any_value(P) END
           AS average_precision
  FROM cum GROUP BY model_version),
m AS (SELECT model_version, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall
      FROM counts)
SELECT model_version, rows, frauds, roc_auc, average_precision, precision, recall,
       max(roc_auc) FILTER (WHERE model_version = '{CHALLENGER}') OVER ()
       - max(roc_auc) FILTER (WHERE model_version = '{CHAMPION}') OVER () AS delta_auc
FROM auc JOIN m USING (model_version)
"""


def daily_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC day of the payment: volume, frauds, AUC, precision
    and recall at the default rule."""
    by = [*MV, "day"]
    s = metrics.summarize(_scored(spark, data_dir, cols=["ts"]).withColumn("day", utc_day("ts")), by)
    auc = metrics.roc_auc(s, by)
    m = metrics.binary_metrics(s, by).select(*by, "precision", "recall")
    return auc.join(m, by).select(
        *by, (F.col("positives") + F.col("negatives")).alias("rows"),
        F.col("positives").alias("frauds"), "roc_auc", "precision", "recall")


DAILY_MODEL_PERFORMANCE_SQL = """
WITH txn AS (
  SELECT txn_id, any_value(Class) AS Class, any_value(ts) AS ts
  FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
pairs AS (
  SELECT txn_id, model_version, max(score) AS score
  FROM model_scores WHERE score IS NOT NULL GROUP BY txn_id, model_version),
scored AS (
  SELECT p.model_version, CAST(timezone('UTC', t.ts) AS DATE) AS day, t.Class, p.score
  FROM txn t JOIN pairs p ON t.txn_id = p.txn_id),
per_score AS (
  SELECT model_version, day, score, count(*) FILTER (WHERE Class = 1) AS pos,
         count(*) FILTER (WHERE Class <> 1) AS neg
  FROM scored GROUP BY ALL),
cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version, day ORDER BY score DESC) AS tps
  FROM per_score),
auc AS (
  SELECT model_version, day, sum(pos) AS P, sum(neg) AS N,
         CAST(sum(neg * (tps - pos / 2.0)) AS DOUBLE) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
  FROM cum GROUP BY ALL),
c AS (
  SELECT model_version, day,
         count(*) FILTER (WHERE Class = 1 AND score > 0.5) AS tp,
         count(*) FILTER (WHERE Class = 0 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE Class = 1 AND NOT score > 0.5) AS fn
  FROM scored GROUP BY ALL)
SELECT model_version, day, P + N AS rows, P AS frauds, roc_auc,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall
FROM auc JOIN c USING (model_version, day)
"""


def auc_significance(spark: SparkSession, data_dir: str, champion: str = CHAMPION,
                     challenger: str = CHALLENGER) -> DataFrame:
    """Whether the challenger's AUC differs from the champion's by more than
    chance (two-sided, 5 %), on the labelled transactions both scored."""
    scores = tables.model_scores(spark, data_dir).where(F.col("score").isNotNull())

    def latest(model: str) -> F.Column:
        return F.max(F.when(F.col("model_version") == model, F.struct("scored_at", "score")))["score"]

    both = (scores.where(F.col("model_version").isin(champion, challenger)).groupBy(ID)
            .agg(latest(champion).alias("champion"), latest(challenger).alias("challenger"))
            .where("champion IS NOT NULL AND challenger IS NOT NULL"))
    card = inputs.first_arrivals(tables.card_txns(spark, data_dir), [LABEL])
    rows = card.where(F.col(LABEL).isNotNull()).join(both, ID)
    return metrics.auc_difference(rows, "champion", "challenger").select(
        F.col("positives").alias("frauds"), F.col("negatives").alias("normals"),
        F.col("first_auc").alias("champion_auc"), F.col("second_auc").alias("challenger_auc"),
        "delta_auc", "std_error", "z", (F.abs("z") > 1.96).alias("significant"))


AUC_SIGNIFICANCE_SQL = f"""
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (txn_id) txn_id, Class FROM card_txns ORDER BY txn_id, ingested_at)
           WHERE Class IS NOT NULL),
s AS (SELECT txn_id, model_version, arg_max(score, (scored_at, score)) AS score FROM model_scores
      WHERE score IS NOT NULL GROUP BY txn_id, model_version),
j AS (SELECT t.txn_id, Class, a.score AS a, b.score AS b FROM t
      JOIN s a ON a.txn_id = t.txn_id AND a.model_version = '{CHAMPION}'
      JOIN s b ON b.txn_id = t.txn_id AND b.model_version = '{CHALLENGER}'),
x AS (SELECT f.txn_id AS f, n.txn_id AS n, CASE WHEN f.a > n.a THEN 1 WHEN f.a = n.a THEN 0.5 ELSE 0 END AS a,
             CASE WHEN f.b > n.b THEN 1 WHEN f.b = n.b THEN 0.5 ELSE 0 END AS b
      FROM j f JOIN j n ON f.Class = 1 AND n.Class = 0),
vf AS (SELECT var_samp(d) AS v FROM (SELECT avg(CAST(b - a AS DOUBLE)) AS d FROM x GROUP BY f)),
vn AS (SELECT var_samp(d) AS v FROM (SELECT avg(CAST(b - a AS DOUBLE)) AS d FROM x GROUP BY n)),
c AS (SELECT count(*) FILTER (WHERE Class = 1) AS frauds, count(*) FILTER (WHERE Class = 0) AS normals FROM j),
r AS (SELECT frauds, normals, (SELECT avg(a) FROM x) AS champion_auc, (SELECT avg(b) FROM x) AS challenger_auc,
             (SELECT avg(b - a) FROM x) AS delta_auc, sqrt(vf.v / frauds + vn.v / normals) AS std_error FROM c, vf, vn)
SELECT *, delta_auc / nullif(std_error, 0) AS z, abs(delta_auc / nullif(std_error, 0)) > 1.96 AS significant FROM r
"""


def merchant_fraud_profile(spark: SparkSession, data_dir: str, model: str = CHAMPION) -> DataFrame:
    """Per merchant: volume, fraud rate, amount, and the champion's flagged
    count and recall.  One merchant may hold a large share of the rows; the
    aggregation is partial per task before the shuffle, so that is cheap."""
    txn = inputs.labelled_transactions(tables.card_txns(spark, data_dir),
                                       [LABEL, "merchant_id", "Amount"])
    pairs = inputs.score_pairs(tables.model_scores(spark, data_dir), [model]).drop("model_version")
    j = txn.join(pairs, ID, "left")
    fraud = F.col(LABEL) == 1
    flagged = F.col("score") > 0.5
    out = j.groupBy("merchant_id").agg(
        F.count("*").alias("rows"), F.count_if(fraud).cast("long").alias("frauds"),
        F.sum("Amount").alias("amount_total"),
        F.count("score").alias("scored"), F.count_if(flagged).cast("long").alias("flagged"),
        F.count_if(fraud & flagged).alias("_hit"),
        F.count_if(fraud & F.col("score").isNotNull()).alias("_sf"))
    return out.select("merchant_id", "rows", "frauds",
                      (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
                      "amount_total", "scored", "flagged",
                      F.try_divide(F.col("_hit").cast("double"), F.col("_sf")).alias("recall"))


MERCHANT_FRAUD_PROFILE_SQL = f"""
WITH txn AS (
  SELECT txn_id, any_value(Class) AS Class, any_value(merchant_id) AS merchant_id,
         any_value(Amount) AS Amount
  FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
pairs AS (
  SELECT txn_id, max(score) AS score FROM model_scores
  WHERE score IS NOT NULL AND model_version = '{CHAMPION}' GROUP BY txn_id),
j AS (SELECT t.*, p.score FROM txn t LEFT JOIN pairs p USING (txn_id))
SELECT merchant_id, count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS frauds,
       CAST(count(*) FILTER (WHERE Class = 1) AS DOUBLE) / count(*) AS fraud_rate,
       sum(Amount) AS amount_total, count(score) AS scored,
       count(*) FILTER (WHERE score > 0.5) AS flagged,
       CAST(count(*) FILTER (WHERE Class = 1 AND score > 0.5) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE Class = 1 AND score IS NOT NULL), 0) AS recall
FROM j GROUP BY merchant_id
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model from quantile sketches: bounded memory and shuffle
    whatever the row count."""
    return metrics.sketched_roc_auc(_scored(spark, data_dir), MV)


def fold_summary(spark: SparkSession, data_dir: str, model: str = CHAMPION,
                 k: int = 5, seed: int = 42) -> DataFrame:
    """AUC, precision, recall and F1 (at score >= 0.5) of one model per
    stratified fold, then their mean and population std."""
    return fold_metrics(prepare.stratified_folds(_scored(spark, data_dir, [model]), k, seed))


def fold_metrics(scored: DataFrame) -> DataFrame:
    """AUC, precision, recall and F1 (at score >= 0.5) of scored rows per
    ``fold``, then their mean and population std.  A fold with one class has
    no AUC and is left out of its mean."""
    folds = metrics.summarize(scored, ["fold"])
    auc = metrics.roc_auc(folds, ["fold"]).select("fold", F.col("roc_auc").alias("auc"))
    m = metrics.binary_metrics(folds, ["fold"], inclusive=True).select(
        "fold", "precision", "recall", "f1")
    per_fold = auc.join(m, "fold").select(F.lit("fold").alias("stat"), "fold", "auc",
                                          "precision", "recall", "f1")
    cols = ["auc", "precision", "recall", "f1"]
    mean = per_fold.agg(*[F.avg(c).alias(c) for c in cols]).select(
        F.lit("mean").alias("stat"), F.lit(None).cast("int").alias("fold"), *cols)
    std = per_fold.agg(*[F.stddev_pop(c).alias(c) for c in cols]).select(
        F.lit("std").alias("stat"), F.lit(None).cast("int").alias("fold"), *cols)
    return per_fold.unionByName(mean).unionByName(std)


def high_value_disparity(spark: SparkSession, data_dir: str, q: float = 0.9) -> DataFrame:
    """Actual fraud rate above the 90th amount percentile against the rest;
    no row when nothing lies above it."""
    txn = materialize(inputs.distinct_transactions(
        tables.card_txns(spark, data_dir).filter(
            F.col(LABEL).isNotNull() & F.col("Amount").isNotNull()), [LABEL, "Amount"]))
    qs = exact_quantiles(txn.select(F.lit("Amount").alias("feature"),
                                    F.col("Amount").alias("value")), ["feature"], [q])
    j = txn.crossJoin(F.broadcast(qs.select(F.col("value").alias("q"))))
    high = F.col("Amount") > F.col("q")
    out = j.groupBy("q").agg(
        F.count_if(high).cast("long").alias("high_rows"),
        F.avg(F.when(high, F.col(LABEL).cast("double"))).alias("high_value_fraud_rate"),
        F.count_if(~high).cast("long").alias("low_rows"),
        F.avg(F.when(~high, F.col(LABEL).cast("double"))).alias("low_value_fraud_rate"))
    return out.filter(F.col("high_rows") > 0)


HIGH_VALUE_DISPARITY_SQL = """
WITH txn AS (
  SELECT txn_id, any_value(Class) AS Class, any_value(Amount) AS Amount FROM card_txns
  WHERE Class IS NOT NULL AND Amount IS NOT NULL GROUP BY txn_id),
q AS (SELECT quantile_cont(Amount, 0.9) AS q FROM txn)
SELECT q, count(*) FILTER (WHERE Amount > q) AS high_rows,
       avg(Class) FILTER (WHERE Amount > q) AS high_value_fraud_rate,
       count(*) FILTER (WHERE NOT Amount > q) AS low_rows,
       avg(Class) FILTER (WHERE NOT Amount > q) AS low_value_fraud_rate
FROM txn, q GROUP BY q HAVING count(*) FILTER (WHERE Amount > q) > 0
"""
