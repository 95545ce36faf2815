"""Model training, cross-validation, sampler and model comparison, and
hyper-parameter search over the labelled transactions.

Inputs are the complete labelled distinct transactions.  Splits and folds
are the exact seeded ones of ``rarelens.operators.prepare``.  Independent
fits (folds, trials, candidate models) are submitted from a small thread
pool so the cluster runs several Spark ML fits at once; each fit is itself
distributed.  Learned metrics are not fixed numbers: they depend on the
learner, but splits, counts and the search protocol are exact.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES, ID, LABEL
from rarelens.operators import inputs, metrics, models, prepare, resample
from rarelens.plans.evaluation import fold_metrics
from rarelens.session import dir_key, materialize, path_exists, work_path
from rarelens.sources import tables

SEED = 42
PARALLEL_FITS = 4
# Rows that fits running at once hold in memory together, unless one alone has more.
ROWS_AT_ONCE = 4_000_000
# Rows in one part of a table that is saved for fits.
LEAST_PART, MOST_PART = 10_000, 2_000_000
READY_AUC, READY_RECALL = 0.85, 0.8
SAMPLERS = ["smote", "adasyn", "smote_enn", "smote_tomek", "tomek_links", "edited_nearest_neighbours"]
MODEL_FAMILIES = ["logistic", "random_forest", "gradient_boosting", "boosted_deep", "boosted_leafy"]
# What is searched when a model of the comparison wins.
SEARCHED = {"logistic": "logistic", "random_forest": "forest", "gradient_boosting": "boosted",
            "boosted_deep": "boosted", "boosted_leafy": "boosted"}


def _at_once(rows: int) -> int:
    """How many fits over so many rows each run at once: a large fit keeps the
    cluster busy alone, and others beside it would push its rows to disk."""
    return max(1, min(PARALLEL_FITS, ROWS_AT_ONCE // max(1, rows)))


def _pool_map(fn, items, rows: int = 0):
    with ThreadPoolExecutor(max_workers=_at_once(rows)) as pool:
        return list(pool.map(fn, items))


def complete_rows(spark: SparkSession, data_dir: str, first: bool = False) -> DataFrame:
    """Complete labelled distinct transactions (id, features, label); with
    ``first``, those that were complete when they first arrived."""
    card = tables.card_txns(spark, data_dir)
    card = inputs.first_arrivals(card, [*FEATURES, LABEL]) if first else card
    return inputs.complete_transactions(card).select(ID, *FEATURES, LABEL)


def spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Rows hash-partitioned by id before they are saved for model fits: a
    split computed with per-class windows arrives in one partition per
    class, and the fits would then use that few cores.

    With their number known, many ``rows`` are cut into equal parts, a multiple
    of the cores: a fit passes over them once for each level of its trees, and
    every time waits for the core that has most to do."""
    if rows is None:
        return df.repartition(ID)
    even = 2 * df.sparkSession.sparkContext.defaultParallelism
    parts = min(even, -(-rows // LEAST_PART)) if rows < even * MOST_PART else even * -(-rows // (even * MOST_PART))
    return df.repartition(max(1, parts), ID)


def split_rows(spark: SparkSession, data_dir: str, first: bool = False) -> DataFrame:
    """Complete rows, saved once, with the exact 80/20 stratified split."""
    rows = spread(complete_rows(spark, data_dir, first), tables.card_txns(spark, data_dir).count())
    return prepare.stratified_split(materialize(rows), 0.2, SEED)


def holdout_metrics(scored: DataFrame, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """test_rows, test_frauds, auc, precision, recall, f1 of a scored test part,
    which is scored once."""
    counts = metrics.summarize(scored)
    auc = metrics.roc_auc(counts).select(
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.col("positives").alias("test_frauds"), F.col("roc_auc").alias("auc"))
    m = metrics.binary_metrics(counts, threshold=threshold, inclusive=inclusive).select(
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])
    return auc.crossJoin(m)


def _metric_row(scored: DataFrame, threshold: float = 0.5, inclusive: bool = False) -> dict:
    return holdout_metrics(scored, threshold, inclusive).first().asDict()


# ---------------------------------------------------------------- single fits

def production_forest(spark: SparkSession, data_dir: str, split: DataFrame | None = None):
    """The forest of ``train_forest`` (100 trees, depth 10, balanced), fitted
    on the training part of the 80/20 split (``split_rows``, if the caller has
    them)."""
    split = split or split_rows(spark, data_dir)
    return models.fit_forest(split.filter(F.col("split") == "train"), FEATURES, 100, 10, 1, True, SEED)


def model_store(spark: SparkSession, data_dir: str, name: str) -> str:
    """The store of the models kept for one purpose: ``forest`` (that of
    ``train_forest``, which scoring serves), ``promoted`` (by training runs),
    ``retrained`` (on a newer delivery) and ``baseline``."""
    return work_path(spark, "models", dir_key(data_dir), name)


def served_forest(spark: SparkSession, data_dir: str, split: DataFrame | None = None):
    """(model, metadata, source): the newest forest of ``train_forest``, trained
    and saved first when none loads."""
    return models.load_or_train(spark, model_store(spark, data_dir, "forest"),
                                lambda: production_forest(spark, data_dir, split), 0.5)


def promoted_model(spark: SparkSession, data_dir: str):
    """(model, metadata) that the latest promoted training run saved; the served
    forest if no run was promoted."""
    try:
        return models.load_newest(spark, model_store(spark, data_dir, "promoted"))
    except models.NoModel:
        return served_forest(spark, data_dir)[:2]


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest on the training part; holdout metrics."""
    split = split_rows(spark, data_dir)
    model = production_forest(spark, data_dir, split)
    models.save_version(spark, model, model_store(spark, data_dir, "forest"), 0.5)
    scored = models.fraud_probability(model, split.filter(F.col("split") == "test"))
    return holdout_metrics(scored)


def saved_forest(spark: SparkSession, data_dir: str, split: DataFrame | None = None):
    """The forest that ``train_forest`` saved, trained first if there is none."""
    return served_forest(spark, data_dir, split)[0]


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 3, rate 0.1); holdout metrics."""
    split = split_rows(spark, data_dir)
    model = models.fit_boosted(split.filter(F.col("split") == "train"), FEATURES, 100, 3, 0.1, seed=SEED)
    return holdout_metrics(models.fraud_probability(model, split.filter(F.col("split") == "test")))


def train_boosted_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'deep' and 'leafy' boosted presets; holdout metrics of each."""
    split = split_rows(spark, data_dir)
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")

    def one(name):
        model = models.fit_preset(train, FEATURES, name, SEED)
        return holdout_metrics(models.fraud_probability(model, test)).select(
            F.lit(name).alias("preset"), "*")

    parts = _pool_map(one, list(models.BOOSTED_PRESETS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top features of the forest of ``train_forest`` by impurity importance."""
    imp = models.importances(saved_forest(spark, data_dir), spark)
    w = Window.partitionBy().orderBy(F.col("importance").desc(), "pos")
    return imp.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "rank", "feature", "importance")


def logistic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with Time and Amount standardised over them."""
    return prepare.standardize(complete_rows(spark, data_dir), ["Time", "Amount"])


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) coefficients, intercept last."""
    model = models.fit_logistic(materialize(logistic_rows(spark, data_dir)), FEATURES, 1.0)
    return models.coefficients(model, spark)


def top_coefficients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features with the largest |coefficient|, sign kept."""
    coef = train_logistic(spark, data_dir).filter(F.col("term") != "intercept")
    order = spark.createDataFrame([(c, i) for i, c in enumerate(FEATURES)], "term string, pos int")
    w = Window.partitionBy().orderBy(F.abs("coefficient").desc(), "pos")
    return (coef.join(F.broadcast(order), "term").withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("rank", F.col("term").alias("feature"), "coefficient",
                    F.abs("coefficient").alias("abs_coefficient")))


# ---------------------------------------------------------------- cross-validation

def fold_rows(spark: SparkSession, data_dir: str, scaled: bool) -> DataFrame:
    rows = logistic_rows(spark, data_dir) if scaled else complete_rows(spark, data_dir)
    return materialize(spread(prepare.stratified_folds(rows, 5, SEED)))


def cross_val_auc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Logistic regression refit on four folds and scored on the fifth;
    AUC per fold, then mean and 2 x population std."""
    folds = fold_rows(spark, data_dir, scaled=True)

    def one(f):
        model = models.fit_logistic(folds.filter(F.col("fold") != f), FEATURES, 1.0)
        return models.fraud_probability(model, folds.filter(F.col("fold") == f))

    scored = _pool_map(one, list(range(k)))
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    per = metrics.roc_auc(allp, ["fold"]).select(
        F.col("fold").cast("int"), (F.col("positives") + F.col("negatives")).alias("rows"),
        F.col("positives").alias("frauds"), F.col("roc_auc").alias("auc"))
    per = materialize(per)
    summary = per.agg(F.avg("auc").alias("mean_auc"), (2 * F.stddev_pop("auc")).alias("spread"))
    folds_out = per.select("*", F.lit(None).cast("double").alias("mean_auc"),
                           F.lit(None).cast("double").alias("spread"))
    total = summary.select(F.lit(None).cast("int").alias("fold"), F.lit(None).cast("long").alias("rows"),
                           F.lit(None).cast("long").alias("frauds"), F.lit(None).cast("double").alias("auc"),
                           "mean_auc", "spread")
    return folds_out.unionByName(total)


def cross_val_predict(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """An out-of-fold forest probability for every complete labelled row."""
    folds = fold_rows(spark, data_dir, scaled=False)

    def one(f):
        model = models.fit_forest(folds.filter(F.col("fold") != f), FEATURES, 100, 10, 1, True, SEED)
        return models.fraud_probability(model, folds.filter(F.col("fold") == f), "oof_probability")

    parts = _pool_map(one, list(range(k)), folds.count())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(ID, LABEL, "fold", "oof_probability")


def refit_by_fold(model, rows: DataFrame, k: int = 5) -> DataFrame:
    """``rows`` in stratified folds, each scored by a refit of the forest
    ``model`` on the others.  Where the others hold one class only, that
    class is certain."""
    n = rows.count()
    folds = materialize(spread(prepare.stratified_folds(rows, k, SEED, n_rows_hint=n), n))

    def one(f):
        fit, held = folds.filter(F.col("fold") != f), folds.filter(F.col("fold") == f)
        frauds = fit.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
        if frauds in (None, 0.0, 1.0):
            return held.withColumn("score", F.lit(frauds).cast("double"))
        return models.fraud_probability(models.refit_forest(model, fit), held)

    return reduce(DataFrame.unionByName, _pool_map(one, list(range(k)), n))


def validate_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the saved forest may go to production: its metrics on the test
    part, those of refits across folds of the same rows, a warning where the
    AUCs lie more than a tenth apart, and readiness."""
    split = split_rows(spark, data_dir)
    model = saved_forest(spark, data_dir, split)
    test = split.filter(F.col("split") == "test").drop("split")
    held = holdout_metrics(models.fraud_probability(model, test))
    names = ["auc", "precision", "recall", "f1"]
    folds = fold_metrics(refit_by_fold(model, test))
    across = folds.agg(*[F.max(F.when(F.col("stat") == s, F.col(c))).alias(f"{c}_{s}")
                         for c in names for s in ("mean", "std")])
    apart = F.try_divide(F.abs(F.col("auc") - F.col("auc_mean")), F.col("auc_mean")) > 0.1
    ready = (F.col("auc") >= READY_AUC) & (F.col("recall") >= READY_RECALL)
    rows = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("holdout"), F.col(f"{c}_mean").alias("cv_mean"),
                              F.col(f"{c}_std").alias("cv_std")) for c in names])
    return (held.crossJoin(across)
            .select(F.inline(rows), "test_rows", "test_frauds", F.coalesce(apart, F.lit(False)).alias("overfit_warning"),
                    F.coalesce(ready, F.lit(False)).alias("ready")))


# ---------------------------------------------------------------- comparisons

def three_way(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """60/20/20 split with every feature scaled on the training part."""
    s = materialize(spread(prepare.train_val_test_split(complete_rows(spark, data_dir), seed=SEED)))
    train = s.filter(F.col("split") == "train")
    scaled = materialize(prepare.scale_from_train(train, s, FEATURES))
    return (scaled.filter(F.col("split") == "train").drop("split"),
            scaled.filter(F.col("split") == "validation").drop("split"),
            scaled.filter(F.col("split") == "test").drop("split"))


def apply_sampler(name: str, train: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Training rows after one of the six samplers (label and features).
    ``near`` are the fraud neighbours, if they are known."""
    tagged = train.withColumn("pid", F.col(ID))
    if name == "smote":
        out = resample.smote(train, FEATURES, 1.0, 5, SEED, neighbours=near)
    elif name == "adasyn":
        out = resample.adasyn(train, FEATURES, 5, SEED, neighbours=near)
    elif name == "smote_enn":
        out = resample.smote_enn(train, FEATURES, SEED, neighbours=near)
    elif name == "smote_tomek":
        out = resample.smote_tomek(train, FEATURES, SEED, neighbours=near)
    elif name == "tomek_links":
        out = resample.tomek_links(tagged, FEATURES, "majority", SEED)
    elif name == "edited_nearest_neighbours":
        out = resample.edited_nearest_neighbours(tagged, FEATURES, 3, "majority", SEED)
    else:
        raise ValueError(name)
    return materialize(out.select(F.col("pid").alias(ID), *FEATURES, LABEL))


def _size_rate(df: DataFrame) -> tuple[int, float]:
    r = df.agg(F.count("*").alias("n"), F.avg(F.col(LABEL).cast("double")).alias("rate")).first()
    return int(r.n), float(r.rate or 0.0)


def tried_samplers(train: DataFrame, test: DataFrame) -> dict[str, tuple[tuple, DataFrame]]:
    """For each sampler that works on ``train``: its row of ``compare_samplers``
    and the training rows after it.  Several run at once, as each has many
    small steps that leave cores idle."""
    before_n, before_rate = _size_rate(train)
    near = materialize(resample.fraud_neighbours(train, FEATURES, 5, SEED))

    def one(name):
        try:
            res = apply_sampler(name, train, near)
        except resample.SamplerError:
            return None
        after_n, after_rate = _size_rate(res)
        m = _metric_row(models.fraud_probability(models.fit_logistic(res, FEATURES, 1.0), test))
        return (name, before_n, before_rate, after_n, after_rate, m["auc"], m["precision"], m["recall"], m["f1"]), res

    return {name: found for name, found in zip(SAMPLERS, _pool_map(one, SAMPLERS, before_n)) if found}


def compare_samplers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six samplers on the training part, each followed by the same logistic
    fit and scored on the untouched test part; failing samplers are left out."""
    train, _, test = three_way(spark, data_dir)
    rows = [row for row, _ in tried_samplers(train, test).values()]
    return spark.createDataFrame(rows, "sampler string, samples_before long, fraud_rate_before double, "
                                       "samples_after long, fraud_rate_after double, auc double, "
                                       "precision double, recall double, f1 double")


def _fit_family(name: str, df: DataFrame):
    if name == "logistic":
        return models.fit_logistic(df, FEATURES, 1.0)
    if name == "random_forest":
        return models.fit_forest(df, FEATURES, 100, MAX_UNLIMITED_DEPTH, 1, False, SEED)
    if name == "gradient_boosting":
        return models.fit_boosted(df, FEATURES, 100, 3, 0.1, seed=SEED)
    if name == "boosted_deep":
        return models.fit_preset(df, FEATURES, "deep", SEED)
    if name == "boosted_leafy":
        return models.fit_preset(df, FEATURES, "leafy", SEED)
    raise ValueError(name)


# The comparison's forest grows unlimited trees; Spark stops at depth 30.
MAX_UNLIMITED_DEPTH = models.MAX_DEPTH


def rebalanced_folds(train: DataFrame, sampler: str, k: int = 5) -> list[tuple[DataFrame, DataFrame]]:
    """(rows to fit on, rows held out) for each fold; the former are rebalanced
    without the latter.  A fold whose fit rows the sampler refuses is left out."""
    rows = materialize(spread(prepare.stratified_folds(train, k, SEED)))

    def one(f):
        try:
            fit = apply_sampler(sampler, rows.filter(F.col("fold") != f).drop("fold"))
        except resample.SamplerError:
            return None
        return materialize(spread(fit)), rows.filter(F.col("fold") == f).drop("fold")

    return [found for found in _pool_map(one, list(range(k)), rows.count()) if found]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of five model families on the training part rebalanced
    by the best sampler: test metrics, 5-fold CV AUC on the training part,
    rank by test AUC.  The leaderboard is kept for ``tune_model``.

    Folds are cut from real rows and only the rows of a fit are rebalanced, so
    no synthetic row has a parent in the fold it is tested on."""
    train, _, test = three_way(spark, data_dir)
    tried = tried_samplers(train, test)
    aucs = {name: row[5] for name, (row, _) in tried.items()}
    best = max(aucs, key=lambda name: -1 if aucs[name] is None else aucs[name])  # the first on ties
    res = materialize(spread(tried[best][1]))
    folds = rebalanced_folds(train, best)

    def fitted(job):
        name, fold = job
        if fold is None:
            return _metric_row(models.fraud_probability(_fit_family(name, res), test))
        fit, held = folds[fold]
        return metrics.roc_auc(models.fraud_probability(_fit_family(name, fit), held)).first().roc_auc

    # All fits of all families share the pool, so that it stays full to the end.
    jobs = [(name, fold) for name in MODEL_FAMILIES for fold in (None, *range(len(folds)))]
    found = dict(zip(jobs, _pool_map(fitted, jobs, res.count())))

    def summary(name):
        m = found[name, None]
        valid = [a for a in (found[name, fold] for fold in range(len(folds))) if a is not None]
        return (name, m["auc"], m["precision"], m["recall"], m["f1"],
                float(np.mean(valid)) if valid else None, float(np.std(valid)) if valid else None)

    rows = [summary(name) for name in MODEL_FAMILIES]
    board = spark.createDataFrame(rows, "model string, auc double, precision double, recall double, "
                                        "f1 double, cv_mean_auc double, cv_std_auc double")
    order = spark.createDataFrame([(m, i) for i, m in enumerate(MODEL_FAMILIES)], "model string, pos int")
    w = Window.partitionBy().orderBy(F.col("auc").desc_nulls_last(), "pos")
    path = work_path(spark, "leaderboards", dir_key(data_dir))
    board.join(order, "model").withColumn("rank", F.row_number().over(w)).drop("pos").write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def winning_family(spark: SparkSession, data_dir: str) -> str:
    """The family of the model that leads the last comparison, which is run
    first if there was none."""
    path = work_path(spark, "leaderboards", dir_key(data_dir))
    board = (spark.read.parquet(path) if path_exists(spark, os.path.join(path, "_SUCCESS"))
             else compare_models(spark, data_dir))
    return SEARCHED[board.where("rank = 1").first().model]


# ---------------------------------------------------------------- search

def _forest_trials(n: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    out = []
    for t in range(n):
        out.append({"trees": int(rng.integers(50, 301)), "depth": int(rng.integers(5, 31)),
                    "min_leaf": int(rng.integers(1, 6)),
                    "class_weight": ["none", "balanced"][int(rng.integers(0, 2))],
                    "threshold": float(np.round(rng.uniform(0.1, 0.5), 4))})
    return out


def rebalanced(train: DataFrame) -> DataFrame:
    """A training part rebalanced with neighbours found where Time and Amount
    are standardised by that part; all values are given in their own units."""
    scaled = ["Time", "Amount"]
    stats = prepare.scaling_stats(train, scaled).first()
    mean = {c: stats[f"{c}__mean"] or 0.0 for c in scaled}
    std = {c: stats[f"{c}__std"] or 1.0 for c in scaled}
    even = resample.rebalance(train.withColumns({c: (F.col(c) - mean[c]) / std[c] for c in scaled}), FEATURES, SEED)
    return even.withColumns({c: F.col(c) * std[c] + mean[c] for c in scaled}).select(ID, *FEATURES, LABEL)


def search_forest(spark: SparkSession, data_dir: str, trials: int = 20):
    """Random search over forest settings and threshold for validation
    recall on a 64/16/20 split, training part rebalanced; the best (earliest
    on ties) is refit on train + validation (rebalanced).

    Returns (trial rows, best trial index, refit model, scored test rows)."""
    s = materialize(spread(prepare.train_val_test_split(complete_rows(spark, data_dir), 0.2, 0.2, SEED)))
    train = materialize(spread(rebalanced(s.filter(F.col("split") == "train").drop("split"))))
    val, test = s.filter(F.col("split") == "validation"), s.filter(F.col("split") == "test")
    params = _forest_trials(trials, SEED)

    def run(i):
        p = params[i]
        model = models.fit_forest(train, FEATURES, p["trees"], p["depth"], p["min_leaf"],
                                  p["class_weight"] == "balanced", SEED)
        m = _metric_row(models.fraud_probability(model, val), p["threshold"], inclusive=True)
        return (i, p["trees"], p["depth"], p["min_leaf"], p["class_weight"], p["threshold"],
                m["auc"], m["precision"], m["recall"], m["f1"])

    rows = _pool_map(run, list(range(trials)))
    best_i = max(rows, key=lambda r: (r[8], -r[0]))[0]
    p = params[best_i]
    full = materialize(spread(rebalanced(s.filter(F.col("split") != "test").drop("split"))))
    final = models.fit_forest(full, FEATURES, p["trees"], p["depth"], p["min_leaf"],
                              p["class_weight"] == "balanced", SEED)
    return rows, best_i, final, materialize(models.fraud_probability(final, test))


def tune_forest(spark: SparkSession, data_dir: str, trials: int = 20) -> DataFrame:
    """Per trial: settings and validation metrics; the best trial carries the
    refit's test AUC and recall at its threshold."""
    rows, best_i, _, scored = search_forest(spark, data_dir, trials)
    tm = _metric_row(scored, rows[best_i][5], inclusive=True)
    out = [(*r, r[0] == best_i, tm["auc"] if r[0] == best_i else None,
            tm["recall"] if r[0] == best_i else None) for r in rows]
    return spark.createDataFrame(out, "trial int, trees int, depth int, min_leaf int, class_weight string, "
                                      "threshold double, auc double, precision double, recall double, "
                                      "f1 double, best boolean, test_auc double, test_recall double")


def _model_trials(family: str, n: int, seed: int) -> list[dict]:
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        if family == "forest":
            out.append({"trees": int(rng.integers(50, 301)), "depth": int(rng.integers(5, 31)),
                        "min_leaf": int(rng.integers(1, 11))})
        elif family == "boosted":
            out.append({"trees": int(rng.integers(50, 301)), "depth": int(rng.integers(3, 16)),
                        "rate": float(np.round(np.exp(rng.uniform(np.log(0.01), np.log(0.3))), 5)),
                        "subsample": float(np.round(rng.uniform(0.6, 1.0), 4)),
                        "colsample": float(np.round(rng.uniform(0.6, 1.0), 4))})
        elif family == "logistic":
            out.append({"C": float(np.round(np.exp(rng.uniform(np.log(0.01), np.log(100.0))), 6))})
        else:
            raise ValueError(family)
    return out


def _fit_trial(family: str, p: dict, df: DataFrame):
    if family == "forest":
        return models.fit_forest(df, FEATURES, p["trees"], p["depth"], p["min_leaf"], False, SEED)
    if family == "boosted":
        return models.fit_boosted(df, FEATURES, p["trees"], p["depth"], p["rate"], p["subsample"],
                                  str(p["colsample"]), SEED)
    return models.fit_logistic(df, FEATURES, p["C"])


def tune_model(spark: SparkSession, data_dir: str, family: str | None = None, trials: int = 50) -> DataFrame:
    """Random search of ``trials`` settings of one family (by default, that
    of the winning model) for validation AUC on the 60/20/20 split (training
    part rebalanced); the best is refit on train + validation and tested."""
    family = family or winning_family(spark, data_dir)
    s = materialize(spread(prepare.train_val_test_split(complete_rows(spark, data_dir), seed=SEED)))
    train = materialize(spread(rebalanced(s.filter(F.col("split") == "train").drop("split"))))
    val, test = s.filter(F.col("split") == "validation"), s.filter(F.col("split") == "test")
    params = _model_trials(family, trials, SEED)

    def run(i):
        model = _fit_trial(family, params[i], train)
        return i, metrics.roc_auc(models.fraud_probability(model, val)).first().roc_auc

    rows = _pool_map(run, list(range(trials)))
    best_i = max(rows, key=lambda r: (r[1] if r[1] is not None else -1, -r[0]))[0]
    full = materialize(spread(rebalanced(s.filter(F.col("split") != "test").drop("split"))))
    final = _fit_trial(family, params[best_i], full)
    test_auc = metrics.roc_auc(models.fraud_probability(final, test)).first().roc_auc
    out = [(i, family, json.dumps(params[i], sort_keys=True), auc, i == best_i,
            test_auc if i == best_i else None) for i, auc in rows]
    return spark.createDataFrame(out, "trial int, family string, params string, val_auc double, "
                                      "best boolean, test_auc double")
