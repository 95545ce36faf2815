"""Distributed model fitting and scoring with ``pyspark.ml``.

Every fit is a Spark ML fit over the partitioned training rows; only model
parameters reach the driver.  A fitted model is a ``PipelineModel``
(feature assembly + classifier) that remembers its feature order; its
decision threshold is saved next to it.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import LABEL
from rarelens.operators.prepare import balanced_weights, scaling_stats
from rarelens.session import folders, path_exists

log = logging.getLogger(__name__)

# Spark trees stop at depth 30.
MAX_DEPTH = 30
# Nodes (rows x trees) that a forest fit keeps between levels at most, 4 bytes each.
KEPT_NODES = 500_000_000
# Ending of the columns that a pipeline with its own scaling adds for itself.
_SCALED = "__scaled"
# Boosted-tree presets of the model comparison: 'deep' (depth 6, rate 0.3)
# and 'leafy' (at most 31 leaves per tree: depth 4 gives at most 16).
BOOSTED_PRESETS = {
    "deep": {"iters": 100, "depth": 6, "step": 0.3},
    "leafy": {"iters": 100, "depth": 4, "step": 0.1},
}


def _assembler(cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep")


def _labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows to fit on, in at most two parts for each core.

    For every part, a tree fit adds up all open nodes of a level and sends the
    sums on, however few rows the part has.  Many small parts would take longer
    than the rows themselves."""
    parts = 2 * df.sparkSession.sparkContext.defaultParallelism
    return df.withColumn("label", F.col(label).cast("double")).coalesce(parts)


def fit_logistic(df: DataFrame, cols: Sequence[str], C: float = 1.0, weight_col: str | None = None,
                 label: str = LABEL) -> PipelineModel:
    """L2 logistic regression minimising C x sum of log-losses + |w|^2 / 2
    (intercept not penalised).  Spark minimises the weighted mean loss plus
    regParam |w|^2 / 2, so regParam = 1 / (C x total weight)."""
    total = df.agg(F.sum(F.col(weight_col)) if weight_col else F.count("*")).first()[0]
    lr = LogisticRegression(maxIter=1000, tol=1e-12, regParam=1.0 / (C * float(total)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            featuresCol="features", labelCol="label")
    if weight_col:
        lr.setWeightCol(weight_col)
    return Pipeline(stages=[_assembler(cols), lr]).fit(_labelled(df, label))


def fit_scaled_logistic(df: DataFrame, cols: Sequence[str], C: float = 1.0, balanced: bool = True,
                        label: str = LABEL) -> PipelineModel:
    """Logistic regression on features standardised by the mean and
    population std of ``df``.  The scaling is a stage of the pipeline, so the
    saved model takes features as they are."""
    stats = scaling_stats(df, cols).first()
    scaled = ", ".join(f"(`{c}` - ({stats[f'{c}__mean']!r}D)) / {stats[f'{c}__std'] or 1.0!r}D AS `{c}{_SCALED}`"
                       for c in cols)
    scaler = SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")
    data = balanced_weights(df, label, "weight") if balanced else df
    fitted = fit_logistic(scaler.transform(data), [c + _SCALED for c in cols], C,
                          "weight" if balanced else None, label)
    return PipelineModel(stages=[scaler, *fitted.stages])


def fit_forest(df: DataFrame, cols: Sequence[str], trees: int = 100, depth: int = 10,
               min_leaf: int = 1, balanced: bool = True, seed: int = 42,
               label: str = LABEL) -> PipelineModel:
    """Random forest: Gini, square root of the feature count per split,
    bootstrap rows; ``balanced`` weights rows n / (2 n_c).

    Every row keeps its node in each tree between levels, as finding it from the
    root again costs most of the time of a deep forest.  Only where these nodes
    would fill the memory of the rows themselves (``KEPT_NODES``) are they found
    anew.  The forest is the same either way."""
    data = _labelled(df, label)
    rf = RandomForestClassifier(numTrees=int(trees), maxDepth=int(min(depth, MAX_DEPTH)),
                                featureSubsetStrategy="sqrt", bootstrap=True, impurity="gini",
                                minInstancesPerNode=int(min_leaf), seed=seed,
                                cacheNodeIds=df.count() * int(trees) <= KEPT_NODES,
                                featuresCol="features", labelCol="label")
    if balanced:
        data = balanced_weights(data, label, "weight")
        rf.setWeightCol("weight")
    return Pipeline(stages=[_assembler(cols), rf]).fit(data)


def fit_boosted(df: DataFrame, cols: Sequence[str], iters: int = 100, depth: int = 3,
                step: float = 0.1, subsample: float = 1.0, feature_subset: str = "all",
                seed: int = 42, label: str = LABEL) -> PipelineModel:
    """Gradient-boosted trees for log-loss."""
    gbt = GBTClassifier(maxIter=int(iters), maxDepth=int(min(depth, MAX_DEPTH)), stepSize=float(step),
                        subsamplingRate=float(subsample), featureSubsetStrategy=feature_subset,
                        lossType="logistic", seed=seed, featuresCol="features", labelCol="label")
    return Pipeline(stages=[_assembler(cols), gbt]).fit(_labelled(df, label))


def fit_preset(df: DataFrame, cols: Sequence[str], preset: str, seed: int = 42,
               label: str = LABEL) -> PipelineModel:
    p = BOOSTED_PRESETS[preset]
    return fit_boosted(df, cols, p["iters"], p["depth"], p["step"], seed=seed, label=label)


def fraud_probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Adds the model's probability of class 1 as ``out``; per-row and
    independent of the other rows."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[c for c in scored.columns if c.endswith(_SCALED)])


def refit_forest(model: PipelineModel, df: DataFrame, label: str = LABEL) -> PipelineModel:
    """A forest with the settings and features of ``model``, fitted on ``df``."""
    forest = model.stages[-1]
    return fit_forest(df, feature_names(model), forest.getNumTrees, forest.getMaxDepth(),
                      forest.getMinInstancesPerNode(), forest.isSet("weightCol"), forest.getSeed(), label)


def feature_names(model: PipelineModel) -> list[str]:
    """The columns that the model reads, in its order."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [c.removesuffix(_SCALED) for c in assembler.getInputCols()]


def coefficients(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(term, coefficient) of a fitted logistic pipeline, 'intercept' last."""
    lr = model.stages[-1]
    names = model.stages[0].getInputCols()
    rows = list(zip(names, [float(x) for x in lr.coefficients])) + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(feature, importance, pos) of a fitted tree-ensemble pipeline."""
    names = model.stages[0].getInputCols()
    imp = model.stages[-1].featureImportances.toArray()
    return spark.createDataFrame([(n, float(v), i) for i, (n, v) in enumerate(zip(names, imp))],
                                 "feature string, importance double, pos int")


# ---------------------------------------------------------------- model store

def save_model(model: PipelineModel, path: str, threshold: float, **notes: object) -> None:
    """Saves the pipeline (with its feature order), its threshold and
    ``notes``.  Refuses to replace what is there.

    The decision file is written last: without it the save is incomplete."""
    model.save(path)
    meta = {"threshold": float(threshold), "features": feature_names(model), **notes}
    SparkSession.getActiveSession().createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(
        os.path.join(path, "decision"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The saved pipeline and its metadata (threshold, features, notes)."""
    meta = json.loads(spark.read.text(os.path.join(path, "decision")).first()[0])
    return PipelineModel.load(path), meta


class NoModel(RuntimeError):
    """A model store holds no version that loads."""


def version_path(store: str, version: int) -> str:
    return os.path.join(store, f"version={version:06d}")


def versions(spark: SparkSession, store: str) -> list[int]:
    """The versions whose save has begun, newest first."""
    return sorted((int(name.removeprefix("version=")) for name in folders(spark, store)
                   if name.startswith("version=")), reverse=True)


def save_version(spark: SparkSession, model: PipelineModel, store: str, threshold: float, **notes: object) -> int:
    """Saves a new version beside the earlier ones, which are never touched,
    and returns its number."""
    version = max(versions(spark, store), default=0) + 1
    save_model(model, version_path(store, version), threshold, version=version, **notes)
    return version


def newest_version(spark: SparkSession, store: str) -> int | None:
    """The newest version that was saved in full."""
    return next((v for v in versions(spark, store)
                 if path_exists(spark, os.path.join(version_path(store, v), "decision", "_SUCCESS"))), None)


def load_newest(spark: SparkSession, store: str) -> tuple[PipelineModel, dict]:
    """The newest version that loads, with its metadata.

    Versions that fail to load, such as one whose save broke off, are logged
    and listed with the reason under ``failed``.  Raises ``NoModel`` if none
    loads."""
    failed: dict[int, str] = {}
    for version in versions(spark, store):
        try:
            model, meta = load_model(spark, version_path(store, version))
            return model, {**meta, "failed": failed}
        except Exception as error:  # a damaged file can fail in many ways
            failed[version] = (str(error).splitlines() or [type(error).__name__])[0]
            log.warning("version %d in %s does not load: %s", version, store, failed[version])
    raise NoModel(f"no version in {store} loads ({len(failed)} tried)")


def load_or_train(spark: SparkSession, store: str, train: Callable[[], PipelineModel], threshold: float = 0.5
                  ) -> tuple[PipelineModel, dict, str]:
    """Returns (model, metadata, 'loaded' or 'trained'): the newest version in
    the store that loads, or ``train()`` saved there first if none does."""
    try:
        return *load_newest(spark, store), "loaded"
    except NoModel:
        save_version(spark, train(), store, threshold)
    return *load_newest(spark, store), "trained"


def save_ensemble(spark: SparkSession, members: dict[str, PipelineModel], store: str) -> int:
    """Saves models whose mean probability is used as one new version of a
    store; the list of members is written last."""
    version = max(versions(spark, store), default=0) + 1
    path = version_path(store, version)
    for name, model in members.items():
        model.save(os.path.join(path, name))
    spark.createDataFrame([(json.dumps(list(members)),)], "members string").coalesce(1).write.text(
        os.path.join(path, "decision"))
    return version


def load_ensemble(spark: SparkSession, store: str, version: int) -> list[PipelineModel]:
    """The members of a saved ensemble."""
    path = version_path(store, version)
    names = json.loads(spark.read.text(os.path.join(path, "decision")).first()[0])
    return [PipelineModel.load(os.path.join(path, name)) for name in names]


def mean_probability(members: Sequence[PipelineModel], df: DataFrame, out: str = "score") -> DataFrame:
    """Adds the plain mean of the members' probabilities of class 1."""
    parts = [f"_{out}{i}" for i in range(len(members))]
    for name, model in zip(parts, members):
        df = fraud_probability(model, df, name)
    return df.withColumn(out, sum((F.col(p) for p in parts), F.lit(0.0)) / len(parts)).drop(*parts)
