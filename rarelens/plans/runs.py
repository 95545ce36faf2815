"""The stored training history: the delivered runs and those that jobs add."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.plans.history import keep_recent_runs_of
from rarelens.session import dir_key, path_exists, work_path
from rarelens.sources import tables


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after the latest run here, or else the one delivered with
    the tables."""
    base = work_path(spark, "training_history", dir_key(data_dir))
    if not path_exists(spark, base):
        return tables.training_runs(spark, data_dir)
    stored = spark.read.parquet(base)
    return stored.where(F.col("after_run") == stored.agg(F.max("after_run")).first()[0]).drop("after_run")


def append_run(spark: SparkSession, data_dir: str, run: DataFrame, run_id: int) -> None:
    """Writes the history after this run (earlier runs plus this one, five
    latest per dataset) as a new snapshot folder.  Columns that ``run`` lacks
    are null."""
    past = training_history(spark, data_dir)
    new = run.select(*[(F.col(f.name) if f.name in run.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in past.schema])
    kept = keep_recent_runs_of(past.unionByName(new), 5).select(*past.columns)
    base = work_path(spark, "training_history", dir_key(data_dir))
    kept.write.mode("overwrite").parquet(os.path.join(base, f"after_run={run_id}"))
