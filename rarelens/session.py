"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
#: Spark's setting to remove the shuffle files of a query when it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of the enclosing ``scratch`` block.
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(master: str = "local[*]", app: str = "rarelens",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings this library assumes.

    AQE is on so shuffle partitions are coalesced and skewed joins split at
    run time; the session time zone is UTC; the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and job outputs.

    It is the cluster's ``spark.checkpoint.dir``; a job that needs to cut
    lineage or keep a table between runs writes below it.  Raises when the
    session names no such folder.
    """
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{WORK_DIR_CONF} is not set; configure a shared folder for "
            "checkpoints and saved models")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared work folder."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return os.path.join(work_dir(spark), *parts)


def dir_key(data_dir: str) -> str:
    """A folder name for what jobs keep about the tables in ``data_dir``: its
    last part, with a hash of the whole path, so that equally named folders
    share nothing."""
    path = data_dir.rstrip("/")
    return f"{os.path.basename(path) or 'data'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, in any store that Spark writes to;
    none if it does not exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not path_exists(spark, path):
        return []
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Frees the disk that the queries inside the block take.

    What ``materialize`` saves is removed at the end of the block, and shuffle
    files at the end of each query.  So nothing that is read later may depend on
    tables saved inside."""
    path = work_path(spark, "scratch", uuid.uuid4().hex)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    outer = _scratch.set(path)
    try:
        yield
    finally:
        _scratch.reset(outer)
        spark.conf.unset(_SHUFFLE_CLEANUP) if before is None else spark.conf.set(_SHUFFLE_CLEANUP, before)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df):
    """Cuts the lineage of ``df`` with a reliable checkpoint in the shared
    work folder.

    Used at the boundaries of multi-stage operators (neighbour searches,
    samplers): later stages start from the saved rows instead of re-planning
    and recomputing the whole history, and a lost executor costs only the
    work since the last checkpoint.  Inside a ``scratch`` block the rows are
    saved as a table that lasts until its end."""
    if folder := _scratch.get():
        path = os.path.join(folder, uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
