"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    It cuts the lineage, survives lost executors, and tells Spark the true
    size, so that later joins broadcast it only while it is small."""
    path = work_path(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(columns: list[str]) -> Column:
    """A row's ``columns`` as one column ``row``, so that they can have any
    names while others are joined to them."""
    return F.struct(*columns).alias("row")


def unpacked(columns: list[str], **new: Column) -> list[Column]:
    """The columns of ``row`` again, with ``new`` in place of some or after them."""
    old = [new.pop(c, F.col("row").getField(c)).alias(c) for c in columns]
    return old + [value.alias(name) for name, value in new.items()]


def join_keys(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each key and the
    number of ``rows`` with that key in ``times``.  Both are saved tables.

    Fewer than a thousand keys can have more than a thousandth of the rows
    each.  They are broadcast, so that their rows do not meet in one task."""
    common = F.col("times") * 1000 > rows.count()
    hot = table.where(common).drop("times")
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return (rows.join(F.broadcast(hot), keys)
            .unionByName(rest.join(table.where(~common).drop("times"), keys)))


def broadcast_if_small(table: DataFrame, rows: int = 300_000, size: int = 64 << 20) -> DataFrame:
    """A saved table, marked for broadcast if it has at most ``rows`` rows and,
    written as text, ``size`` bytes.

    It keeps long texts on the other side of a join from being shuffled for a
    few matches.  A larger table is joined as Spark sees fit."""
    if table.count() > rows:
        return table
    held = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).cast("long")).first()[0] or 0
    return F.broadcast(table) if held <= size else table
