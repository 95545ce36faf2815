"""Writers for prepared tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_splits(train: DataFrame, test: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes features and label of the training and test parts as two
    tables, ``<path>/train`` and ``<path>/test`` (CSV with a header when
    ``fmt`` is 'csv')."""
    for name, part in (("train", train), ("test", test)):
        writer = part.write.mode("overwrite")
        target = os.path.join(path, name)
        if fmt == "csv":
            writer.option("header", True).csv(target)
        else:
            writer.format(fmt).save(target)
