"""Small frame helpers: feature selection, class filters, previews and
picking the best candidate of a results table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rarelens.functions.columns import ID, LABEL


def select_features(df: DataFrame, label: str = LABEL, cols: Sequence[str] | None = None,
                    exclude: Sequence[str] = (ID, "merchant_id")) -> DataFrame:
    """The feature columns: ``cols`` when given, else every numeric column
    except the label and bookkeeping ids."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, NumericType) and f.name != label and f.name not in exclude]
    return df.select(*cols)


def filter_class(df: DataFrame, value: int = 1, cols: Sequence[str] = ("Time", "Amount"),
                 label: str = LABEL) -> DataFrame:
    """Rows of one class with the chosen columns (e.g. the points of a
    time/amount scatter of fraud)."""
    return df.filter(F.col(label) == value).select(*cols)


def head_rows(df: DataFrame, n: int = 5, order: str = ID) -> DataFrame:
    """The first ``n`` rows by ``order``: a preview.  Each task keeps its own
    n best rows before the merge."""
    return df.orderBy(order).limit(n)


def best_candidate(results: DataFrame, metric: str = "auc", position: str = "position",
                   by: Sequence[str] = ()) -> DataFrame:
    """The best row of a results table per group (highest ``metric``; the
    first by ``position`` on ties; null metrics last)."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc_nulls_last(), F.col(position))
    return results.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
