"""Column-expression helpers shared by the operators.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

LABEL = "Class"
ID = "txn_id"
V_FEATURES = [f"V{i}" for i in range(1, 29)]
# Model input order: Time, V1..V28, Amount.
FEATURES = ["Time", *V_FEATURES, "Amount"]
# Columns whose values describe a transaction (identity and timing excluded).
DATA_COLUMNS = [*FEATURES, LABEL]

_TWO_POW_53 = float(2 ** 53)
_MICROS_PER_DAY = 86_400_000_000


def col_list(cols: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True when a cell is null, or NaN in a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_double(df, name) else c.isNull()


def clean(c: str | Column) -> Column:
    """A double column with NaN turned into null, so aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def safe_div(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den as a double; a zero or null denominator gives ``zero``."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if zero is None else F.coalesce(q, F.lit(zero))


def uniform(seed: int, salt: str, *key: str | Column) -> Column:
    """A seeded pseudo-random double in [0, 1) derived from the row's key.

    The draw depends only on (seed, salt, key), never on partitioning or task
    order, so re-executed tasks and reruns give the same value.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *col_list(key))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_POW_53)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for an ISO instant such as '2025-09-16T00:00:00Z'."""
    return F.lit(text).cast("timestamp")


def present(names: Sequence[str], df: DataFrame) -> list[str]:
    cols = set(df.columns)
    return [n for n in names if n in cols]
