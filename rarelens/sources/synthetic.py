"""A seeded synthetic transaction table of any size, for trials and tests.

28 standard-normal features, ``Time`` uniform over two days (172,792 s)
and sorted, ``Amount`` exponential with mean 88.35 clipped to 25,691.16.
A 0.17% mask marks the rare rows: V1-V5 get extra N(0, 0.5) noise and
Amount is multiplied by U(1.5, 3).  By default the label is the mask
(``independent_label`` draws it separately with the same rate, which
leaves it without signal).  Every value is a hash-derived draw of the row
number, so the table is the same on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import V_FEATURES, uniform

TIME_SPAN = 172792.0
AMOUNT_MEAN = 88.35
AMOUNT_MAX = 25691.16
RARE_RATE = 0.00172


def _normal(seed: int, salt: str) -> Column:
    # Box-Muller on two independent uniforms.
    u1 = F.greatest(uniform(seed, salt + ":a", "id"), F.lit(1e-300))
    u2 = uniform(seed, salt + ":b", "id")
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def generate_transactions(spark: SparkSession, n: int = 10000, seed: int = 42,
                          independent_label: bool = False) -> DataFrame:
    """``n`` synthetic labelled transactions (txn_id, Time, V1-V28, Amount, Class)."""
    base = spark.range(n)
    rare = uniform(seed, "rare", "id") < RARE_RATE
    cols = {v: _normal(seed, v) + F.when(rare & F.lit(i < 5), 0.5 * _normal(seed, v + ":noise"))
            .otherwise(0.0) for i, v in enumerate(V_FEATURES)}
    amount = F.least(-AMOUNT_MEAN * F.log(1 - uniform(seed, "amount", "id")), F.lit(AMOUNT_MAX))
    amount = F.when(rare, amount * (1.5 + 1.5 * uniform(seed, "boost", "id"))).otherwise(amount)
    label = (uniform(seed, "label", "id") < RARE_RATE) if independent_label else rare
    df = base.select(F.col("id").alias("txn_id"),
                     (uniform(seed, "time", "id") * TIME_SPAN).alias("Time"),
                     *[c.alias(v) for v, c in cols.items()],
                     amount.alias("Amount"), label.cast("int").alias("Class"))
    return df.orderBy("Time")
