"""Exact quantiles by counting.

A first pass counts the values of each power of two, which tells between which
two values each wanted rank lies.  Every further pass cuts these narrow ranges
into thousands of equal parts and counts again, reading only the values inside
them.  A rank is found as soon as its range holds one value, however often that
value is repeated.  Nothing is sorted.  The ends of the first ranges differ by a factor
of about two, so that six passes are enough for any doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.session import materialize

#: Parts of a range in one pass: the most counters that a task keeps for a rank.
PARTS = 8192


def _magnitude(x: Column) -> Column:
    """A number that never falls as ``x`` grows: the sign and power of two."""
    size = F.abs(x)
    # The smallest double is 2**-1074.
    power = F.when(size == float("inf"), F.lit(3000)).otherwise(F.floor(F.log2(size)) + 1100)
    return F.when(x == 0, F.lit(0)).otherwise(F.signum(x).cast("long") * power)


def exact_quantiles(long_df: DataFrame, by: Sequence[str], probs: Sequence[float],
                    value: str = "value") -> DataFrame:
    """Exact quantiles by linear interpolation at position p(n-1) (0-based)
    of the sorted values of each group.

    ``by`` stands for few groups, such as features and classes: the ranges of
    each are broadcast, and the values stay where they are.  The input is read
    once for each pass, so save it first if it is costly to compute.  Null and
    NaN values must be left out.  Columns: by, p, n, value.
    """
    by = list(by)
    values = long_df.select(*by, F.col(value).cast("double").alias("_x"))

    def counted(rows: DataFrame, within: Sequence[str]) -> DataFrame:
        # _before: how many values of the same range lie in smaller parts.
        counts = rows.groupBy(*within, "_part").agg(F.count("*").alias("_c"), F.min("_x").alias("_lo"),
                                                    F.max("_x").alias("_hi"))
        smaller = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("_before", F.coalesce(F.sum("_c").over(smaller), F.lit(0)))

    here = (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_c"))
    rank = [*by, "p", "n", "_upper", (F.col("_rank") - F.col("_before")).alias("_rank"), "_lo", "_hi"]
    sides = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(upper).alias("_upper"))
                      for p in probs for upper in (False, True)])
    position = F.floor(F.col("p") * (F.col("n") - 1))
    wanted = F.least(position + F.col("_upper").cast("long"), F.col("n") - 1)
    ranks = materialize(counted(values.withColumn("_part", _magnitude(F.col("_x"))), by)
                        .withColumn("n", F.sum("_c").over(Window.partitionBy(*by)))
                        .select("*", F.inline(sides)).withColumn("_rank", wanted)
                        .where(here).select(*rank))
    found = ranks.where("_lo = _hi")
    while not (left := ranks.where("_lo < _hi")).isEmpty():
        ranges = left.select(*by, F.col("_lo").alias("_from"), F.col("_hi").alias("_to")).distinct()
        part = F.floor((F.col("_x") - F.col("_from")) / (F.col("_to") - F.col("_from")) * PARTS)
        inside = (values.join(F.broadcast(ranges), by).where("_x between _from and _to")
                  .withColumn("_part", part))
        left = left.withColumnsRenamed({"_lo": "_from", "_hi": "_to"})
        ranks = materialize(left.join(counted(inside, [*by, "_from", "_to"]), [*by, "_from", "_to"])
                            .where(here).select(*rank))
        found = found.unionByName(ranks.where("_lo = _hi"))

    ends = found.groupBy(*by, "p", "n").agg(F.max(F.when(~F.col("_upper"), F.col("_lo"))).alias("_low"),
                                            F.max(F.when(F.col("_upper"), F.col("_lo"))).alias("_high"))
    share = F.col("p") * (F.col("n") - 1) - position
    between = F.col("_low") + share * (F.col("_high") - F.col("_low"))
    return ends.select(*by, "p", "n", F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between).alias(value))
