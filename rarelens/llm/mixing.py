"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its share of the
mixture.  A document's number of copies is a Poisson draw with that mean: a
hash of the document, read as a uniform number, is looked up in the cumulative
distribution.  A large mean is drawn as a sum of smaller ones.  A rate of 0.3 keeps about 30 % of a source and a rate of 2.5
repeats it two or three times, without any pass to count or rank rows.  The
copies are then shuffled over the whole mixture.

Draws depend on the seed and the row alone, so a task that runs again gives the
same rows.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, packed, read_table, saved, unpacked


#: Largest mean that is drawn at once.
LARGEST_MEAN = 64.0


def uniform(seed: int, *key: Column | str) -> Column:
    """A number in [0, 1) from a hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(2**53))


def poisson_distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution, as far as twelve
    standard deviations above the mean (beyond it lies less than any uniform
    double can tell).  Log terms keep large means exact enough."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"),
                     F.array(F.exp(-mean)).alias("all"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.ln(mean) - F.ln(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"),
                        F.concat(acc["all"], F.array(total)).alias("all"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["all"])
                  ).otherwise(F.array(F.lit(1.0)))


def poisson_draw(below: Column, draws: Column, seed: int, key: Column) -> Column:
    """The sum of ``draws`` Poisson numbers with the cumulative distribution
    ``below``, each looked up by a hash of the key."""
    def one(u: Column) -> Column:
        return F.size(F.filter(below, lambda p: p <= u))

    return F.when(draws <= 1, one(uniform(seed, key))).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(draws, F.lit(1))), F.lit(0), lambda total, i: total + one(uniform(seed, key, i))))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, total: float | None = None,
                seed: int = 17, source: str = "source") -> DataFrame:
    """Copies of the rows of ``docs``, in random order, with ``copy`` (0, 1,
    ...), so that the sources' expected row counts stand in the proportion of
    ``weights`` and sum to ``total`` (by default, as many rows as ``docs``).

    Without weights all sources weigh the same.  A source that has no weight
    is left out; a weight whose source has no rows is spread over the others.
    A null source is a source of its own, which only equal weights include.
    Repeated rows get equal draws.  An empty table gives an empty mixture; a
    column named ``copy`` is replaced."""
    columns = [c for c in docs.columns if c != "copy"]
    counts = docs.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_rows"))
    if weights is None:
        shares = counts.withColumn("_weight", F.lit(1.0))
    else:
        listed = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "_source string, _weight double")
        shares = counts.join(listed, "_source")
    expected = F.lit(float(total)) if total is not None else F.sum("_rows")
    # Both totals are a single row.
    sums = (shares.agg(F.sum("_weight").alias("_weights"))
            .crossJoin(counts.agg(expected.alias("_total"))))
    # One row for each source.  Saved, so that its size is known and the
    # documents of a large source are not gathered to meet its rate.
    mean = F.col("_weight") / F.col("_weights") * F.col("_total") / F.col("_rows")
    rates = saved(shares.crossJoin(F.broadcast(sums))
                  .select("_source", mean.alias("_mean"), F.ceil(mean / LARGEST_MEAN).cast("int").alias("_draws"))
                  .select("_source", "_draws", poisson_distribution(F.col("_mean") / F.greatest("_draws", F.lit(1)))
                          .alias("_below")))
    key = F.xxhash64(*columns)
    copies_drawn = poisson_draw(F.col("_below"), F.col("_draws"), seed, F.col("_key"))
    drawn = (docs.select(packed(columns), key.alias("_key"))
             .join(broadcast_if_small(rates, 10_000), F.col("row").getField(source).eqNullSafe(F.col("_source")))
             .withColumn("_copies", copies_drawn))
    copies = (drawn.where("_copies > 0")
              .select("row", "_key", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "_key", "copy")
    return (copies.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions("_place").select(*unpacked(columns, copy=F.col("copy"))))


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as a training mixture in which all sources weigh the
    same."""
    return mix_sources(read_table(spark, data_dir, "documents"))
