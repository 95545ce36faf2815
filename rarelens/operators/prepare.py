"""Scaling, exact stratified splitting, cross-validation folds, class
weights and fixed-size sampling.

Randomness comes from ``uniform(seed, salt, txn_id)``: a hash of the row's
id, so the same seed and input give the same split on any cluster layout
and after any task retry.  Ranking within a class uses ``ordered_scan``
with equal-width ranges of the hash draw, so the majority class (99% of
rows) is ranked by many tasks instead of one.  Class quotas are computed
in exact integer arithmetic on the tiny per-class count table.  A split needs
no ranks: the last row of each quota is looked up, and every row is compared
with that one where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import ID, LABEL, clean, uniform
from rarelens.functions.ordered import ordered_scan

ROWS_PER_RANGE = 2_000_000
# Ranges of the draw whose rows are counted to find the last row of a quota.
DRAW_RANGES = 4096


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population std of each column over its non-null,
    non-NaN values (``<c>__mean``, ``<c>__std``)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(clean(c)).alias(f"{c}__mean"),
                 F.stddev_pop(clean(c)).alias(f"{c}__std")]
    return df.agg(*aggs)


def apply_scaling(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / std with statistics from a one-row ``stats`` table; a zero
    std divides by 1.  Null stays null.  The one-row table is broadcast."""
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        std = F.col(f"{c}__std")
        denom = F.when((std == 0) | std.isNull(), F.lit(1.0)).otherwise(std)
        out[c] = (F.col(c) - F.col(f"{c}__mean")) / denom
    joined = joined.withColumns(out)
    return joined.drop(*[f"{c}__{s}" for c in cols for s in ("mean", "std")])


def standardize(df: DataFrame, cols: Sequence[str] = ("Amount", "Time")) -> DataFrame:
    """Standardise ``cols`` with statistics of the whole table
    (population std, a constant column keeps only its centring)."""
    return apply_scaling(df, scaling_stats(df, cols), cols)


def scale_from_train(fit_rows: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale ``other`` with statistics fitted on ``fit_rows`` only."""
    return apply_scaling(other, scaling_stats(fit_rows, cols), cols)


def _ranges_for(n_rows_hint: int | None) -> int:
    if not n_rows_hint:
        return 256
    return int(min(1 << 16, max(16, -(-n_rows_hint // ROWS_PER_RANGE))))


def rank_within_class(df: DataFrame, seed: int, salt: str, label: str = LABEL,
                      id_col: str = ID, n_rows_hint: int | None = None) -> DataFrame:
    """Adds ``u`` (the seeded draw) and ``rank`` (1-based position of the row
    within its class when ordered by ``u``, then id)."""
    with_u = df.withColumn("u", uniform(seed, salt, id_col)).withColumn("_one", F.lit(1))
    ranked = ordered_scan(with_u.withColumnRenamed("_one", "one"), [label], "u",
                          sums=["one"], descending=False,
                          buckets=_ranges_for(n_rows_hint), tiebreak=[id_col],
                          uniform_key=True, rows_hint=n_rows_hint)
    return ranked.withColumnRenamed("cum_one", "rank").drop("one")


def class_quotas(df: DataFrame, size: float, label: str = LABEL) -> DataFrame:
    """Per class: n_c and its quota of a part of ceil(size x n) rows (or of
    ``size`` rows when ``size`` >= 1), shared by largest remainder with ties
    to the smaller class value.  Exact integer arithmetic."""
    return _quotas(df.groupBy(label).agg(F.count("*").alias("n_c")), size, label)


def _quotas(counts: DataFrame, size: float, label: str) -> DataFrame:
    """``class_quotas`` from the rows of each class (``n_c``)."""
    whole = Window.partitionBy()
    n = F.sum("n_c").over(whole)
    part = F.lit(int(size)).cast("long") if size >= 1 else F.ceil(n * F.lit(float(size))).cast("long")
    dec = "decimal(38,0)"
    prod = F.col("n_c").cast(dec) * F.col("_part").cast(dec)
    q = counts.withColumn("_n", n).withColumn("_part", part)
    q = (q.withColumn("_base", F.floor(prod / F.col("_n").cast(dec)).cast("long"))
          .withColumn("_rem", (prod - F.col("_base").cast(dec) * F.col("_n").cast(dec))))
    q = q.withColumn("_missing", F.col("_part") - F.sum("_base").over(whole))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    q = q.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + F.when(F.col("_pos") <= F.col("_missing"), 1).otherwise(0)
    return q.select(label, "n_c", quota.cast("long").alias("quota"))


def first_drawn(df: DataFrame, quotas: Callable[[DataFrame], DataFrame], seed: int, salt: str, label: str = LABEL,
                id_col: str = ID, n_rows_hint: int | None = None) -> DataFrame:
    """Adds ``drawn``: whether a row is among the first ``quota`` of its class
    when ordered by the seeded draw, then id.

    ``quotas`` makes the table (label, quota) from the rows of each class
    (label, n_c).  Only labels and draws are looked at to find the last row of
    each quota, so the rows themselves are neither moved nor sorted.  Where copies
    of one id lie on both sides of a quota's end, rows are ranked instead."""
    spark = df.sparkSession
    cls_type = f"`{label}` {df.schema[label].dataType.simpleString()}"
    draws = df.select(label, uniform(seed, salt, id_col).alias("u"), F.col(id_col).alias("id"))
    draws = draws.withColumn("range", F.floor(F.col("u") * DRAW_RANGES).cast("int"))
    counts = sorted(draws.groupBy("range", label).count().collect(), key=lambda r: r["range"])
    sizes: dict = {}
    for _, cls, n in counts:
        sizes[cls] = sizes.get(cls, 0) + n
    table = spark.createDataFrame(list(sizes.items()), f"{cls_type}, n_c long").coalesce(1)
    quota = {r[label]: r["quota"] for r in quotas(table).collect() if r[label] is not None}
    holding, before = [], dict.fromkeys(quota, 0)
    for at, cls, n in counts:
        if cls in quota:
            if before[cls] < quota[cls] <= before[cls] + n:
                holding.append((cls, at, quota[cls] - before[cls]))
            before[cls] += n
    order = Window.partitionBy(label).orderBy("u", "id")
    point = F.struct("u", "id")
    places = spark.createDataFrame(holding, f"{cls_type}, range int, place long")
    ends = (draws.join(F.broadcast(places), [label, "range"])
            .select(label, "place", point.alias("last"), F.row_number().over(order).alias("pos"),
                    point.eqNullSafe(F.lead(point).over(order)).alias("copied"))
            .where("pos = place").select(label, "last", "copied"))
    last = {r[label]: r for r in ends.collect()} if holding else {}
    if any(r["copied"] for r in last.values()):
        wanted = spark.createDataFrame(list(quota.items()), f"{cls_type}, quota long")
        ranked = rank_within_class(df, seed, salt, label, id_col, n_rows_hint or sum(sizes.values()))
        return (ranked.join(F.broadcast(wanted), label)
                .withColumn("drawn", F.col("rank") <= F.col("quota")).drop("u", "rank", "quota"))
    limits = spark.createDataFrame([(cls, n >= sizes[cls], last[cls]["last"] if cls in last else None)
                                    for cls, n in quota.items()],
                                   f"{cls_type}, _all boolean, _last {ends.schema['last'].dataType.simpleString()}")
    here = F.struct(uniform(seed, salt, id_col).alias("u"), F.col(id_col).alias("id"))
    return (df.join(F.broadcast(limits), label)
            .withColumn("drawn", F.col("_all") | F.coalesce(here <= F.col("_last"), F.lit(False))).drop("_all", "_last"))


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label: str = LABEL, id_col: str = ID, part: str = "test",
                     rest: str = "train", salt: str = "split", split_col: str = "split",
                     n_rows_hint: int | None = None) -> DataFrame:
    """Adds ``split_col``: ``part`` for exactly ceil(test_size x n) rows shared
    between classes by largest remainder, ``rest`` for the others."""
    drawn = first_drawn(df, lambda sizes: _quotas(sizes, test_size, label), seed, salt, label, id_col, n_rows_hint)
    return drawn.withColumn(split_col, F.when(F.col("drawn"), F.lit(part)).otherwise(F.lit(rest))).drop("drawn")


def train_val_test_split(df: DataFrame, test_size: float = 0.2, val_size: float = 0.25,
                         seed: int = 42, label: str = LABEL, id_col: str = ID,
                         n_rows_hint: int | None = None) -> DataFrame:
    """Stratified test part, then a stratified validation part of the rest:
    60/20/20 with the defaults.  Adds ``split``."""
    first = stratified_split(df, test_size, seed, label, id_col, "test", "train",
                             salt="split", n_rows_hint=n_rows_hint)
    test = first.filter(F.col("split") == "test")
    remaining = first.filter(F.col("split") == "train").drop("split")
    second = stratified_split(remaining, val_size, seed, label, id_col, "validation",
                              "train", salt="validation", n_rows_hint=n_rows_hint)
    return second.unionByName(test)


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL,
                     id_col: str = ID, n_rows_hint: int | None = None) -> DataFrame:
    """Adds ``fold`` in 0..k-1.  Rows are laid out class after class in the
    order of their seeded draw and dealt round-robin, so fold counts differ
    by at most one within each class and overall."""
    counts = df.groupBy(label).agg(F.count("*").alias("n_c"))
    before = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, F.coalesce(F.sum("n_c").over(before), F.lit(0))
                            .alias("_offset"))
    if n_rows_hint is None:
        n_rows_hint = df.count()
    ranked = rank_within_class(df, seed, "fold", label, id_col, n_rows_hint)
    joined = ranked.join(F.broadcast(offsets), label)
    fold = F.pmod(F.col("_offset") + F.col("rank") - 1, F.lit(k)).cast("int")
    return joined.withColumn("fold", fold).drop("u", "rank", "_offset")


def balanced_weights(df: DataFrame, label: str = LABEL, weight_col: str = "weight") -> DataFrame:
    """Adds ``weight`` = n / (K x n_c) (K classes present), so every class has
    the same total weight."""
    counts = df.groupBy(label).agg(F.count("*").alias("_n_c"))
    whole = Window.partitionBy()
    counts = counts.select(label, (F.sum("_n_c").over(whole)
                                   / (F.count("*").over(whole) * F.col("_n_c")))
                           .alias(weight_col))
    return df.join(F.broadcast(counts), label)


def reference_sample(df: DataFrame, n: int = 1000, seed: int = 42, id_col: str = ID) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement:
    the n rows with the smallest seeded draw.  Each task keeps only its own
    n best rows before the merge, so memory is bounded by n."""
    u = uniform(seed, "sample", id_col)
    return df.orderBy(u, F.col(id_col)).limit(n)
