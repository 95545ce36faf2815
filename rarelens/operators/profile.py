"""Data quality and profiling: missing cells, duplicates, summary
statistics, histograms, box plots and correlations.

Wide aggregates are computed in one pass (one ``agg`` with an expression per
column) and then turned long with ``unpivot``; per-feature work in long form
is aggregated partially in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import DATA_COLUMNS, FEATURES, LABEL, clean, missing
from rarelens.operators.quantiles import exact_quantiles


# ---------------------------------------------------------------- quality

def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name and non-null count (NaN counts
    as non-null), with the table's row count."""
    aggs = [F.count(F.col(c)).alias(c) for c in df.columns] + [F.count("*").alias("__rows")]
    wide = df.agg(*aggs)
    types = df.sparkSession.createDataFrame(
        [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(df.columns)],
        "column string, position int, data_type string")
    long = wide.unpivot(["__rows"], df.columns, "column", "non_null")
    return (long.join(F.broadcast(types), "column")
            .select("column", "position", "data_type", F.col("non_null").cast("long"),
                    F.col("__rows").cast("long").alias("rows")))


def missing_counts(df: DataFrame, total_name: str = "__total__") -> DataFrame:
    """Missing cells (null, or NaN in a double column) per column and in total."""
    wide = df.agg(*[F.count_if(missing(df, c)).cast("long").alias(c) for c in df.columns])
    long = wide.unpivot([], df.columns, "column", "missing")
    total = long.agg(F.sum("missing").cast("long").alias("missing")).select(
        F.lit(total_name).alias("column"), "missing")
    return long.unionByName(total)


def _normalised(df: DataFrame, cols: Sequence[str]) -> list[F.Column]:
    # Grouping treats null = null; NaN = NaN already holds for Spark grouping,
    # and -0.0 / 0.0 are normalised by the aggregate as well.
    return [F.col(c) for c in cols]


def duplicate_groups(df: DataFrame, cols: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """One row per distinct combination of ``cols`` with its row count.

    A combination repeated by a third of all rows is still cheap: each task
    pre-aggregates its rows before the shuffle."""
    return df.groupBy(*_normalised(df, cols)).agg(F.count("*").alias("_n"))


def duplicate_count(df: DataFrame, cols: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """rows, duplicate_rows (rows equal on ``cols`` to an earlier row) and
    duplicate_groups (combinations occurring more than once)."""
    g = duplicate_groups(df, cols)
    return g.agg(F.sum("_n").cast("long").alias("rows"),
                 F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows"),
                 F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_groups"))


def drop_duplicate_rows(df: DataFrame, order: Sequence[str],
                        cols: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Keeps the first row of each set equal on ``cols``, first by ``order``.

    A bounded ``min`` over a struct of the ordering keys and the row replaces
    a window, so a set of copies holding a third of the table is reduced
    inside each task before it is shuffled."""
    others = [c for c in df.columns if c not in cols]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in others]).alias("_row"))
    kept = df.groupBy(*_normalised(df, cols)).agg(F.min(packed).alias("_k"))
    return kept.select(*[F.col(f"_k._row.{c}").alias(c) if c in others else F.col(c)
                         for c in df.columns])


def quality_metrics(df: DataFrame, cols: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Missing cells, duplicate rows, negative amounts and negative times.

    Every count comes from the duplicate grouping: per-row predicates are
    summed per group with the group's size, so the table is read once."""
    miss = sum((missing(df, c).cast("long") for c in cols), F.lit(0))
    g = df.groupBy(*_normalised(df, cols)).agg(F.count("*").alias("_n"))
    per = g.select("_n", (miss * F.col("_n")).alias("_m"),
                   F.when(F.col("Amount") < 0, F.col("_n")).otherwise(0).alias("_neg"),
                   F.when(F.col("Time") < 0, F.col("_n")).otherwise(0).alias("_nt"))
    return per.agg(F.sum("_m").cast("long").alias("missing_values"),
                   F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows"),
                   F.sum("_neg").cast("long").alias("negative_amounts"),
                   F.sum("_nt").cast("long").alias("invalid_time_values"))


# ---------------------------------------------------------------- statistics

def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
            feature: str = "feature", value: str = "value") -> DataFrame:
    """Feature values in long form, NaN and null left out."""
    long = df.select(*keep, *[clean(c).alias(c) for c in cols]).unpivot(
        list(keep), list(cols), feature, value)
    return long.filter(F.col(value).isNotNull())


def describe_columns(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per feature."""
    long = to_long(df, cols)
    basic = long.groupBy("feature").agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(long, ["feature"], [0.25, 0.5, 0.75])
    wide = qs.groupBy("feature").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("feature", "q25", "q50", "q75")
    return basic.join(wide, "feature").select(
        "feature", F.col("count").cast("long"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max")


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and percentage per class; imbalance ratio n0 / n1 on every row."""
    c = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("count"))
    w = Window.partitionBy()
    n0 = F.max(F.when(F.col(label) == 0, F.col("count"))).over(w)
    n1 = F.max(F.when(F.col(label) == 1, F.col("count"))).over(w)
    return c.select(label, F.col("count").cast("long"),
                    (100.0 * F.col("count") / F.sum("count").over(w)).alias("pct"),
                    F.try_divide(n0.cast("double"), n1).alias("imbalance_ratio"))


def feature_histograms(df: DataFrame, bins_by_feature: dict[str, int]) -> DataFrame:
    """Equal-width histograms of each feature over its own range, empty bins
    kept; a constant feature fills bin 0 of [v - 0.5, v + 0.5].

    Features with different bin counts are binned in one pass over the
    long form."""
    from rarelens.operators.metrics import histogram_bins
    long = to_long(df, list(bins_by_feature))
    parts = None
    for nb in sorted(set(bins_by_feature.values())):
        feats = [f for f, b in bins_by_feature.items() if b == nb]
        h = histogram_bins(long.filter(F.col("feature").isin(feats)), ["feature"], "value",
                           nb, constant_bin="first")
        parts = h if parts is None else parts.unionByName(h)
    return parts.select("feature", "bin", "lo", "hi", "count")


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r and pairwise-complete row count for each (a, b), in one
    aggregate.  r is null with fewer than two complete rows or a constant
    side."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = clean(F.col(a).cast("double")), clean(F.col(b).cast("double"))
        both = ca.isNotNull() & cb.isNotNull()
        x, y = F.when(both, ca), F.when(both, cb)
        # Not corr(): it divides by zero where a side is constant.
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs += [r.alias(f"r{i}"), F.count_if(both).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                              F.col(f"r{i}").alias("r"), F.col(f"n{i}").cast("long").alias("n"))
                     for i, (a, b) in enumerate(pairs)])
    out = wide.select(F.inline(rows))
    return out.withColumn("r", F.when((F.col("n") >= 2) & ~F.isnan("r"), F.col("r")))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair (a, b) of ``cols``, a = b included,
    over the rows where both are present (neither null nor NaN).

    Each task reduces its rows to one block of pairwise sums with NumPy
    (values shifted by the column means, which keeps the sums well
    conditioned); Spark adds the blocks up, so the shuffle carries one row
    per pair per task whatever the row count.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    k = len(cols)
    means = df.agg(*[F.avg(clean(F.col(c).cast("double"))).alias(f"m{i}")
                     for i, c in enumerate(cols)])
    shift_cols = [F.coalesce(F.col(f"m{i}"), F.lit(0.0)) for i in range(k)]
    prepared = df.select(*[clean(F.col(c).cast("double")).alias(f"x{i}") for i, c in enumerate(cols)])
    prepared = prepared.crossJoin(F.broadcast(means.select(*[s.alias(f"m{i}")
                                                             for i, s in enumerate(shift_cols)])))
    a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")

    def block_sums(batches):
        n = sa = sb = sab = saa = sbb = None
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(k)]].to_numpy(dtype="float64")
            shift = pdf[[f"m{i}" for i in range(k)]].to_numpy(dtype="float64")[:1]
            present = ~np.isnan(x)
            m = present.astype("float64")
            z = np.where(present, x - shift, 0.0)
            parts = (m.T @ m, z.T @ m, m.T @ z, z.T @ z, (z * z).T @ m, m.T @ (z * z))
            if n is None:
                n, sa, sb, sab, saa, sbb = parts
            else:
                n, sa, sb, sab, saa, sbb = (u + v for u, v in zip((n, sa, sb, sab, saa, sbb), parts))
        if n is None:
            return
        yield pd.DataFrame({"ia": a_idx.ravel(), "ib": b_idx.ravel(), "n": n.ravel(),
                            "sa": sa.ravel(), "sb": sb.ravel(), "sab": sab.ravel(),
                            "saa": saa.ravel(), "sbb": sbb.ravel()})

    schema = "ia int, ib int, n double, sa double, sb double, sab double, saa double, sbb double"
    sums = prepared.mapInPandas(block_sums, schema).groupBy("ia", "ib").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "sab", "saa", "sbb")])
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    r = F.when((n >= 2) & (va > 0) & (vb > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, name string")
    out = (sums.join(F.broadcast(names.withColumnsRenamed({"i": "ia", "name": "a"})), "ia")
           .join(F.broadcast(names.withColumnsRenamed({"i": "ib", "name": "b"})), "ib"))
    return out.select("a", "b", r.alias("r"), n.cast("long").alias("n"))


def target_correlations(df: DataFrame, cols: Sequence[str] = FEATURES,
                        label: str = LABEL) -> DataFrame:
    """r of each feature with the label, with the feature's list position."""
    r = pearson_pairs(df, [(c, label) for c in cols]).select(F.col("a").alias("feature"), "r")
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "feature string, pos int")
    return r.join(F.broadcast(order), "feature")


def box_stats(df: DataFrame, cols: Sequence[str], label: str = LABEL) -> DataFrame:
    """Per feature and class: quartiles, whiskers at the furthest values
    within 1.5 IQR of the box, and the count of values beyond them."""
    long = to_long(df.filter(F.col(label).isNotNull()), cols, keep=[label])
    qs = exact_quantiles(long, ["feature", label], [0.25, 0.5, 0.75])
    q = (qs.groupBy("feature", label, "n").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
         .toDF("feature", label, "n", "q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    # One row for each feature and class.
    j = long.join(F.broadcast(q), ["feature", label])
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col("value") >= lo_fence) & (F.col("value") <= hi_fence)
    w = j.groupBy("feature", label, "q1", "median", "q3", "n").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"))
    j2 = long.join(F.broadcast(w), ["feature", label])
    out = j2.groupBy("feature", label, "q1", "median", "q3", "whisker_low", "whisker_high", "n").agg(
        F.count_if((F.col("value") < F.col("whisker_low"))
                   | (F.col("value") > F.col("whisker_high"))).cast("long").alias("outliers"))
    return out.select("feature", label, "q1", "median", "q3", "whisker_low", "whisker_high",
                      "outliers", F.col("n").cast("long"))
