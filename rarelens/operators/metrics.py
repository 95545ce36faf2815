"""Exact classification metrics, curves and threshold search.

Input is a scored table with a 0/1 label column and a score column.  Every
operator takes ``by``: the grouping columns (model, fold, day, ...), so one
pass evaluates many models or periods.

Curves and areas are exact.  They work on one row per distinct score (the
table of per-score class counts) and get their running totals from
``ordered_scan``, which splits each group into score ranges, so a model that
scored most rows is not handled by a single task.  A zero denominator gives
0 unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.columns import LABEL, safe_div
from rarelens.functions.ordered import ordered_scan
from rarelens.session import materialize

# Decision-threshold grid 0.1, 0.15, ..., 0.85, built in double arithmetic
# (the ninth value is 0.5000000000000001).
THRESHOLD_GRID = [0.1 + k * 0.05 for k in range(16)]
F1_EPSILON = 1e-8


def _pred(score: str, threshold: float | str | F.Column, inclusive: bool) -> F.Column:
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(threshold) \
        if not isinstance(threshold, F.Column) else threshold
    return (F.col(score) >= t) if inclusive else (F.col(score) > t)


def confusion_counts(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                     score: str = "score", threshold: float | str | F.Column = 0.5,
                     inclusive: bool = False) -> DataFrame:
    """tn, fp, fn, tp per group; prediction is ``score > threshold``
    (``>=`` when ``inclusive``).  ``df`` is scored rows or a per-score count
    table."""
    cols = set(df.columns)
    if {"score", "pos", "neg"} <= cols and label not in cols:
        return confusion_from_counts(df, by, threshold, inclusive)
    pred = _pred(score, threshold, inclusive)
    y = F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count_if(~y & ~pred).cast("long").alias("tn"),
        F.count_if(~y & pred).cast("long").alias("fp"),
        F.count_if(y & ~pred).cast("long").alias("fn"),
        F.count_if(y & pred).cast("long").alias("tp"),
    )


def confusion_from_counts(counts: DataFrame, by: Sequence[str] = (),
                          threshold: float | str | F.Column = 0.5, inclusive: bool = False) -> DataFrame:
    """tn, fp, fn, tp per group from a per-score count table (by, score,
    pos, neg) instead of the scored rows."""
    pred = _pred("score", threshold, inclusive)
    return counts.groupBy(*by).agg(
        F.sum(F.when(~pred, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(pred, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(pred, F.col("pos")).otherwise(0)).cast("long").alias("tp"))


def rates_from_counts(df: DataFrame) -> DataFrame:
    """Adds n, accuracy, precision, recall, f1, specificity and error rates
    to a table with tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    return (df.withColumn("n", tn + fp + fn + tp)
            .withColumn("accuracy", safe_div(tp + tn, tn + fp + fn + tp))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))
            .withColumn("specificity", safe_div(tn, tn + fp))
            .withColumn("false_positive_rate", safe_div(fp, fp + tn))
            .withColumn("false_negative_rate", safe_div(fn, fn + tp)))


def binary_metrics(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                   score: str = "score", threshold: float | str | F.Column = 0.5,
                   inclusive: bool = False) -> DataFrame:
    """Accuracy, precision, recall, F1, specificity, false-positive and
    false-negative rates per group, with the confusion counts."""
    return rates_from_counts(confusion_counts(df, by, label, score, threshold, inclusive))


def classification_report(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                          score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and the
    macro and weighted averages, per group (one row per group and label)."""
    m = rates_from_counts(confusion_counts(df, by, label, score, threshold))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    # Class 0 treated as the positive class swaps the roles of the counts.
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    f0 = safe_div(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, tp + fn
    p1, r1, f1 = F.col("precision"), F.col("recall"), F.col("f1")
    n = F.col("n")

    def row(lbl, p, r, f, s):
        return F.struct(F.lit(lbl).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), F.col("accuracy"), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", safe_div(p0 * s0 + p1 * s1, n), safe_div(r0 * s0 + r1 * s1, n),
            safe_div(f0 * s0 + f1 * s1, n), n),
    )
    return m.select(*by, F.inline(rows))


def score_counts(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                 score: str = "score") -> DataFrame:
    """One row per group and distinct score: pos and neg row counts.

    Null scores are left out after counting: a filter on the rows would have a
    model compute every score twice."""
    y = F.col(label) == 1
    return (df.groupBy(*by, F.col(score).alias("score"))
            .agg(F.count_if(y).cast("long").alias("pos"),
                 F.count_if(~y).cast("long").alias("neg"), F.count(score).alias("scored"))
            .filter("scored > 0").drop("scored"))


def summarize(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
              score: str = "score") -> DataFrame:
    """The per-score count table of ``df``, saved once (checkpoint) so every
    metric derived from it reads the raw rows a single time."""
    return materialize(score_counts(df, by, label, score))


def _class_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                   F.count("*").alias("D"))


def cumulative_counts(counts: DataFrame, by: Sequence[str] = (), leads: bool = False) -> DataFrame:
    """Per group and distinct score (descending) of a per-score count table:
    tps and fps of the rule ``score >= t`` (columns ``cum_pos``,
    ``cum_neg``), the 1-based index of the score (``cum_one``) and the group
    totals P, N and D."""
    counts = counts.withColumn("one", F.lit(1))
    scanned = ordered_scan(counts, by, "score", sums=["pos", "neg", "one"],
                           leads=["pos", "neg"] if leads else (), descending=True,
                           rows_hint=counts.count())
    return scanned.join(_class_totals(counts, by), list(by)) if by else \
        scanned.crossJoin(_class_totals(counts, by))


def as_counts(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
              score: str = "score") -> DataFrame:
    """``df`` itself when it already is a per-score count table (score, pos,
    neg), else its summary (``summarize``)."""
    cols = set(df.columns)
    if {"score", "pos", "neg"} <= cols and label not in cols:
        return df
    return summarize(df, by, label, score)


def roc_auc(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
            score: str = "score") -> DataFrame:
    """Exact ROC AUC per group with tied scores counted one half; null when a
    class is absent.  Columns: by, positives, negatives, roc_auc.
    ``df`` is scored rows or their per-score count table."""
    cum = cumulative_counts(as_counts(df, by, label, score), by)
    return (cum.groupBy(*by)
            .agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                 F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2)).alias("_u"))
            .select(*by, "positives", "negatives",
                    F.try_divide(F.col("_u"), F.col("positives") * F.col("negatives"))
                    .alias("roc_auc")))


def auc_difference(df: DataFrame, first: str, second: str, label: str = LABEL) -> DataFrame:
    """Whether two scores of the same rows differ in ROC AUC (DeLong's test).

    A positive row's placement under a score is the share of negatives below
    it, a negative row's the share of positives above it, ties counting half.
    The AUC is the mean placement, and the spread of the placement differences
    gives the standard error.  One row: positives, negatives, first_auc,
    second_auc, delta_auc, std_error (null with fewer than two rows of a
    class) and z (null without a standard error above 0).

    Rows are first counted by their pair of scores.  Placements are kept as
    whole numbers (twice the count of rows), so equal ones compare equal."""
    y = F.col(label) == 1
    pairs = materialize(df.groupBy(F.col(first).alias("a"), F.col(second).alias("b")).agg(
        F.count_if(y).cast("long").alias("pos"), F.count_if(~y).cast("long").alias("neg")))
    scores = pairs.select("pos", "neg", F.inline(F.array(
        F.struct(F.lit("a").alias("which"), F.col("a").alias("score")),
        F.struct(F.lit("b").alias("which"), F.col("b").alias("score")))))
    counts = materialize(scores.groupBy("which", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    places = materialize(cumulative_counts(counts, ["which"]).select(
        "which", "score", (2 * (F.col("N") - F.col("cum_neg")) + F.col("neg")).alias("pos_at"),
        (2 * F.col("cum_pos") - F.col("pos")).alias("neg_at")))

    def side(which: str) -> DataFrame:
        return places.where(F.col("which") == which).select(
            F.col("score").alias(which), F.col("pos_at").alias(f"pos_{which}"), F.col("neg_at").alias(f"neg_{which}"))

    placed = pairs.join(side("a"), "a").join(side("b"), "b").withColumns(
        {"pos_d": F.col("pos_b") - F.col("pos_a"), "neg_d": F.col("neg_b") - F.col("neg_a")})
    placed = materialize(placed)

    def total(rows: str, value: str) -> F.Column:
        return F.sum(F.col(rows).cast("decimal(19,0)") * F.col(value).cast("decimal(18,0)")).cast("double")

    p, n = F.col("positives"), F.col("negatives")
    sums = placed.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        total("pos", "pos_a").alias("_a"), total("pos", "pos_b").alias("_b"),
        total("pos", "pos_d").alias("_pos"), total("neg", "neg_d").alias("_neg"))
    means = sums.select("*", F.try_divide("_pos", p).alias("_pos_mean"), F.try_divide("_neg", n).alias("_neg_mean"))

    def variance(rows: str, value: str, mean: str) -> F.Column:
        held = F.when(F.col(rows) > 0, F.col(value))
        squares = F.sum(F.col(rows) * F.pow(F.col(value) - F.col(mean), 2))
        return F.when(F.min(held) == F.max(held), F.lit(0.0)).otherwise(F.try_divide(squares, F.sum(rows) - 1))

    spread = placed.crossJoin(F.broadcast(means.select("_pos_mean", "_neg_mean"))).agg(
        variance("pos", "pos_d", "_pos_mean").alias("_pos_var"), variance("neg", "neg_d", "_neg_mean").alias("_neg_var"))
    error = F.when((p > 1) & (n > 1), F.sqrt(F.col("_pos_var") / (4 * n * n) / p + F.col("_neg_var") / (4 * p * p) / n))
    return (means.crossJoin(F.broadcast(spread)).select(
        "positives", "negatives", F.try_divide("_a", 2.0 * p * n).alias("first_auc"),
        F.try_divide("_b", 2.0 * p * n).alias("second_auc"), F.try_divide("_pos", 2.0 * p * n).alias("delta_auc"),
        error.alias("std_error")).withColumn("z", F.try_divide("delta_auc", "std_error")))


def roc_curve(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
              score: str = "score", drop_intermediate: bool = True) -> DataFrame:
    """Exact ROC curve per group with both classes present.

    One point per distinct score, descending, after a starting point at
    threshold +Infinity with fpr = tpr = 0.  With ``drop_intermediate`` an
    interior point is dropped when neither fps nor tps changes slope there.
    Columns: by, position, threshold, fpr, tpr.
    """
    cum = cumulative_counts(as_counts(df, by, label, score), by, leads=True).filter(
        (F.col("P") > 0) & (F.col("N") > 0))
    keep = ((F.col("cum_one") == 1) | F.col("next_pos").isNull()
            | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
    if drop_intermediate:
        cum = cum.filter(keep)
    pts = materialize(cum.select(*by, "score", "cum_pos", "cum_neg", "P", "N", F.lit(1).alias("one")))
    numbered = ordered_scan(pts, by, "score", sums=["one"], descending=True, rows_hint=pts.count())
    curve = numbered.select(
        *by, F.col("cum_one").cast("int").alias("position"),
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"))
    start = (pts.select(*by).distinct()
             .select(*by, F.lit(0).alias("position"),
                     F.lit(float("inf")).alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return curve.unionByName(start)


def pr_points(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
              score: str = "score") -> DataFrame:
    """Per group with positives, one row per distinct score with precision and
    recall of ``score >= t``, and the precision at the next higher score
    (``prev_precision``, 1 above the highest)."""
    cum = cumulative_counts(as_counts(df, by, label, score), by).filter(F.col("P") > 0)
    tp, rows = F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")
    prev_tp, prev_rows = tp - F.col("pos"), rows - F.col("pos") - F.col("neg")
    return cum.select(
        *by, "score", "pos", "neg", "cum_pos", "cum_neg", "cum_one", "P", "N", "D",
        (tp / rows).alias("precision"),
        (tp / F.col("P")).alias("recall"),
        F.coalesce(F.try_divide(prev_tp.cast("double"), prev_rows), F.lit(1.0))
        .alias("prev_precision"))


def pr_curve(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
             score: str = "score") -> DataFrame:
    """Exact precision-recall curve per group with positives: one point per
    distinct score, position 0 at the lowest score, then the added point
    (threshold null, recall 0, precision 1) last."""
    pts = pr_points(df, by, label, score)
    curve = pts.select(*by, (F.col("D") - F.col("cum_one")).cast("int").alias("position"),
                       F.col("score").alias("threshold"), "precision", "recall")
    end = (pts.groupBy(*by).agg(F.first("D").alias("D"))
           .select(*by, F.col("D").cast("int").alias("position"),
                   F.lit(None).cast("double").alias("threshold"),
                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")))
    return curve.unionByName(end)


def average_precision(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                      score: str = "score") -> DataFrame:
    """Step-wise average precision per group with positives:
    sum over distinct scores of (recall added) x precision."""
    pts = pr_points(df, by, label, score)
    return pts.groupBy(*by).agg(
        (F.sum(F.col("pos") * F.col("precision")) / F.first("P")).alias("average_precision"))


def pr_auc_trapezoid(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                     score: str = "score") -> DataFrame:
    """Trapezoid area under the precision-recall curve (added point
    included); a different figure from average precision."""
    pts = pr_points(df, by, label, score)
    seg = (F.col("pos") / F.col("P")) * (F.col("precision") + F.col("prev_precision")) / 2
    return pts.groupBy(*by).agg(F.sum(seg).alias("pr_auc"))


def best_threshold_curve(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                         score: str = "score") -> DataFrame:
    """The distinct score maximising 2PR / (P + R + 1e-8) for ``score >= t``;
    the lowest such score on ties."""
    pts = pr_points(df, by, label, score)
    f1 = 2 * F.col("precision") * F.col("recall") / (
        F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))
    best = F.max(F.struct(f1.alias("f1"), (-F.col("score")).alias("neg_t"),
                          F.col("precision"), F.col("recall"))).alias("b")
    return pts.groupBy(*by).agg(best).select(
        *by, (-F.col("b.neg_t")).alias("best_threshold"), F.col("b.f1").alias("f1"),
        F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"))


def best_threshold_grid(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                        score: str = "score", grid: Sequence[float] = THRESHOLD_GRID,
                        default: float = 0.5) -> DataFrame:
    """The grid threshold with the best F1 of ``score >= t``; the lowest on
    ties, and ``default`` when every F1 is 0.

    Each distinct score is mapped to the number of grid values at or below
    it, so the counts behind every threshold come from one small aggregate.
    """
    grid = list(grid)
    counts = as_counts(df, by, label, score)
    arr = F.array(*[F.lit(float(t)) for t in grid])
    level = F.size(F.filter(arr, lambda t: t <= F.col("score")))
    per_level = (counts.groupBy(*by, level.alias("lvl"))
                 .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    ks = df.sparkSession.createDataFrame([(k, float(t)) for k, t in enumerate(grid)],
                                         "k int, t double")
    totals = per_level.groupBy(*by).agg(F.sum("pos").alias("P"))
    # tp and fp of t_k: rows whose level exceeds k.  The grid table has 16
    # rows, so it is broadcast.
    at_k = (per_level.crossJoin(F.broadcast(ks)).filter(F.col("lvl") > F.col("k"))
            .groupBy(*by, "k", "t").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp")))
    f1_rows = (totals.crossJoin(F.broadcast(ks))
               .join(at_k, [*by, "k", "t"], "left")
               .select(*by, "t", F.coalesce("tp", F.lit(0)).alias("tp"),
                       F.coalesce("fp", F.lit(0)).alias("fp"), "P"))
    f1 = safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + (F.col("P") - F.col("tp")))
    best = F.max(F.struct(f1.alias("f1"), (-F.col("t")).alias("neg_t"))).alias("b")
    out = f1_rows.groupBy(*by).agg(best)
    return out.select(
        *by,
        F.when(F.col("b.f1") > 0, -F.col("b.neg_t")).otherwise(F.lit(default))
        .alias("best_threshold"),
        F.col("b.f1").alias("best_f1"))


def histogram_bins(df: DataFrame, by: Sequence[str], value: str, bins: int,
                   constant_bin: str = "formula", weight: str | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per group over the group's own
    [min, max]; the last bin includes max and empty bins are kept.

    A constant group uses the range [v - 0.5, v + 0.5]; ``constant_bin``
    'formula' places its values by the usual formula (the middle bin),
    'first' puts them in bin 0.
    Columns: by, bin, lo, hi, count, n (values in the group).
    With ``weight`` each row stands for that many values (a count table).
    ``by`` stands for few groups, whose ranges are broadcast.
    """
    v = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    w = F.col(weight) if weight else F.lit(1)
    if weight:
        v = v.filter(F.col(weight) > 0)
    rng = v.groupBy(*by).agg(F.min(value).alias("_min"), F.max(value).alias("_max"),
                             F.sum(w).alias("n"))
    const = F.col("_min") == F.col("_max")
    rng = (rng.withColumn("_lo", F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")))
              .withColumn("_hi", F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")))
              .withColumn("_const", const))
    width = (F.col("_hi") - F.col("_lo")) / bins
    raw = F.floor((F.col(value) - F.col("_lo")) / width)
    if constant_bin == "first":
        raw = F.when(F.col("_const"), F.lit(0)).otherwise(raw)
    b = F.least(raw, F.lit(bins - 1)).cast("int")
    small = F.broadcast(rng.select(*by, "_lo", "_hi", "_const"))
    counted = v.join(small, list(by)) if by else v.crossJoin(small)
    counted = counted.groupBy(*by, b.alias("bin")).agg(F.sum(w).alias("count"))
    grid = rng.select(*by, "_lo", "_hi", "n",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counted, [*by, "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    return out.select(*by, "bin", (F.col("_lo") + F.col("bin") * w).alias("lo"),
                      (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.col("n").cast("long").alias("n"))


def density_histogram(df: DataFrame, by: Sequence[str], value: str, bins: int,
                      constant_bin: str = "formula", weight: str | None = None) -> DataFrame:
    """``histogram_bins`` plus density = count / (n x width)."""
    h = histogram_bins(df, by, value, bins, constant_bin, weight)
    return h.withColumn("density", F.col("count") / (F.col("n") * (F.col("hi") - F.col("lo"))))


def sketched_roc_auc(df: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                     score: str = "score", size: int = 8192, points: int = 2000) -> DataFrame:
    """ROC AUC from one quantile sketch per group and class.

    Sketches are merged, so memory and shuffle are bounded whatever the row
    count.  Each class is then stood for by ``points`` evenly spaced quantiles,
    whose area is exact.  Sketches bound errors in rank, not in score, so scores
    may be as skewed as they like: with this ``size`` a rank is off by less than
    a thousandth, and the area by less than two."""
    found = (df.filter(F.col(score).isNotNull()).groupBy(*by, (F.col(label) == 1).alias("_fraud"))
             .agg(F.count("*").alias("_n"), F.kll_sketch_agg_double(F.col(score).cast("double"), size).alias("_sketch")))
    ranks = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    found = materialize(found.select(*by, "_fraud", "_n", F.kll_sketch_get_quantile_double("_sketch", ranks).alias("_at")))
    fraud = F.col("_fraud")
    sizes = found.groupBy(*by).agg(F.coalesce(F.sum(F.when(fraud, F.col("_n"))), F.lit(0)).alias("positives"),
                                   F.coalesce(F.sum(F.when(~fraud, F.col("_n"))), F.lit(0)).alias("negatives"))
    area = roc_auc(found.select(*by, fraud.cast("int").alias(label), F.explode("_at").alias("score")), by, label)
    area = area.select(*by, "roc_auc")
    return sizes.join(area, list(by)) if by else sizes.crossJoin(area)
