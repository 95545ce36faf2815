"""Distributed ordered scans: running totals and next-row values per group.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one
task.  When one group holds most rows (one model scores nearly everything,
one class holds 99% of the rows) that task becomes the whole job.  The scan
here splits each group into value ranges first:

1. ``percentile_approx`` gives each group a bounded array of range edges.
2. Each row gets the index of its range; a value equal to an edge gets a range
   of its own, so a heavily repeated value never shares a range with others.
3. Per-range totals (a table of at most groups x 2*buckets rows) are turned
   into per-range offsets with a small window.
4. The running total inside a range is a window over ``(group, range)``,
   plus the range's offset.

The result is exact; only the work split depends on the approximate edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
# Inputs up to this many rows are scanned with one window per group: a task
# handles them easily, and the range split would only add jobs.
SMALL_SCAN_ROWS = 1_000_000


def count_below(edges: F.Column, x: F.Column, length: int) -> F.Column:
    """Number of elements of the ascending array ``edges`` (``length`` long)
    that are smaller than ``x``: a binary search of log2(length) compare
    steps instead of a scan of the whole array."""
    pos = F.lit(0)
    step = 1
    while step * 2 <= length:
        step *= 2
    while step >= 1:
        probe = F.get(edges, pos + (step - 1))
        pos = pos + F.when(probe < x, F.lit(step)).otherwise(F.lit(0))
        step //= 2
    return pos


def range_index(edges: str, x: str, length: int) -> F.Column:
    """Index of the value range of ``x`` between ascending ``edges``: values
    strictly between edges i-1 and i get 2i, a value equal to edge i gets
    2i + 1, so a heavily repeated value has a range of its own."""
    below = count_below(F.col(edges), F.col(x), length)
    on_edge = F.coalesce((F.get(F.col(edges), below) == F.col(x)).cast("int"), F.lit(0))
    return below * 2 + on_edge


def _range_index(order_col: str, length: int) -> F.Column:
    return range_index("_edges", order_col, length)


def _window_scan(df: DataFrame, by: Sequence[str], order_col: str, sums: Sequence[str],
                 leads: Sequence[str], descending: bool, tiebreak: Sequence[str]) -> DataFrame:
    keys = [order_col, *tiebreak]
    order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    w = Window.partitionBy(*by).orderBy(*order)
    frame = (w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if tiebreak
             else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select(*[c for c in df.columns if not c.startswith("_")],
                     *[F.sum(c).over(frame).alias(f"cum_{c}") for c in sums],
                     *[F.lead(c).over(w).alias(f"next_{c}") for c in leads])


def ordered_scan(df: DataFrame, by: Sequence[str], order_col: str,
                 sums: Sequence[str] = (), leads: Sequence[str] = (),
                 descending: bool = True,
                 buckets: int = DEFAULT_BUCKETS,
                 tiebreak: Sequence[str] = (),
                 uniform_key: bool = False,
                 rows_hint: int | None = None) -> DataFrame:
    """Adds ``cum_<s>`` for each column in ``sums`` and ``next_<c>`` for each
    column in ``leads``.

    ``cum_<s>``: the sum of ``s`` over rows of the same ``by`` group whose
    ``order_col`` comes at or before this row's in scan order (ties included).
    ``next_<c>``: ``c`` on the following row in scan order, null on the last
    row; meaningful when ``order_col`` is distinct within a group.
    Rows with a null ``order_col`` must be removed by the caller.

    ``tiebreak`` columns order rows that share ``order_col``; with them each
    row counts only the rows before it (a row number rather than a rank).
    ``uniform_key`` says ``order_col`` is spread evenly over [0, 1) (a seeded
    hash draw), so equal-width ranges replace the percentile pass.
    Column names starting with an underscore are reserved for the scan's
    own bookkeeping and are not carried to the output.
    ``rows_hint``: the input's row count when known; at most
    ``SMALL_SCAN_ROWS`` rows are scanned with a plain window per group.
    """
    if rows_hint is not None and rows_hint <= SMALL_SCAN_ROWS:
        return _window_scan(df, by, order_col, sums, leads, descending, tiebreak)
    by = list(by)
    if not by:
        df = df.withColumn("_grp", F.lit(0))
        by = ["_grp"]
    if uniform_key:
        ranged = df.withColumn(
            "_rng", F.least(F.floor(F.col(order_col) * buckets), F.lit(buckets - 1)))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        accuracy = max(10000, 20 * buckets)
        edges = df.groupBy(*by).agg(
            F.percentile_approx(order_col, fractions, accuracy).alias("_edges"))
        ranged = (df.join(edges, by)
                  .withColumn("_rng", _range_index(order_col, buckets - 1))
                  .drop("_edges"))

    first_pick = F.max_by if descending else F.min_by
    aggs = [F.sum(s).alias(f"_tot_{s}") for s in sums]
    if leads:
        aggs.append(first_pick(F.struct(*[F.col(c) for c in leads]),
                               F.col(order_col)).alias("_first"))
    totals = ranged.groupBy(*by, "_rng").agg(*aggs)
    rng_order = F.col("_rng").desc() if descending else F.col("_rng").asc()
    w_rng = Window.partitionBy(*by).orderBy(rng_order)
    w_before = w_rng.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_rng",
        *[F.coalesce(F.sum(f"_tot_{s}").over(w_before), F.lit(0)).alias(f"_off_{s}")
          for s in sums],
        *([F.lead("_first").over(w_rng).alias("_next_first")] if leads else []),
    )
    joined = ranged.join(offsets, [*by, "_rng"])
    keys = [order_col, *tiebreak]
    val_order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    w_in = Window.partitionBy(*by, "_rng").orderBy(*val_order)
    w_cum = (w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow) if tiebreak
             else w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.select(
        *[c for c in joined.columns if not c.startswith("_")
          or c in ("_grp",)],
        *[(F.sum(s).over(w_cum) + F.col(f"_off_{s}")).alias(f"cum_{s}") for s in sums],
        *[F.coalesce(F.lead(c).over(w_in), F.col("_next_first").getField(c))
          .alias(f"next_{c}") for c in leads],
    )
    if "_grp" in out.columns:
        out = out.drop("_grp")
    return out


ROWS_PER_SALT = 1_000_000


def smallest_per_group(df: DataFrame, group: Sequence[str], order_col: str, n: int,
                       rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` in each group, with
    their 1-based rank.

    A group larger than ``ROWS_PER_SALT`` rows is split by a hash of the
    order column into enough salted parts that each window sorts at most
    about that many rows; the parts' n best are then ranked together."""
    group = list(group)
    sizes = df.groupBy(*group).agg(F.count("*").alias("_size"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(ROWS_PER_SALT)))
    salted = (df.join(sizes, group)
              .withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), F.col(order_col)), parts))
              .drop("_size"))
    w1 = Window.partitionBy(*group, "_salt").orderBy(order_col)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(order_col)
    return first.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= n)
