"""Class rebalancing: random undersampling, SMOTE, ADASYN, Tomek links,
edited nearest neighbours and their combinations.

Inputs are complete rows (no missing feature) with a unique id column and
the label.  Real rows keep their id as the point id; synthetic rows get
point ids from ``SYNTHETIC_BASE`` upwards, so ties broken by point id put
real rows first.  Synthetic rows have a null ``txn_id``, ``is_synthetic``
true and their parent and neighbour ids.

All randomness is a seeded hash of stable keys (row ids, synthetic row
numbers), so results do not depend on partitioning or retries.  Synthetic
rows are generated from ``spark.range`` (many tasks) and joined to their
parents; a parent drawn many times is spread over tasks by offset ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import ID, LABEL, uniform
from rarelens.functions.ordered import ordered_scan
from rarelens.operators.neighbours import build_cells, knn_join, own_bounds, with_vector, without_company
from rarelens.operators.prepare import first_drawn, rank_within_class
from rarelens.session import materialize

SYNTHETIC_BASE = 1 << 62
RANGE_ROWS = 1 << 20


class SamplerError(ValueError):
    """The sampler cannot run on this input (too few rows of a class)."""


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class (a tiny aggregate brought to the driver)."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def _tag_real(df: DataFrame, cols: Sequence[str], label: str, id_col: str) -> DataFrame:
    return df.select(F.col(id_col).alias(ID) if id_col != ID else F.col(ID),
                     F.lit(False).alias("is_synthetic"), F.lit(None).cast("long").alias("parent_id"),
                     F.lit(None).cast("long").alias("neighbour_id"), F.col(label).cast("int").alias(LABEL),
                     *[F.col(c).cast("double") for c in cols],
                     F.col(id_col).cast("long").alias("pid"))


def random_undersample(df: DataFrame, ratio: float = 0.1, seed: int = 42, label: str = LABEL,
                       id_col: str = ID, minority: int = 1) -> DataFrame:
    """All minority rows and int(m / ratio) majority rows drawn uniformly
    without replacement (seeded).  Raises ``SamplerError`` when the majority
    has fewer rows than that."""
    counts = class_counts(df, label)
    m = counts.get(minority, 0)
    keep = int(m / ratio)
    majority_rows = sum(v for c, v in counts.items() if c != minority)
    if majority_rows < keep:
        raise SamplerError(f"undersampling needs {keep} majority rows, found {majority_rows}")
    drawn = first_drawn(df.filter(F.col(label) != minority), lambda sizes: sizes.withColumn("quota", F.lit(keep)),
                        seed, "undersample", label, id_col, majority_rows)
    kept = drawn.filter("drawn").drop("drawn")
    return df.filter(F.col(label) == minority).unionByName(kept)


def _interpolate(cols: Sequence[str], u: F.Column) -> list[F.Column]:
    return [(F.col(f"p.{c}") + u * (F.col(f"q.{c}") - F.col(f"p.{c}"))).alias(c) for c in cols]


def _synthetic(parents: DataFrame, neighbours: DataFrame, rows: DataFrame, minority_rows: DataFrame,
               cols: Sequence[str], seed: int, label_value: int) -> DataFrame:
    """Synthetic rows from ``rows`` (sid, parent) choosing one of the
    parent's neighbours (``neighbours``: qid, rank, pid) and a uniform u."""
    k_of = neighbours.groupBy("qid").agg(F.max("rank").alias("k_eff"))
    pick = (rows.join(k_of, rows["parent"] == k_of["qid"]).drop("qid")
            .withColumn("nn_rank", (F.floor(uniform(seed, "neighbour", "sid") * F.col("k_eff")) + 1)
                        .cast("int")))
    nb = neighbours.select(F.col("qid").alias("parent"), F.col("rank").alias("nn_rank"),
                           F.col("pid").alias("nbr"))
    with_nn = pick.join(nb, ["parent", "nn_rank"]).select("sid", "parent", "nbr")
    p = minority_rows.select(F.col("pid").alias("parent"), *cols).alias("p")
    q = minority_rows.select(F.col("pid").alias("nbr"), *cols).alias("q")
    j = with_nn.join(p, "parent").join(q, "nbr")
    u = uniform(seed, "gap", "sid")
    return j.select(F.lit(None).cast("long").alias(ID), F.lit(True).alias("is_synthetic"),
                    F.col("parent").alias("parent_id"), F.col("nbr").alias("neighbour_id"),
                    F.lit(label_value).cast("int").alias(LABEL), *_interpolate(cols, u),
                    (F.lit(SYNTHETIC_BASE) + F.col("sid")).alias("pid"))


def minority_neighbours(minority_rows: DataFrame, cols: Sequence[str], k: int, seed: int) -> DataFrame:
    """k nearest other minority rows of each minority row (qid, rank, pid,
    distance); rows carry ``pid``."""
    v = materialize(with_vector(minority_rows, cols, "pid"))
    return knn_join(v.withColumnRenamed("pid", "qid"), v, k, exclude_self=True, seed=seed)


def smote(df: DataFrame, cols: Sequence[str], ratio: float = 1.0, k: int = 5, seed: int = 42,
          label: str = LABEL, id_col: str = ID, minority: int = 1,
          neighbours: DataFrame | None = None) -> DataFrame:
    """Adds int(M x ratio - m) synthetic minority rows, each on the segment
    from a random minority parent to one of its k nearest minority rows.
    Needs more than k minority rows.  Input rows are kept unchanged.

    ``neighbours`` are those of ``minority_neighbours``, if the caller has
    them."""
    real = materialize(_tag_real(df, cols, label, id_col))
    counts = class_counts(real, LABEL)
    m = counts.get(minority, 0)
    big = sum(v for c, v in counts.items() if c != minority)
    if m <= k:
        raise SamplerError(f"SMOTE needs more than {k} minority rows, found {m}")
    n_new = int(big * ratio - m)
    if n_new <= 0:
        return real
    mino = real.filter(F.col(LABEL) == minority)
    nbrs = neighbours if neighbours is not None else minority_neighbours(mino, cols, k, seed)
    # Dense positions 1..m of the minority rows (seeded order), to map a
    # random draw to a parent.
    pos = rank_within_class(mino.select("pid", LABEL), seed, "position", LABEL, "pid", m) \
        .select(F.col("pid").alias("parent"), F.col("rank").alias("position"))
    rows = (mino.sparkSession.range(n_new).withColumnRenamed("id", "sid")
            .withColumn("position", (F.floor(uniform(seed, "parent", "sid") * m) + 1).cast("long"))
            .join(pos, "position").drop("position"))
    synth = _synthetic(mino, nbrs, rows, mino, cols, seed, minority)
    return real.unionByName(synth)


def spread_counts(df: DataFrame, key: str, count: str) -> DataFrame:
    """One output row (key, sid) per unit of ``count`` on each input row,
    with ``sid`` numbering all output rows 0..total-1.

    Offsets come from a distributed running sum.  Each owner's range is cut
    into pieces of at most ``RANGE_ROWS`` ids; pieces are spread over tasks
    before they are expanded, so an owner with a huge count is generated by
    many tasks."""
    c = df.select(key, F.col(count).cast("long").alias("units")).filter(F.col("units") > 0)
    scanned = ordered_scan(c, [], key, sums=["units"], descending=False)
    owners = scanned.select(key, (F.col("cum_units") - F.col("units")).alias("first_sid"),
                            F.col("cum_units").alias("end_sid"))
    pieces = owners.withColumn("piece", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("end_sid") - F.col("first_sid") - 1) / RANGE_ROWS))))
    lo = F.col("first_sid") + F.col("piece") * RANGE_ROWS
    hi = F.least(F.col("end_sid"), lo + RANGE_ROWS) - 1
    pieces = pieces.select(key, lo.alias("lo"), hi.alias("hi")).repartition(key, "lo")
    return pieces.select(key, F.explode(F.sequence("lo", "hi")).alias("sid"))


def adasyn(df: DataFrame, cols: Sequence[str], k: int = 5, seed: int = 42, label: str = LABEL,
           id_col: str = ID, minority: int = 1, neighbours: DataFrame | None = None) -> DataFrame:
    """Adaptive synthetic oversampling: minority row i gets
    rint(r_i / sum r x (M - m)) synthetic rows, r_i the majority share of its
    k nearest rows of either class.  Raises when sum r = 0.

    Only majority rows nearer than the k-th minority neighbour can be among
    the k nearest, so just those are searched."""
    real = materialize(_tag_real(df, cols, label, id_col))
    counts = class_counts(real, LABEL)
    m = counts.get(minority, 0)
    big = sum(v for c, v in counts.items() if c != minority)
    if m <= k:
        raise SamplerError(f"ADASYN needs more than {k} minority rows, found {m}")
    mino = real.filter(F.col(LABEL) == minority)
    nbrs = neighbours if neighbours is not None else minority_neighbours(mino, cols, k, seed)
    last = nbrs.filter(F.col("rank") == k).select("qid", F.col("distance").alias("within"))
    asked = with_vector(mino, cols, "pid", "qid").join(last, "qid")
    others = knn_join(asked, with_vector(real.filter(F.col(LABEL) != minority), cols, "pid"), k, seed=seed)
    near = (nbrs.select("qid", "pid", "distance", F.lit(0.0).alias("other"))
            .unionByName(others.select("qid", "pid", "distance", F.lit(1.0).alias("other"))))
    order = Window.partitionBy("qid").orderBy("distance", "pid")
    r = (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
         .groupBy("qid").agg(F.avg("other").alias("r")))
    total_r = r.agg(F.sum("r")).first()[0] or 0.0
    if total_r == 0:
        raise SamplerError("ADASYN: no minority row has a majority neighbour")
    g = r.select(F.col("qid").alias("parent"),
                 F.bround(F.col("r") / F.lit(total_r) * F.lit(float(big - m)), 0).cast("long").alias("g"))
    rows = spread_counts(g, "parent", "g")
    synth = _synthetic(mino, nbrs, rows, mino, cols, seed, minority)
    return real.unionByName(synth)


def _among(points: DataFrame, rows: DataFrame) -> DataFrame:
    """The points (pid, vec) whose ``pid`` is in ``rows``."""
    return points.join(rows.select("pid"), "pid", "left_semi")


def _nearest(rows: DataFrame, within: DataFrame, points: DataFrame, k: int, seed: int) -> DataFrame:
    """k nearest other points (qid, rank, pid, distance) of the rows (pid, vec)
    that ``within`` (pid, within) gives a bound for."""
    asked = rows.join(within, "pid").select(F.col("pid").alias("qid"), "vec", "within")
    return knn_join(asked, points, k, exclude_self=True, seed=seed)


def synthetic_bounds(rows: DataFrame, neighbours: DataFrame, k: int, seed: int) -> DataFrame:
    """(pid, within) for the minority rows after SMOTE: a distance within which
    each has k other minority rows, without a search.

    A synthetic row lies between its parent and one of the parent's neighbours,
    and is no further from the parent's other neighbours than the way by the
    parent.  The rows made between the same two are nearer still where there are
    many.  ``neighbours`` are those that SMOTE used, at least ``k`` each."""
    lists = neighbours.groupBy("qid").agg(F.sort_array(F.collect_list("distance")).alias("all"))
    real = lists.select(F.col("qid").alias("pid"), F.get("all", F.lit(k - 1)).alias("within"))
    apart = neighbours.select(F.col("qid").alias("parent_id"), F.col("pid").alias("neighbour_id"),
                              F.col("distance").alias("apart"), "rank")
    u = uniform(seed, "gap", F.col("pid") - SYNTHETIC_BASE)
    way = u * F.col("apart")
    others = F.filter("all", lambda x, i: i != F.col("rank") - 1)
    between = Window.partitionBy("parent_id", "neighbour_id").orderBy("u", "pid")
    beside = F.array_compact(F.array(*[F.abs(F.lag("u", i).over(between) - F.col("u")) for i in range(-k, k + 1) if i]))
    known = F.sort_array(F.concat(F.array(way, (1 - u) * F.col("apart")), F.transform(others, lambda x: x + way),
                                  F.transform("beside", lambda x: x * F.col("apart"))))
    made = (rows.filter("is_synthetic").select("pid", "parent_id", "neighbour_id", u.alias("u"))
            .withColumn("beside", beside).drop("u")
            .join(apart, ["parent_id", "neighbour_id"])
            .join(lists.withColumnRenamed("qid", "parent_id"), "parent_id")
            # The margin covers the rounding of the interpolated features.
            .select("pid", (F.get(known, F.lit(k - 1)) * (1 + 1e-9) + 1e-9).alias("within")))
    return real.unionByName(made)


def tomek_links(df: DataFrame, cols: Sequence[str], remove: str = "majority", seed: int = 42,
                minority: int = 1, bounds: DataFrame | None = None) -> DataFrame:
    """Drops members of Tomek links: opposite-class pairs that are each
    other's nearest row.  ``remove`` 'majority' drops the non-minority
    member, 'all' drops both.  ``df`` carries ``pid`` and the label.

    Every link has a minority row whose nearest majority row is nearer than any
    other minority row.  ``bounds`` (pid, within) tells how near those are at
    least; without it they are looked for in the row's own cell.  Just the pairs
    found are then checked against all rows."""
    points = materialize(with_vector(df, cols, "pid"))
    rare = materialize(_among(points, df.filter(F.col(LABEL) == minority)))
    usual = points.join(rare.select("pid"), "pid", "left_anti")
    bounds = bounds if bounds is not None else own_bounds(rare, 1, seed)
    pairs = materialize(_nearest(rare, bounds, usual, 1, seed).select(F.col("qid").alias("a"), F.col("pid").alias("b"), "distance"))
    ends = pairs.select(F.col("a").alias("pid"), "distance").union(pairs.select(F.col("b").alias("pid"), "distance"))
    nearest = materialize(_nearest(points, ends.groupBy("pid").agg(F.max("distance").alias("within")), points, 1, seed)
                          .select("qid", "pid"))
    links = (pairs.join(nearest.toDF("a", "b"), ["a", "b"], "left_semi")
             .join(nearest.toDF("b", "a"), ["a", "b"], "left_semi"))
    drop = links.select(F.col("b").alias("pid"))
    if remove != "majority":
        drop = drop.union(links.select("a"))
    return df.join(drop, "pid", "left_anti")


def _endangered(rows: DataFrame, bounds: DataFrame | None, others: DataFrame, k: int, seed: int) -> DataFrame:
    """The rows (qid, vec, within) that may have one of the ``others`` among
    their k nearest, and the distance of the nearest of those."""
    cells = build_cells(rows, seed)
    if cells is None:
        return rows.select(F.col("pid").alias("qid"), "vec", F.lit(0.0).alias("within"))
    bounds = materialize(bounds if bounds is not None else own_bounds(rows, k, seed, cells))
    met = _nearest(rows, bounds, others, 1, seed).select(F.col("qid").alias("pid"), F.col("distance").alias("within"))
    asked = materialize(rows.join(met, "pid").select(F.col("pid").alias("qid"), "vec", "within"))
    return without_company(asked, cells, k)


def edited_nearest_neighbours(df: DataFrame, cols: Sequence[str], k: int = 3, remove: str = "majority",
                              seed: int = 42, minority: int = 1, bounds: DataFrame | None = None) -> DataFrame:
    """Drops a row (of the majority class, or of any class with
    ``remove='all'``) unless all of its k nearest other rows share its class.

    A row is safe if k rows of its class are nearer than the nearest of the
    other.  So the other class is searched only as far as the k-th row of the
    own class.  Most rows then show k nearer rows of their class close by; only
    the others are searched for the k nearest of all rows, no further than the
    other class is.  ``bounds`` (pid, within) gives the
    distance to the k-th row of the own class, or more, for minority rows; for
    others it is looked for in the row's own cell."""
    points = materialize(with_vector(df, cols, "pid"))
    rare = materialize(_among(points, df.filter(F.col(LABEL) == minority)))
    usual = materialize(points.join(rare.select("pid"), "pid", "left_anti"))
    danger = _endangered(usual, None, rare, k, seed)
    if remove == "all":
        danger = danger.unionByName(_endangered(rare, bounds, usual, k, seed))
    near = knn_join(danger, points, k, exclude_self=True, seed=seed)
    label = df.select("pid", F.col(LABEL).alias("y"))
    bad = (near.select("qid", "pid").join(label, "pid")
           .join(label.select(F.col("pid").alias("qid"), F.col("y").alias("own")), "qid")
           .where("y <> own").select(F.col("qid").alias("pid")))
    return df.join(bad, "pid", "left_anti")


def _balanced(df: DataFrame, cols: Sequence[str], k: int, seed: int, label: str, id_col: str,
              neighbours: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``df`` after SMOTE to balance, and the bounds of its minority rows for
    their k-th neighbour."""
    if neighbours is None:
        neighbours = materialize(fraud_neighbours(df, cols, 5, seed, label, id_col))
    rows = materialize(smote(df, cols, 1.0, 5, seed, label, id_col, neighbours=neighbours))
    return rows, materialize(synthetic_bounds(rows, neighbours, k, seed))


def fraud_neighbours(df: DataFrame, cols: Sequence[str], k: int = 5, seed: int = 42, label: str = LABEL,
                     id_col: str = ID, minority: int = 1) -> DataFrame:
    """``minority_neighbours`` of a table of real rows; the oversamplers of the
    same rows can share them."""
    return minority_neighbours(_tag_real(df.filter(F.col(label) == minority), cols, label, id_col), cols, k, seed)


def smote_enn(df: DataFrame, cols: Sequence[str], seed: int = 42, label: str = LABEL,
              id_col: str = ID, neighbours: DataFrame | None = None) -> DataFrame:
    """SMOTE to balance, then edited nearest neighbours on both classes."""
    rows, bounds = _balanced(df, cols, 3, seed, label, id_col, neighbours)
    return edited_nearest_neighbours(rows, cols, 3, "all", seed, bounds=bounds)


def smote_tomek(df: DataFrame, cols: Sequence[str], seed: int = 42, label: str = LABEL,
                id_col: str = ID, neighbours: DataFrame | None = None) -> DataFrame:
    """SMOTE to balance, then drop both members of every Tomek link."""
    rows, bounds = _balanced(df, cols, 1, seed, label, id_col, neighbours)
    return tomek_links(rows, cols, "all", seed, bounds=bounds)


def rebalance(df: DataFrame, cols: Sequence[str], seed: int = 42, label: str = LABEL,
              id_col: str = ID) -> DataFrame:
    """Undersample the majority to ten rows per minority row, then SMOTE the
    minority up to one per two majority rows: m minority rows become 5m,
    with 10m majority rows."""
    under = random_undersample(df, 0.1, seed, label, id_col)
    return smote(under, cols, 0.5, 5, seed, label, id_col)
