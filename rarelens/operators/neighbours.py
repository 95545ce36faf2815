"""Exact and approximate k-nearest-neighbour joins.

Every resampler (SMOTE, ADASYN, Tomek links, edited nearest neighbours)
needs the k nearest rows of some query rows among some point rows, in
Euclidean distance over the feature vector; a row is never its own
neighbour and ties go to the smaller id.

The exact join avoids most of the distances between queries and points:

1. A sample of the points gives their principal axes and a tree of median
   splits along them.  The leaves are cells; every cell has the box that
   its points fill, one small row each.
2. Each query first searches the cell it falls into.  The distance of the
   k-th point found there bounds its neighbours, and it then visits only the
   cells whose box comes nearer than that.
3. For these visits neighbouring cells are merged, as every visit sends the
   query's vector to another task.  Merged cells and the queries that visit one
   are cut into parts of at most ``GROUP`` rows, so no task holds more however
   the data is clustered or duplicated.  Inside such a group the leading
   axes are compared first, by matrix products; only pairs that are near
   enough there get a full distance.
4. The per-chunk candidates (k per query per visited chunk) are merged
   with a window per query.

A caller that knows how far neighbours can matter passes it in ``within``;
the search then starts from there.  The approximate join leaves out cells at
the outer rim of the k-th distance (``reach``), which rarely hold one of the
nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.ordered import smallest_per_group
from rarelens.session import materialize

CHUNK = 2048
BLOCK = 2048
#: Points, and queries, that one task of a search compares at most.
GROUP = 1 << 17
#: A search is cut into about as many tasks, if they get ``CHUNK`` x ``BLOCK`` pairs.
TASKS = 64
#: Leaves of the tree at most, and sampled points for each; they bound what the
#: driver holds and ships.
MAX_CELLS = 8192
SAMPLED = 8
#: The leading axes hold this share of the spread.
LEADING = 0.9
_SUB = 256
_TILE = 2048


def with_vector(df: DataFrame, cols: Sequence[str], id_col: str, pid: str = "pid") -> DataFrame:
    """(pid, vec) with ``vec`` the features as array<double>."""
    return df.select(F.col(id_col).cast("long").alias(pid),
                     F.array(*[F.col(c).cast("double") for c in cols]).alias("vec"))


# ---------------------------------------------------------------- cells

class Tree(NamedTuple):
    """Median splits along principal axes: inner node i goes on to 2i + 1 where
    the coordinate ``axis[i]`` is at most ``cut[i]``, else to 2i + 2."""

    axes: np.ndarray
    leading: int
    axis: np.ndarray
    cut: np.ndarray

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every (turned) vector."""
        node = np.zeros(len(x), int)
        for _ in range(int(math.log2(len(self.axis) + 1))):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)


def principal_axes(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """The axes (columns) of the vectors in falling order of spread, and how
    many hold ``LEADING`` of it."""
    centred = sample - sample.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred)
    share = np.cumsum(np.maximum(spread[::-1], 0)) / max(spread.sum(), 1e-300)
    return axes[:, ::-1], int(min(len(share), (share < LEADING).sum() + 1))


def grow_tree(sample: np.ndarray, leaves: int) -> Tree:
    """A tree of at least ``leaves`` leaves over sampled vectors, each split at
    the median of the axis along which its vectors are spread most."""
    axes, leading = principal_axes(sample)
    x = sample @ axes
    inner = 2 ** math.ceil(math.log2(max(1, leaves))) - 1
    axis, cut, members = np.zeros(inner, int), np.full(inner, np.inf), {0: np.arange(len(x))}
    for node in range(inner):
        rows = members.pop(node)
        if len(rows) > 1:
            axis[node] = x[rows].var(axis=0).argmax()
            values = np.sort(x[rows, axis[node]])
            cut[node] = values[(len(values) - 1) // 2]
            if cut[node] == values[-1] > values[0]:  # both sides get some
                cut[node] = values[values < values[-1]][-1]
        low = x[rows, axis[node]] <= cut[node]
        members[2 * node + 1], members[2 * node + 2] = rows[low], rows[~low]
    return Tree(axes, leading, axis, cut)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    return np.array(vectors.tolist(), dtype="float64").reshape(len(vectors), size)


def _boxes(cells: DataFrame, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every cell the smallest and largest coordinates along the axes and
    the number of points (an empty cell is infinitely far)."""
    size, leaves = len(tree.axes), len(tree.axis) + 1

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = _matrix(pdf["vec"], size) @ tree.axes
            order = np.argsort(pdf["cell"].to_numpy(), kind="stable")
            cell, start, n = np.unique(pdf["cell"].to_numpy()[order], return_index=True, return_counts=True)
            if len(cell):
                yield pd.DataFrame({"cell": cell, "n": n, "lo": list(np.minimum.reduceat(x[order], start)),
                                    "hi": list(np.maximum.reduceat(x[order], start))})

    found = (cells.select("vec", "cell").mapInPandas(fill, "cell int, n long, lo array<double>, hi array<double>")
             .groupBy("cell").agg(F.sum("n"), *[F.min(F.col("lo")[i]) for i in range(size)],
                                  *[F.max(F.col("hi")[i]) for i in range(size)]).toPandas().to_numpy())
    lo, hi, n = np.full((leaves, size), np.inf), np.full((leaves, size), np.inf), np.zeros(leaves, int)
    at = found[:, 0].astype(int)
    n[at], lo[at], hi[at] = found[:, 1], found[:, 2:2 + size], found[:, 2 + size:]
    return lo, hi, n


def _visited(x: np.ndarray, within: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, cell) for the cells whose box comes within each query's bound."""
    square = np.zeros((len(x), len(lo)))
    for j in range(x.shape[1]):
        gap = np.maximum(lo[None, :, j] - x[:, j, None], x[:, j, None] - hi[None, :, j])
        square += np.maximum(gap, 0) ** 2
    # The margin keeps rounding from leaving out a cell at the very bound.
    near = np.sqrt(square) * (1 - 1e-9) <= within[:, None] + 1e-12
    return np.nonzero(near & np.isfinite(lo[None, :, 0]))


# ---------------------------------------------------------------- distances

def closest(q: np.ndarray, p: np.ndarray, pids: np.ndarray, k: int, within: np.ndarray, axes: np.ndarray,
            leading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The k nearest of the points ``p`` for every query, as far as they lie
    within its bound: (query, point, distance), nearest first, and how many full
    distances it took."""
    found, taken = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    # A single-precision product gives |a - p|^2 - limit along the leading axes;
    # the norms are lowered by more than its rounding, so no near pair is lost.
    less = 1 - (leading + 8) * 2.0 ** -21
    turned = p @ axes[:, :leading]
    with np.errstate(over="ignore", invalid="ignore"):
        points = np.column_stack([-2 * turned, (turned * turned).sum(1) * less, np.ones(len(p))]).astype("float32")
        for s in range(0, len(q), _SUB):
            a, bound = q[s:s + _SUB], within[s:s + _SUB].copy()
            lead = a @ axes[:, :leading]
            norm = (lead * lead).sum(1) * less
            i, j, d = found[0]
            for t in range(0, len(p), _TILE):
                free = np.flatnonzero(np.isinf(bound))
                if len(free) and len(p) - t > k:
                    # No bound yet: the k-th smallest product form gives one.
                    some = p[t:t + max(_TILE, k + 1)]
                    square = (a[free] ** 2).sum(1)[:, None] + (some * some).sum(1) - 2 * a[free] @ some.T
                    rounding = 1e-11 * ((a[free] ** 2).sum(1).max() + (some * some).sum(1).max())
                    bound[free] = np.sqrt(np.maximum(np.partition(square, k - 1, axis=1)[:, k - 1], 0) + rounding)
                asked = np.column_stack([lead, np.ones(len(a)), norm - bound ** 2 / less]).astype("float32")
                new = np.flatnonzero(~(asked @ points[t:t + _TILE].T > 0))
                if not len(new):
                    continue
                width = min(_TILE, len(p) - t)
                ni, nj = new // width, new % width + t
                nd = np.sqrt(((a[ni] - p[nj]) ** 2).sum(1))
                taken += len(nd)
                near = nd <= bound[ni]
                i, j, d = np.append(i, ni[near]), np.append(j, nj[near]), np.append(d, nd[near])
                order = np.lexsort((pids[j], d, i))
                i, j, d = i[order], j[order], d[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                bound[i[place == k - 1]] = d[place == k - 1]
                i, j, d = i[place < k], j[place < k], d[place < k]
            found.append((i + s, j, d))
    return *[np.concatenate(c) for c in zip(*found)], taken


def vectors(table: pa.Table, size: int) -> np.ndarray:
    """The ``vec`` column as a matrix over Arrow's own memory: a large group is
    held once, without an object for every row."""
    parts = [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), size) for c in table["vec"].chunks]
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros((0, size)), *parts])


def _candidates(k: int, axes: np.ndarray, leading: int):
    def kernel(asked: pa.Table, points: pa.Table) -> pa.Table:
        q, p = vectors(asked, len(axes)), vectors(points, len(axes))
        pids = points["pid"].to_numpy()
        i, j, d, _ = closest(q, p, pids, k, asked["within"].to_numpy(), axes, leading)
        return pa.table({"qid": asked["qid"].to_numpy()[i], "pid": pids[j], "distance": d})
    return kernel


def _bounds(k: int, axes: np.ndarray, leading: int):
    """Kernel that tightens ``within`` to the k-th distance among the points."""
    def kernel(asked: pa.Table, points: pa.Table) -> pa.Table:
        q, p = vectors(asked, len(axes)), vectors(points, len(axes))
        within = asked["within"].to_numpy().copy()
        i, _, d, _ = closest(q, p, points["pid"].to_numpy(), k, within, axes, leading)
        last = np.flatnonzero(np.arange(len(i)) - np.searchsorted(i, i) == k - 1)
        within[i[last]] = d[last]
        return pa.table({"qid": asked["qid"], "vec": asked["vec"], "within": within})
    return kernel


# ---------------------------------------------------------------- search

class Cells(NamedTuple):
    """Points (pid, vec, cell) dealt to the leaves of a tree."""

    rows: DataFrame
    tree: Tree
    sizes: dict[int, int]
    lo: np.ndarray
    hi: np.ndarray


def _deal(df: DataFrame, tree: Tree, *keep: str) -> DataFrame:
    """``keep``, ``vec`` and the ``cell`` each vector falls into."""
    size, names = len(tree.axes), [*keep, "vec"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cell = tree.cells(_matrix(pdf["vec"], size) @ tree.axes)
            yield pdf.assign(cell=cell.astype("int32"))
    return df.select(*names).mapInPandas(deal, df.select(*names).withColumn("cell", F.lit(0)).schema)


def build_cells(points: DataFrame, seed: int) -> Cells | None:
    """The cells of ``points`` (pid, vec); None if there are no points."""
    n = points.count()
    leaves = min(MAX_CELLS, math.ceil(n / CHUNK))
    sample = (points.orderBy(F.xxhash64(F.lit(seed), F.lit("sample"), F.col("pid")), "pid")
              .limit(max(1024, leaves * SAMPLED)).select("vec").toPandas()["vec"])
    if not len(sample):
        return None
    tree = grow_tree(_matrix(sample, len(sample.iloc[0])), leaves)
    rows = materialize(_deal(points, tree, "pid"))
    lo, hi, sizes = _boxes(rows, tree)
    return Cells(rows, tree, {i: int(s) for i, s in enumerate(sizes) if s}, lo, hi)


def _bounded(queries: DataFrame, cells: Cells, k: int) -> DataFrame:
    """``queries`` (qid, vec, within) with ``within`` lowered to the k-th
    distance in the query's own cell, or in one chunk of a large cell."""
    tree = cells.tree
    plan = F.broadcast(queries.sparkSession.createDataFrame(
        [(c, math.ceil(s / CHUNK)) for c, s in cells.sizes.items()], "cell int, parts int"))

    def group(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), key), F.coalesce("parts", F.lit(1))).cast("int"))

    own = group(_deal(queries, tree, "qid", "within").join(plan, "cell", "left"), "qid")
    near = group(cells.rows.join(plan, "cell"), "pid").select("cell", "part", "pid", "vec")
    block = F.pmod(F.xxhash64(F.lit("block"), "qid"), F.col("blocks")).cast("int")
    load = own.groupBy("cell", "part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = own.join(load, ["cell", "part"]).withColumn("block", block)
    near = near.join(load, ["cell", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["cell", "part", "block"]
    return (own.select(*keys, "qid", "vec", "within").groupBy(*keys)
            .cogroup(near.select(*keys, "pid", "vec").groupBy(*keys))
            .applyInArrow(_bounds(k, tree.axes, tree.leading), "qid long, vec array<double>, within double"))


def _merged(cells: Cells) -> tuple[int, np.ndarray, np.ndarray, dict[int, int]]:
    """Neighbouring leaves merged into larger cells for a search: how many leaves
    each takes, and their boxes and sizes."""
    leaves, n = len(cells.lo), sum(cells.sizes.values())
    size = min(GROUP, max(CHUNK, n // 16))
    width = 1
    while 2 * width <= leaves and 2 * width * n <= size * leaves:
        width *= 2
    sizes: dict[int, int] = {}
    for leaf, held in cells.sizes.items():
        sizes[leaf // width] = sizes.get(leaf // width, 0) + held
    dims = cells.lo.shape[1]
    lo = cells.lo.reshape(-1, width, dims).min(1)
    hi = np.where(np.isinf(cells.hi), -np.inf, cells.hi).reshape(-1, width, dims).max(1)
    return width, lo, hi, sizes


def _search(queries: DataFrame, cells: Cells, k: int, reach: float = 1.0, around: int | None = None) -> DataFrame:
    """The k nearest points of every query (qid, vec, within); with ``around``,
    just among that many merged cells around its own."""
    tree = cells.tree
    if len(cells.sizes) > 1 and around is None:
        queries = materialize(_bounded(queries, cells, k))
    width, lo, hi, sizes = _merged(cells)

    def visits(batches: Iterator[pd.DataFrame], count: bool) -> Iterator[pd.DataFrame]:
        for whole in batches:
            step = max(1, (1 << 16) // len(lo))
            for pdf in (whole.iloc[at:at + step] for at in range(0, len(whole), step)):
                x = _matrix(pdf["vec"], len(tree.axes)) @ tree.axes
                row, cell = _visited(x, reach * pdf["within"].to_numpy(), lo, hi)
                if around is not None:
                    near = cell // around == (tree.cells(x) // width // around)[row]
                    row, cell = row[near], cell[near]
                if count:
                    cell, n = np.unique(cell, return_counts=True)
                    yield pd.DataFrame({"cell": cell.astype("int32"), "n": n})
                else:
                    yield pdf.iloc[row].assign(cell=cell.astype("int32"))

    load = {r.cell: r.n for r in queries.mapInPandas(lambda b: visits(b, True), "cell int, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    pairs = max(CHUNK * BLOCK, sum(n * sizes[c] for c, n in load.items()) / TASKS)

    def blocks(cell: int) -> int:
        n = load.get(cell, 0)
        return max(1, math.ceil(n / GROUP), min(math.ceil(n / BLOCK), math.ceil(n * sizes[cell] / pairs)))

    plan = F.broadcast(queries.sparkSession.createDataFrame(
        [(c, math.ceil(s / GROUP), blocks(c)) for c, s in sizes.items()], "cell int, chunks int, blocks int"))
    keys = ["cell", "chunk", "block"]
    points = (cells.rows.withColumn("cell", F.floor(F.col("cell") / width).cast("int")).join(plan, "cell")
              .withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), "pid"), F.col("chunks")).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(*keys, "pid", "vec"))
    asked = (queries.select("qid", "vec", "within")
             .mapInPandas(lambda b: visits(b, False), "qid long, vec array<double>, within double, cell int")
             .join(plan, "cell")
             .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "qid"), F.col("blocks")).cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select(*keys, "qid", "vec", "within"))
    return (asked.groupBy(*keys).cogroup(points.groupBy(*keys))
            .applyInArrow(_candidates(k, tree.axes, tree.leading), "qid long, pid long, distance double"))


def _ranked(found: DataFrame, query: str, k: int) -> DataFrame:
    """Each query's k best of the points found, with ``rank`` from 1."""
    order = Window.partitionBy(query).orderBy("distance", "pid")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)


def own_bounds(rows: DataFrame, k: int, seed: int = 42, cells: Cells | None = None) -> DataFrame:
    """(pid, within): for every row (pid, vec) a distance within which it has k
    other rows, found in its own cell; infinite where there are too few.
    ``cells`` are those of the rows, if the caller has them."""
    cells = cells or build_cells(rows, seed)
    if cells is None:
        return rows.select("pid", F.lit(0.0).alias("within"))
    asked = rows.select(F.col("pid").alias("qid"), "vec", F.lit(float("inf")).alias("within"))
    # The row itself is one of the k + 1.
    return _bounded(asked, cells, k + 1).select(F.col("qid").alias("pid"), "within")


def without_company(asked: DataFrame, cells: Cells, k: int) -> DataFrame:
    """The rows of ``asked`` (qid, vec, within) without those that are seen to
    have k other points nearer than ``within``.

    Points are looked for around a row first and then further off, which settles
    all but a few rows before anything is compared with every cell.  What is
    left may still have k such points elsewhere.  Where there are few points in
    all, comparing with every cell is quicker than that."""
    if sum(cells.sizes.values()) <= GROUP:
        return asked
    for around in (1, 4):
        found = _search(asked, cells, k + 1, around=around)
        settled = (found.join(asked.select("qid", "within"), "qid")
                   .where("distance < within AND pid <> qid").groupBy("qid").count().where(F.col("count") >= k))
        asked = materialize(asked.join(settled.select("qid"), "qid", "left_anti"))
    return asked


def knn_join(queries: DataFrame, points: DataFrame, k: int, exclude_self: bool = True,
             seed: int = 42, reach: float = 1.0) -> DataFrame:
    """k nearest points of every query.

    ``queries`` has (qid long, vec array<double>) and, if neighbours matter only
    so far, ``within`` (double); ``points`` has (pid long, vec array<double>).
    With ``exclude_self`` a point whose pid equals the qid is skipped.  Returns
    (qid, rank, pid, distance), rank 1 nearest, ties by smaller pid; fewer than
    k rows when fewer points exist (within the bound).
    A ``reach`` below 1 makes the search approximate: cells further away than
    that share of the k-th distance are left out.

    Identical vectors are searched once: points are reduced to distinct
    vectors carrying their k + 1 smallest ids, queries to distinct vectors;
    the search runs between distinct vectors, each under its smallest id, and
    is expanded back to rows.  A group of copies holding a large share of the
    table therefore costs one vector, not a quadratic block.
    """
    # Two hashes stand for a vector, so that copies are found without moving vectors.
    key = [F.xxhash64(F.lit(i), F.col("vec")).alias(f"_v{i}") for i in (0, 1)]
    names = ["_v0", "_v1"]
    ids = points.select("pid", *key)
    copied = materialize(ids.groupBy(*names).agg(F.min("pid").alias("vid"), F.count("*").alias("times"))
                         .where("times > 1").drop("times"))
    members = materialize(smallest_per_group(ids.join(copied, names).select("vid", F.col("pid").alias("mid")),
                                             ["vid"], "mid", k + 1, "pick").drop("pick"))
    vectors = (points.select("pid", "vec", *key).join(copied, names, "left")
               .where("vid IS NULL OR vid = pid").select("pid", "vec"))
    cells = build_cells(materialize(vectors), seed)
    if cells is None:
        return queries.sparkSession.createDataFrame([], "qid long, rank int, pid long, distance double")
    within = F.col("within") if "within" in queries.columns else F.lit(float("inf"))
    qs = queries.select("qid", "vec", within.alias("within"), F.xxhash64(F.lit("q"), F.col("vec")).alias("qvid"))
    qvec = materialize(qs.groupBy("qvid").agg(F.first("vec").alias("vec"), F.max("within").alias("within")))
    near = _ranked(_search(qvec.select(F.col("qvid").alias("qid"), "vec", "within"), cells, k + 1, reach),
                   "qid", k + 1)
    # Expand each near vector to its smallest member ids; k + 1 candidates per
    # distinct query vector suffice, as a query row drops at most itself.
    expanded = (near.join(members, near["pid"] == members["vid"], "left")
                .select(F.col("qid").alias("qvid"), F.coalesce("mid", "pid").alias("pid"), "distance"))
    best = _ranked(expanded, "qvid", k + 1).drop("rank")
    cand = qs.select("qid", "qvid", "within").join(best, "qvid").where(F.col("distance") <= F.col("within"))
    if exclude_self:
        cand = cand.filter(F.col("pid") != F.col("qid"))
    return _ranked(cand, "qid", k).select("qid", "rank", "pid", "distance")
