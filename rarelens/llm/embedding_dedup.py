"""Near-duplicate embeddings by tiled comparison along principal axes.

Vectors of one label are compared by cosine.  The principal axes of the whole
table put most of every product into the first few coordinates, so a tile of
vectors is multiplied a few axes at a time: what the axes left can still add is
at most the product of the two remaining lengths, and pairs that cannot reach
the threshold any more are given up.  The first axis also orders the tiles:
vectors further apart along it than any linked pair never meet.

Equal vectors are compared once.  A task reports for each of its vectors how
many it links with and one vector it hangs together with, never single pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read_table, saved

COSINE = 0.93
#: Vectors in a tile and axes multiplied at a time.
TILE = 1024
AXES = 8

_GROUP = ["label", "size"]


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = np.asarray(vectors.flatten(), np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For every length of vector, the axes (as columns) of the unit vectors in
    falling order of spread.  Tasks send sums of products, added up in Spark."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes).tolist():
                x = _unit(batch.column("embedding").filter(pa.array(sizes == size)), size)
                x = np.hstack([x, np.ones((len(x), 1))])  # the last column sums the vectors
                sums[size] = sums.get(size, 0) + x.T @ x
        for size, m in sums.items():
            i, j = np.indices(m.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(m.size, size, np.int32)), pa.array(i.ravel().astype(np.int32)),
                 pa.array(j.ravel().astype(np.int32)), pa.array(m.ravel())], names=["size", "i", "j", "v"])

    total = (vectors.select("size", "embedding").mapInArrow(moments, "size int, i int, j int, v double")
             .groupBy("size", "i", "j").agg(F.sum("v").alias("v")).toPandas())
    axes = {}
    for size, part in total.groupby("size"):
        m = np.zeros((size + 1, size + 1))
        m[part["i"], part["j"]] = part["v"]
        mean = m[:-1, -1] / m[-1, -1]
        axes[int(size)] = np.linalg.eigh(m[:-1, :-1] / m[-1, -1] - np.outer(mean, mean))[1][:, ::-1]
    return axes


def _near(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of the pairs of unit vectors with a cosine of at
    least ``least``."""
    ra, rb = a @ axes, b @ axes
    left = [np.sqrt(np.maximum(0, 1 - np.cumsum(r * r, axis=1))) for r in (ra, rb)]
    done, size = min(AXES, ra.shape[1]), ra.shape[1]
    product = ra[:, :done] @ rb[:, :done].T
    i, j = np.nonzero(product + np.outer(left[0][:, done - 1], left[1][:, done - 1]) >= least - 1e-9)
    held = product[i, j]
    while done < size and len(i):
        upto = min(done + AXES, size)
        held = held + np.einsum("ij,ij->i", ra[i, done:upto], rb[j, done:upto])
        able = held + left[0][i, upto - 1] * left[1][j, upto - 1] >= least - 1e-9
        i, j, held, done = i[able], j[able], held[able], upto
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return i[exact], j[exact]


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label", least: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other rows of the same label with a cosine of
    ``least`` or more), ``component_id`` (smallest id reachable over links) and
    ``kept`` (it is that one), one row for each row of ``vectors``.

    Vectors that are null, empty, zero or hold a null or non-finite number, and
    those without a label, link with nothing; so do vectors of different
    lengths.  Rows that repeat an id count as vectors of their own."""
    rows = saved(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                                F.col(embedding).cast("array<double>").alias("embedding"))
                 .withColumn("size", F.coalesce(F.size("embedding"), F.lit(0))))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & (F.col("size") > 0) & fine
                        & F.exists("embedding", lambda x: x != 0))
    nodes = saved(saved(usable.groupBy(*_GROUP, "embedding").agg(
        F.count("*").alias("times"), F.min("vec_id").alias("least_id")))
        .withColumn("node", F.monotonically_increasing_id()))
    axes = principal_axes(nodes)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            cell = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes).tolist():
                x = _unit(batch.column("embedding").filter(pa.array(sizes == size)), size)
                cell[sizes == size] = np.floor(x @ axes[size][:, 0] / reach)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), *[batch.column(c) for c in _GROUP], pa.array(cell)],
                names=["node", *_GROUP, "cell"])

    kind = dict(nodes.dtypes)
    cells = saved(nodes.select("node", *_GROUP, "embedding").mapInArrow(
        place, f"node long, label {kind['label']}, size int, cell long"))
    counts = cells.groupBy(*_GROUP, "cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    after = counts.select(*_GROUP, (F.col("cell") - 1).alias("cell"), F.col("parts").alias("after"))
    before = counts.select(*_GROUP, (F.col("cell") + 1).alias("cell"), F.col("parts").alias("before"))
    layout = counts.join(after, [*_GROUP, "cell"], "left").join(before, [*_GROUP, "cell"], "left")

    me, cell = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("cell")

    def meets(number: str, make) -> F.Column:
        n = F.coalesce(number, F.lit(0))
        return F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")), make)

    def task(left_cell, left, right_cell, right, side) -> F.Column:
        return F.struct(left_cell.alias("c1"), left.alias("p1"), right_cell.alias("c2"), right.alias("p2"),
                        side.alias("side"))

    tasks = F.concat(
        meets("parts", lambda q: task(cell, F.least(me, q), cell, F.greatest(me, q), (me > q).cast("int"))),
        meets("after", lambda q: task(cell, me, cell + 1, q, F.lit(0))),
        meets("before", lambda q: task(cell - 1, q, cell, me, F.lit(1))))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        size = int(tile["size"].iloc[0])
        x = np.stack(tile["embedding"].to_numpy())
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        one = (tile["c1"].iloc[0], tile["p1"].iloc[0]) == (tile["c2"].iloc[0], tile["p2"].iloc[0])
        side = tile["side"].to_numpy()
        a = np.flatnonzero(side == 0)
        b = a if one else np.flatnonzero(side == 1)
        i, j = _near(x[a], x[b], axes[size], least)
        i, j = a[i], b[j]
        if one:
            i, j = i[i < j], j[i < j]
        times, root = tile["times"].to_numpy(), np.arange(len(tile))
        links = np.bincount(i, times[j], len(tile)) + np.bincount(j, times[i], len(tile))
        while True:  # the smallest position spreads over the links
            low = np.minimum(root[i], root[j])
            new = root.copy()
            np.minimum.at(new, i, low)
            np.minimum.at(new, j, low)
            new = new[new]
            if (new == root).all():
                break
            root = new
        node, hit = tile["node"].to_numpy(), links > 0
        return pd.DataFrame({"a": node[hit], "b": node[root[hit]], "links": links[hit].astype(np.int64)})

    found = saved(cells.join(layout, [*_GROUP, "cell"]).select("node", F.inline(tasks))
                  .join(nodes, "node")
                  .groupBy(*_GROUP, "c1", "p1", "c2", "p2").applyInPandas(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (nodes.join(links, "node", "left").join(connected_components(found), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = named.join(smallest, "component").select(
        *_GROUP, "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    return (rows.join(result, [*_GROUP, "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("n_links").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding and the one that stays."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
