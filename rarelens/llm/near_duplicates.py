"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of five words.  Documents whose sets are
equal are one node.  Bands of MinHash values bring likely partners together;
of each value only the low bits are kept, packed into a signature, and the
share of equal bits, corrected for chance, estimates the similarity of two
nodes.  Pairs that may pass are confirmed on their full sets.

Groups of copies can be very large, so links are never listed pair by pair.
Nodes that share a band form a cell; a cell is compared in blocks of bounded
size, and each task reports only which of its nodes hang together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import blocks, minima, mix, shingle_sets
from .tables import broadcast_if_small, packed, read_table, saved, unpacked

SHINGLE = 5
SIMILARITY = 85  # per cent
#: A pair at the threshold shares none of the bands this often at most.
MISSED = 1e-5
#: MinHash values of a document at most.
VALUES = 240
#: Estimates below the threshold by this much are ruled out (six standard
#: deviations of an estimate from 210 or more values of 4 bits).
SLACK = 0.17
#: Nodes in a block; a task compares two blocks.
BLOCK = 512

_SKETCH = "doc_id long, text_key long, n_shingles long, k1 long, k2 long, bits binary, bands array<long>"


def banding(similarity: int) -> tuple[int, int]:
    """How many bands of how many values find pairs of this similarity: the
    longest bands, which bring the fewest others together, that ``VALUES``
    allows."""
    def needed(rows: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-min(similarity / 100, 0.99) ** rows))

    rows = 1
    while needed(rows + 1) * (rows + 1) <= VALUES:
        rows += 1
    return needed(rows), rows


def _sketch(batches: Iterator[pa.RecordBatch], n_bands: int, n_rows: int) -> Iterator[pa.RecordBatch]:
    n_values = n_bands * n_rows
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in blocks(texts):
            sets, bounds = shingle_sets(texts[part], SHINGLE)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            smallest = minima(sets, bounds, n_values)
            nibbles = np.zeros((len(filled), -(-n_values // 16) * 16), np.uint8)  # whole 64-bit words
            nibbles[:, :n_values] = smallest & 15
            packed = nibbles[:, 0::2] << 4 | nibbles[:, 1::2]
            bands = np.zeros((len(filled), n_bands), np.uint64)
            for r in range(n_rows):
                bands = mix(bands ^ smallest[:, r::n_rows]) + np.arange(n_bands, dtype=np.uint64)
            keys = np.zeros((2, len(sizes)), np.uint64)
            if len(filled):
                keys[0, filled] = np.add.reduceat(mix(sets), bounds[:-1][filled])
                keys[1, filled] = np.add.reduceat(mix(sets ^ np.uint64(0x5555)), bounds[:-1][filled])
            bits: list[bytes | None] = [None] * len(sizes)
            for i, row in zip(filled.tolist(), packed):
                bits[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[part.start:part.stop],
                batch.column("text_key")[part.start:part.stop],
                pa.array(sizes.astype(np.int64)),
                pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                pa.array(bits, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * n_bands)]).astype(np.int32)),
                                         pa.array(bands.view(np.int64).ravel())),
            ], names=["doc_id", "text_key", "n_shingles", "k1", "k2", "bits", "bands"])


def _estimates(one: np.ndarray, others: np.ndarray, n_values: int) -> np.ndarray:
    """Estimated similarity from packed 4-bit minima, corrected for the 1 in
    16 that agree by chance."""
    x = one ^ others
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differ = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(1)
    return (1 - differ / n_values - 1 / 16) / (1 - 1 / 16)


def _linked(cell: pd.DataFrame, similarity: int, n_values: int) -> pd.DataFrame:
    """Links each node of a block pair with the first of its component there.

    From every node found, only nodes not yet reached are compared, so a
    group of copies costs little more than one comparison for each."""
    cell = cell.drop_duplicates("node")
    nodes = cell["node"].to_numpy()
    texts = cell["text"].tolist()
    sets: list[np.ndarray] = []
    for part in blocks(texts):
        found, bounds = shingle_sets(texts[part], SHINGLE)
        sets += [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    bits = np.frombuffer(b"".join(cell["bits"]), np.uint64).reshape(len(nodes), -1)
    sizes = np.array([len(s) for s in sets])
    left = np.arange(len(nodes))
    links = []
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            i = queue.pop()
            near = _estimates(bits[i], bits[left], n_values) >= similarity / 100 - SLACK
            near &= 100 * np.minimum(sizes[left], sizes[i]) >= similarity * np.maximum(sizes[left], sizes[i])
            try_ = np.flatnonzero(near)
            if not len(try_):
                continue
            members = np.concatenate([sets[j] for j in left[try_]])
            at = np.minimum(np.searchsorted(sets[i], members), sizes[i] - 1)
            starts = np.concatenate([[0], np.cumsum(sizes[left[try_]])[:-1]])
            both = np.add.reduceat((sets[i][at] == members).astype(np.int64), starts)
            hit = try_[100 * both >= similarity * (sizes[left[try_]] + sizes[i] - both)]
            queue += left[hit].tolist()
            links += [(nodes[first], nodes[j]) for j in left[hit]]
            left = np.delete(left, hit)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _cells(bands: DataFrame) -> DataFrame:
    """Nodes that share bands, directly or through others: ``node``, ``cell``."""
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    links = bands.join(shared.select("band", "a"), "band").select("a", F.col("node").alias("b"))
    return connected_components(links).select("node", F.col("component").alias("cell"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct runs of five words),
    ``component_id`` (the smallest id reachable over pairs whose sets overlap
    by ``similarity`` per cent or more), ``kept`` (the document has that id) and ``text_key`` (a
    hash of the text), one row for each row of ``docs``.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text
    of one to four words is one run.  Null texts and texts without words have
    no runs, link with nothing and are kept.  Rows that repeat an id keep
    their own rows.  A null id is never the smallest of a group; alone, it is
    kept.
    """
    n_bands, n_rows = banding(similarity)
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                      F.xxhash64(F.col(text)).alias("text_key"))
    sketch = saved(own.mapInArrow(lambda batches: _sketch(batches, n_bands, n_rows), _SKETCH))
    sketch = saved(sketch.withColumn("row", F.monotonically_increasing_id()))
    sets = saved(sketch.where("n_shingles > 0").groupBy("k1", "k2")
                 .agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id")))
    nodes = sketch.join(sets.select(F.col("node").alias("row")), "row", "left_semi")
    cells = _cells(nodes.select(F.col("row").alias("node"), F.explode("bands").alias("band")))

    # Larger cells are cut into blocks, and every pair of blocks is compared.
    # Small ones share a task by the hundred.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    pools = max(1, cells.count() // BLOCK)
    me = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("cell"), F.lit(pools)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    ).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.col("cell").alias("task"), F.least(me, other).alias("i"), F.greatest(me, other).alias("j"))))
    members = (saved(cells.join(sizes, "cell").join(
        sketch.select(F.col("row").alias("node"), "doc_id", "text_key", "bits"), "node")
        .withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))))
    tasks = (own.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
             .join(members, ["doc_id", "text_key"])
             .select("node", "text", "bits", F.inline(pairs)))
    links = tasks.groupBy("task", "i", "j").applyInPandas(
        lambda cell: _linked(cell, similarity, n_bands * n_rows), "a long, b long")
    groups = connected_components(links)

    named = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    return (sketch.select("doc_id", "n_shingles", "k1", "k2", "text_key")
            .join(named.select("k1", "k2", "component_id", F.lit(True).alias("found")), ["k1", "k2"], "left")
            .withColumn("component_id", F.when(F.col("found"), F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the
    smallest id.  Texts without words all stay, unless id and text repeat."""
    found = saved(near_duplicates(docs, doc_id, text, similarity))
    key = [F.coalesce("doc_id", F.lit(-2**63)).alias("_id"), F.col("text_key").alias("_text_key")]
    rows = found.groupBy(*key).agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    marked = docs.select(packed(docs.columns), F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("_id"),
                         F.xxhash64(F.col(text)).alias("_text_key"))
    out = saved(rows.where("not kept").select("_id", "_text_key"))
    again = saved(rows.where("kept and times > 1").select("_id", "_text_key"))
    left = marked.join(broadcast_if_small(out), ["_id", "_text_key"], "left_anti")
    once = left.join(broadcast_if_small(again), ["_id", "_text_key"], "left_anti")
    repeated = left.join(broadcast_if_small(again), ["_id", "_text_key"], "left_semi")
    return (once.unionByName(repeated.dropDuplicates(["_id", "_text_key"]))
            .select(*unpacked(docs.columns)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), similarity=85)
