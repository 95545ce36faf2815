"""Nearest-neighbour joins and samplers against brute force on small
made-up point sets that include exact duplicates and distance ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarelens.operators import neighbours, resample
from rarelens.operators.neighbours import knn_join

COLS = ["a", "b", "c"]


def brute_knn(x, ids, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = {}
    for i in range(len(x)):
        order = sorted((d[i, j], ids[j]) for j in range(len(x)) if j != i)[:k]
        out[ids[i]] = [p for _, p in order]
    return out


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(300, 3)), 1)
    x[10:40] = x[5]          # a block of identical points
    x[50:53] = x[60] + 0.0   # a few more copies
    ids = np.arange(1000, 1300)
    return x, ids


@pytest.mark.parametrize("group", [2048, 40])
def test_exact_knn_matches_brute_force(spark, points, group, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", group)
    monkeypatch.setattr(neighbours, "BLOCK", group)
    x, ids = points
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)],
                               "pid long, vec array<double>")
    got = {}
    for r in knn_join(df.withColumnRenamed("pid", "qid"), df, 5).collect():
        got.setdefault(r.qid, {})[r.rank] = r.pid
    want = brute_knn(x, ids, 5)
    assert {q: [got[q][j] for j in range(1, 6)] for q in got} == want


def test_approximate_knn_recall(spark, points, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 20)
    x, ids = points
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)],
                               "pid long, vec array<double>")
    got = {}
    for r in knn_join(df.withColumnRenamed("pid", "qid"), df, 5, reach=0.5).collect():
        got.setdefault(r.qid, set()).add(r.pid)
        assert r.qid != r.pid
    want = brute_knn(x, ids, 5)
    recall = np.mean([len(got.get(q, set()) & set(w)) / 5 for q, w in want.items()])
    assert recall >= 0.9


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        y = 1 if i % 20 == 0 else 0
        v = rng.normal(size=3) + (2.0 if y else 0.0)
        rows.append((i + 1, y, *[float(t) for t in v]))
    return spark.createDataFrame(rows, "txn_id long, Class int, a double, b double, c double")


def test_undersample_counts(labelled):
    out = resample.random_undersample(labelled, 0.1, 42)
    c = {r.Class: r["count"] for r in out.groupBy("Class").count().collect()}
    assert c == {1: 20, 0: 200}


def test_undersample_fails_without_enough_majority(spark):
    df = spark.createDataFrame([(i, 1 if i < 5 else 0) for i in range(20)], "txn_id long, Class int")
    with pytest.raises(resample.SamplerError):
        resample.random_undersample(df, 0.1, 42)


def test_smote_rows_lie_on_segments(labelled):
    out = resample.smote(labelled, COLS, 1.0, 5, 42).collect()
    real = {r.txn_id: np.array([r[c] for c in COLS]) for r in out if not r.is_synthetic}
    synth = [r for r in out if r.is_synthetic]
    assert len(synth) == 380 - 20
    for r in synth:
        p, q = real[r.parent_id], real[r.neighbour_id]
        v = np.array([r[c] for c in COLS])
        d = q - p
        u = float(np.dot(v - p, d) / np.dot(d, d)) if np.dot(d, d) > 0 else 0.0
        assert -1e-9 <= u <= 1 + 1e-9 and np.allclose(p + u * d, v)
        assert r.Class == 1 and r.txn_id is None


def test_smote_is_repeatable(labelled):
    a = sorted((r.parent_id, r.neighbour_id, r.a) for r in resample.smote(labelled, COLS).collect()
               if r.is_synthetic)
    b = sorted((r.parent_id, r.neighbour_id, r.a) for r in resample.smote(labelled.repartition(3), COLS)
               .collect() if r.is_synthetic)
    assert a == b


def test_rebalance_counts(labelled):
    out = resample.rebalance(labelled, COLS, 42)
    c = {(r.Class, r.is_synthetic): r["count"] for r in out.groupBy("Class", "is_synthetic").count().collect()}
    assert c == {(1, False): 20, (1, True): 80, (0, False): 200}


def test_adasyn_counts_follow_ratios(labelled):
    out = resample.adasyn(labelled, COLS, 5, 42)
    n_syn = out.filter("is_synthetic").count()
    assert abs(n_syn - 360) <= 20  # rounding per parent


def test_cleaners_only_remove_majority(labelled):
    tagged = labelled.withColumn("pid", F.col("txn_id"))
    for out in (resample.tomek_links(tagged, COLS), resample.edited_nearest_neighbours(tagged, COLS)):
        c = {r.Class: r["count"] for r in out.groupBy("Class").count().collect()}
        assert c[1] == 20 and c[0] <= 380


def test_cleaners_match_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(260, 3)), 1)
    x[20:26] = x[3]
    y = (np.arange(260) % 6 == 0).astype(int)
    df = spark.createDataFrame([(i, int(c), *[float(v) for v in row]) for i, (c, row) in enumerate(zip(y, x))],
                               "pid long, Class int, a double, b double, c double")
    near = brute_knn(x, np.arange(260), 3)
    linked = {i for i in near if near[near[i][0]][0] == i and y[i] != y[near[i][0]]}
    mixed = {i for i in near if any(y[j] != y[i] for j in near[i])}
    assert linked and mixed
    for cleaner, dropped in ((resample.tomek_links, linked), (resample.edited_nearest_neighbours, mixed)):
        for remove in ("majority", "all"):
            want = {i for i in near if i not in dropped or remove == "majority" and y[i] == 1}
            assert {r.pid for r in cleaner(df, COLS, remove=remove).collect()} == want


@pytest.mark.parametrize("group", [2048, 60])
def test_oversampling_with_cleaning_matches_brute_force(spark, group, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", group)
    monkeypatch.setattr(neighbours, "BLOCK", group)
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(200, 3)), (np.arange(200) % 8 == 0).astype(int)
    x[y == 1] += 0.7
    df = spark.createDataFrame([(i, int(c), *[float(v) for v in row]) for i, (c, row) in enumerate(zip(y, x))],
                               "txn_id long, Class int, a double, b double, c double")
    before = sorted((r.pid, r.Class, r.a, r.b, r.c) for r in resample.smote(df, COLS).collect())
    ids, label = [r[0] for r in before], {r[0]: r[1] for r in before}
    near = brute_knn(np.array([r[2:] for r in before]), ids, 3)
    mixed = {i for i in ids if any(label[j] != label[i] for j in near[i])}
    linked = {i for i in ids if near[near[i][0]][0] == i and label[i] != label[near[i][0]]}
    assert mixed and linked
    assert {r.pid for r in resample.smote_enn(df, COLS).collect()} == set(ids) - mixed
    assert {r.pid for r in resample.smote_tomek(df, COLS).collect()} == set(ids) - linked


def test_full_distances_grow_slower_than_the_points():
    rng = np.random.default_rng(2)
    taken = []
    for n in (1000, 10_000):
        p = rng.normal(size=(n, 30)) * np.linspace(2, 0.3, 30)
        q = p[:100]
        axes, leading = neighbours.principal_axes(p)
        within = np.sort(np.sqrt(((q[:, None] - p) ** 2).sum(-1)), axis=1)[:, 5]
        taken.append(neighbours.closest(q, p, np.arange(n), 6, within, axes, leading)[3] / len(q))
    assert taken[1] < 5 * taken[0] and taken[1] < 0.02 * 10_000


def test_queries_go_to_few_large_cells():
    lo = np.arange(2048.0)[:, None]
    lo[7], hi = np.inf, lo + 0.5  # an empty cell is infinitely far
    cells = neighbours.Cells(None, None, {i: 1300 for i in range(2048) if i != 7}, lo, hi)
    width, low, high, sizes = neighbours._merged(cells)
    assert len(low) == len(sizes) <= 64 and max(sizes.values()) <= neighbours.GROUP
    assert sum(sizes.values()) == 2047 * 1300
    assert low[1, 0] == width and high[0, 0] == width - 0.5


def test_rows_among_their_own_class_are_settled_nearby(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP", 100)
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(rng.normal(size=(200, 2)))],
                               "pid long, vec array<double>")
    asked = df.select(F.col("pid").alias("qid"), "vec", F.when(F.col("pid") < 5, 0.0).otherwise(9.0).alias("within"))
    left = neighbours.without_company(asked, neighbours.build_cells(df, 1), 3)
    assert {r.qid for r in left.collect()} == set(range(5))


def test_bounds_of_crowded_synthetic_rows_are_tight(labelled):
    near = resample.fraud_neighbours(labelled, COLS, 5).cache()
    rows = resample.smote(labelled.unionByName(labelled.filter("Class = 0").withColumn("txn_id", F.col("txn_id") + 1000)),
                          COLS, neighbours=near).filter("Class = 1")
    bounds = {r.pid: r.within for r in resample.synthetic_bounds(rows, near, 1, 42).collect()}
    made = rows.filter("is_synthetic").select("pid", *COLS).collect()
    every = np.array([r[1:] for r in rows.select("pid", *COLS).collect()])
    real = np.array([np.sort(np.sqrt(((every - r[1:]) ** 2).sum(1)))[1] for r in made])
    held = np.array([bounds[r.pid] for r in made])
    assert (held >= real).all() and np.median(held) < 2.5 * np.median(real)


def test_cleaners_without_minority_rows(labelled):
    normal = labelled.filter("Class = 0").withColumn("pid", F.col("txn_id"))
    assert resample.tomek_links(normal, COLS).count() == 380
    assert resample.edited_nearest_neighbours(normal, COLS).count() == 380


def test_spread_counts_numbers_every_unit(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, 5)], "owner long, g long")
    rows = resample.spread_counts(df, "owner", "g").collect()
    assert sorted(r.sid for r in rows) == list(range(8))
    assert sorted(r.owner for r in rows) == [1, 1, 1, 3, 3, 3, 3, 3]


def test_vectors_of_a_group_are_not_copied():
    # Made-up vectors in one block, as a search gets them.
    values = np.arange(12.0)
    table = pa.table({"vec": pa.ListArray.from_arrays(pa.array([0, 3, 6, 9, 12], pa.int32()), pa.array(values))})
    found = neighbours.vectors(table, 3)
    assert found.tolist() == values.reshape(4, 3).tolist()
    assert np.shares_memory(found, values)
    assert neighbours.vectors(table.slice(1, 2), 3).tolist() == [[3, 4, 5], [6, 7, 8]]
    assert neighbours.vectors(table.slice(0, 0), 3).shape == (0, 3)
