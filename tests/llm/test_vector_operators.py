"""Vector operators against brute force on small made-up vectors, odd ones included."""

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm.neighbours import fit_lists, nearest_neighbours
from tripflow.llm.vector_dedup import link_vectors
from tripflow.llm.whitening import fixed_point, whiten


def vectors(spark, count=400, width=16):
    random = np.random.default_rng(2)
    points = random.normal(size=(count, width)).astype(np.float32)
    points[count // 2 :] = points[: count - count // 2] + random.normal(size=(count - count // 2, width)) * 0.05
    points[5] = points[4]
    odd = [(1000, None), (1001, [0.0] * width), (1002, [None] + [1.0] * (width - 1)), (1003, [float("nan")] * width), (1004, [float("inf")] * width), (1005, [1.0, 2.0]), (1006, [])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    return points.astype(np.float64), spark.createDataFrame([(*r, "kept") for r in rows], "vec_id long, embedding array<float>, name string")


def test_neighbours_are_nearly_all_found(spark):
    points, table = vectors(spark)
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    for q in range(0, 400, 20):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and all(s == distance[v] for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(400), distance))[:5].tolist()))
    assert hits >= 0.9 * 100 and len(rows) == 100
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_few_vectors_are_all_neighbours(spark):
    points, _ = vectors(spark, 11)
    points[6:] += 100  # two lists far apart
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, F.lit(True), k=10).collect()
    assert {(r.query_id, r.vec_id) for r in rows} == {(i, j) for i in range(11) for j in range(11) if i != j}


def test_copies_do_not_use_up_probes():
    points = np.random.default_rng(4).normal(size=(400, 8))
    points[:300] = points[0]
    index = fit_lists(points, 40)
    assert len(np.unique(index.centres, axis=0)) == len(index.centres)
    sizes = np.bincount(index.nearest_lists(points, 1)[:, 0], minlength=len(index.centres))
    sizes[index.nearest_lists(points[:1], 2)[0, 1]] = 0
    assert all(len(lists) == 3 and (sizes[lists] > 0).all() for lists in index.lists_to_probe(points[:1], sizes, 3, 1))


def test_links_equal_brute_force(spark):
    points, table = vectors(spark)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(400)
    for _ in range(400):
        root = np.minimum(root, np.where(near, root, 400).min(1))
    got = {r.vec_id: r for r in link_vectors(table).collect()}
    assert len(got) == 407
    assert [got[i].n_links for i in range(400)] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(400)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1007))
    assert link_vectors(table.limit(0)).count() == 0


def whole_numbers(spark, points):
    """Vectors with columns whose names clash with those the operator uses inside."""
    return spark.createDataFrame([(i, None if p is None else [int(x) for x in p], 7, "kept") for i, p in enumerate(points)], "vec_id long, x array<long>, n long, cell string")


def test_whitening_equals_the_covariance(spark):
    random = np.random.default_rng(8)
    points = (random.normal(size=(300, 6)) * [400, 300, 50, 9, 3, 1] + 1e6).round().astype(np.int64)
    points = np.column_stack([points, points[:, 0] + 5, np.full(300, 12)])  # one column depends on another, one never changes
    table = whole_numbers(spark, [*points, None, [], [1, 2], points[7], points[7]])
    rows = whiten(table, 16).collect()
    different = np.unique(points, axis=0)
    centred = different - different.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(different))
    values, directions = values[::-1][:6], directions[:, ::-1][:, :6]
    assert len(rows) == 302 * 6 and {r.n for r in rows} == {len(different)} and max(r.identity_error for r in rows) < 1e-9
    got = np.zeros((305, 6))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-6
    want = (points - different.mean(0)) @ directions / np.sqrt(values)
    signs = np.sign((want * got[:300]).sum(0))
    assert np.abs(want - got[:300] * signs).max() < 1e-6 and np.array_equal(got[303], got[7])
    exact = {r.vec_id: r.deviation for r in rows}
    sums, n = different.sum(0).tolist(), len(different)
    assert exact[7] == exact[304] == sum((n * x - s) ** 2 for x, s in zip(points[7].tolist(), sums, strict=True))


def test_whitening_without_spread(spark):
    for points in ([], [None], [[3, 4]], [[3, 4], [3, 4]]):
        assert whiten(whole_numbers(spark, points)).count() == 0


def test_fixed_point_leaves_out_what_it_cannot_hold(spark):
    odd = [[1.5, -0.3], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e30, 1.0], []]
    table = spark.createDataFrame([(x,) for x in odd], "v array<float>").select(fixed_point("v", 64, 10).alias("x"))
    assert [r.x for r in table.collect()] == [[106, -10], None, None, None, None, None, []]
