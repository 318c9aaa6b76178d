"""Linked vectors against all cosines."""

import numpy as np

from cohortlens.llm.near_vectors import near_vectors, nearest_point


def test_links_match_all_cosines(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    vectors = [(centres[i % 30] + random.normal(scale=0.05, size=16)).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    labels = [i % 30 % 2 for i in range(300)] + [0, 1, 1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, vectors[0], [1.0, 2.0]]
    rows = [(i, v, l, i) for i, (v, l) in enumerate(zip(vectors + odd, labels + [0] * 6 + [None, 0]))]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n int")).collect()}

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    assert [got[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert [got[i].component_id for i in range(len(vectors))] == reach.argmax(axis=1).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(vectors), len(rows)))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(4).normal(scale=2, size=(500, 8))
    found = nearest_point(points)
    assert ((found * 2) % 1 == 0).all() and (found.sum(axis=1) % 2 == 0).all()
    assert (np.linalg.norm(points - found, axis=1) <= 1 + 1e-9).all()  # no point is further from the lattice


def test_two_vectors_under_one_id_count_as_one(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 label")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1)]
