"""Vector links against all cosines, on random made-up vectors."""

import numpy as np

from custometry.llm.lattice import NEIGHBOURS, nearest_cells, nearest_points
from custometry.llm.vector_dedup import link_vectors


def test_lattice_decoding_finds_the_nearest_point():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 8)) * 3
    points = nearest_points(x)
    own = ((x - points) ** 2).sum(1)
    others = ((x[:, None] - (points[:, None] + NEIGHBOURS)) ** 2).sum(2)
    assert len(NEIGHBOURS) == 240 and (own <= others.min(1) + 1e-9).all() and own.max() <= 1 + 1e-9
    assert (nearest_points(points) == points).all()
    cells, distances = nearest_cells(x, 3)
    assert np.allclose(np.sort(distances[:, 1:], 1), np.sort(others, 1)[:, :3])


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(120, 48))
    near = base[rng.integers(0, 120, 700)]
    near = near + rng.normal(size=near.shape) * rng.uniform(0.05, 0.6, (700, 1))
    vectors = np.concatenate([base, near, np.tile(base[:1], (30, 1)), base[:5] * 1e-150])
    rows = [(i + 10, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 48, [float("nan")] + [1.0] * 47, [None] + [1.0] * 47, [float("inf")] + [1.0] * 47, [1.0, 2.0]]
    rows += [(i, v, 0, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int, n_links int")
    found = {r.vec_id: r for r in link_vectors(table).collect()}
    assert len(found) == len(rows) and all(found[i].n_links == 0 and found[i].kept for i in range(len(odd)))
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    links = linked.sum(1) - 1
    got = np.array([found[i + 10].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.999 * links.sum() > 1000
    root = np.arange(len(vectors))
    while (root != (lowest := np.where(linked, root, len(root)).min(1))).any():
        root = lowest
    assert np.mean([found[i + 10].component_id == root[i] + 10 for i in range(len(vectors))]) > 0.995


def test_float_vectors_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.1]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert found == {None: (0, None, True), 4: (1, 2, False), 2: (1, 2, True)}
    assert link_vectors(table.where("false")).count() == 0
