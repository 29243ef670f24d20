from __future__ import annotations

import numpy as np
import pytest

from farebox.llm import pivot_index


def brute_force(ids: list[int], vectors: list) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of each vector, over all pairs."""
    good = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    x = np.array([vectors[i] for i in good], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    component = {i: i for i in ids}
    label = np.array([ids[i] for i in good])
    while True:
        low = np.array([label[row].min() for row in near])
        if (low == label).all():
            break
        label = low
    component |= {ids[i]: int(c) for i, c in zip(good, label)}
    links = dict.fromkeys(ids, 0) | {ids[i]: int(n) - 1 for i, n in zip(good, near.sum(1))}
    return {i: (links[i], component[i]) for i in ids}


def around(draw: np.random.Generator, centre: np.ndarray, cosine: float) -> np.ndarray:
    other = draw.normal(size=centre.shape)
    other -= other @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def sample(seed: int) -> list:
    """Random vectors; near copies at many distances; a large group of near copies, one of equal ones, and odd rows."""
    draw = np.random.default_rng(seed)
    base = [v / np.linalg.norm(v) for v in draw.normal(size=(600, 64))]
    near = [around(draw, base[i], c) for i, c in enumerate(np.linspace(0.88, 1, 300))]
    crowd = [around(draw, base[-1], 0.98) for _ in range(250)]
    odd = [None, [], [0.0] * 64, [1.0, None] * 32, [float("nan")] * 64, [float("inf")] + [1.0] * 63]
    return [v.astype(np.float32).tolist() for v in [*base, *near, *crowd, *[base[0]] * 200, 3 * base[0]]] + odd


@pytest.mark.parametrize("block", [4096, 40])
def test_links_equal_all_pairs_but_for_a_few(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    vectors = sample(block)
    ids = np.random.default_rng(1).permutation(len(vectors)).tolist()
    df = spark.createDataFrame(list(zip(ids, vectors, ids)), "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: r for r in pivot_index.near_duplicate_vectors(df).collect()}
    want = brute_force(ids, vectors)
    assert len(got) == len(vectors) and all(got[i].n_links <= want[i][0] for i in ids)
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert np.mean([got[i].component_id == want[i][1] for i in ids]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_few_rows_null_ids_and_lengths(spark):
    rows = [(5, [1.0, 0.0]), (2, [2.0]), (None, [1.0, 0.1]), (9, [0.0, 1.0]), (9, [0.0, 1.0]), (4, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, pivot_index.near_duplicate_vectors(df).collect()), key=repr)
    assert got == sorted([(5, 2, 2, False), (2, 2, 2, True), (None, 2, 2, False), (9, 1, 9, True), (9, 1, 9, True), (4, 0, 4, True)], key=repr)
    assert pivot_index.near_duplicate_vectors(df.limit(0)).count() == 0
    assert pivot_index.near_duplicate_vectors(df.where("vec_id = 4")).collect()[0].kept
