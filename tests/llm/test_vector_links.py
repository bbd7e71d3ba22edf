"""Links of near vectors against all pairs, with equal vectors and vectors of other lengths among them."""

import numpy as np
from tillbook.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int, copies string"


def test_links_match_all_pairs_whatever_comes_first(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    made = [(centres[i % 60] + rng.normal(scale=0.05, size=16)).tolist() for i in range(400)]
    made += [made[5]] * 150 + [made[6]] * 3
    rows = [(i + 1, v, i % 2, "clash") for i, v in enumerate(made)]
    odd = [(0, [1.0, 2.0], 0, None), (900, [0.0] * 16, 0, None), (901, [0.0] * 16, 0, None), (902, None, 1, None),
           (903, [float("nan")] * 16, 1, None), (904, made[5], None, None), rows[0]]
    found = vectors.near_vectors(spark.createDataFrame(odd + rows, SCHEMA).coalesce(1)).collect()
    assert len(found) == len(odd) + len(rows)

    units = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    labels = np.arange(len(made)) % 2
    close = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(len(made), dtype=bool)
    low = np.arange(len(made))
    for _ in made:
        low = np.minimum(low, np.where(close, low[None, :], len(made)).min(axis=1))
    by_id = {r.vec_id: r for r in found}
    assert [by_id[i + 1].n_links for i in range(len(made))] == close.sum(axis=1).tolist()
    assert [by_id[i + 1].component_id for i in range(len(made))] == (low + 1).tolist()
    assert all(by_id[o[0]].n_links == 0 and by_id[o[0]].kept for o in odd[:-1])
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
