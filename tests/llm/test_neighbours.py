"""Links between embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from attrition.llm import neighbours


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    vectors = np.repeat(centres, 5, axis=0) + 0.12 * rng.standard_normal((200, 16))
    vectors[:60] = centres[0] + 0.05 * rng.standard_normal((60, 16))  # one large group
    vectors[199] = vectors[198]
    rows = [(i, [float(x) for x in v], i % 2, "x") for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(200, None, 1, "x"), (201, [0.0] * 16, 1, "x"), (202, [float("nan")] * 16, 1, "x"), (203, [None] * 16, 1, "x"), (204, rows[0][1], None, "x"), (205, [1.0], 1, "x")]
    found = {r.vec_id: r for r in neighbours.link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, keys string")).collect()}

    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in range(200)])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.9 * linked.sum()
    assert all(found[i].component_id == i % 2 for i in range(60))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(200, 206))


@pytest.mark.parametrize("threshold", [0.93, 0.8, -1.0])
@pytest.mark.parametrize("total", [10_000, 10_000_000])
def test_pairs_at_the_threshold_meet(threshold, total):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(rng.standard_normal((3000, 64)) + 0.5)
    aside = rng.standard_normal(vectors.shape)
    aside = unit(aside - (aside * vectors).sum(axis=1, keepdims=True) * vectors)
    others = threshold * vectors + (1 - threshold**2) ** 0.5 * aside
    quantiser = neighbours.fit_quantiser(vectors, total, threshold, steps=3)
    keys, other_keys = quantiser.keys(vectors), quantiser.keys(others)
    meet = (keys == other_keys)[:, : quantiser.tables].any(axis=1)
    differing = sum(np.bitwise_count(a ^ b) for a, b in zip(quantiser.codes(keys), quantiser.codes(other_keys), strict=True))
    assert (meet & (differing <= quantiser.radius)).mean() >= 0.97


def test_shared_and_missing_ids(spark):
    east, north = [1.0, 0.0, 0.1], [0.0, 1.0, 0.1]
    rows = [(7, east, 1), (7, north, 1), (3, north, 1), (9, [1.0, 0.01, 0.1], 1), (None, east, 1), (9, [1.0, 0.01, 0.1], 1)]
    found = neighbours.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found)
    assert got == [(0, 0, 0, True), (3, 1, 3, True), (7, 1, 3, False), (7, 2, 7, True), (9, 2, 7, False), (9, 2, 7, False)]


def test_empty_table(spark):
    assert neighbours.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
