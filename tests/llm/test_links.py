"""Near-duplicate classes and components against comparisons of all pairs."""

import random

import numpy as np
import pytest

from fundlens.llm import embedding_dedup
from fundlens.llm.components import connected_components
from fundlens.llm.embedding_dedup import near_duplicate_vectors


def classes_of(ids, links):
    """Smallest reachable id of each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = classes_of({x for link in links for x in link}, links)
    assert found == {i: c for i, c in want.items() if any(i in link and link[0] != link[1] for link in links)}


@pytest.mark.parametrize("tile", [1500, 20])
def test_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[rng.integers(12)] * rng.uniform(0.1, 9) + rng.standard_normal(16) * rng.uniform(0, 0.6)).tolist() for _ in range(150)]
    vectors += vectors[:20] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1e-200] * 16, [1e-200] * 16, [1.0] * 15, [1e200] * 16]
    rows = [(i, v, None if i % 31 == 0 else i % 2, "x") for i, v in enumerate(vectors)]
    good = {i: np.array(v) / max(map(abs, v)) for i, v, label, _ in rows if label is not None and v and None not in v and any(v) and np.isfinite(v).all()}
    links = [(a, b) for a in good for b in good if a < b and rows[a][2] == rows[b][2] and len(good[a]) == len(good[b])
             and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.93]
    assert links
    low = classes_of(range(len(rows)), links)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (sum(i in link for link in links), low[i], low[i] == i) for i in range(len(rows))}


def test_rounding_bound_holds():
    rng = np.random.default_rng(4)
    unit = rng.standard_normal((300, 64)) * rng.exponential(1, 64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    whole, scale, error = embedding_dedup.quantise(unit)
    near = (whole * scale[:, None]) @ (whole * scale[:, None]).T
    assert (np.abs(unit @ unit.T - near) <= error[:, None] * (1 + error) + error + 1e-12).all()
