"""Hard negatives against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.llm import hard_negatives
from airgrid.llm.hard_negatives import AnchorTree

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank int"


def brute_force(rows, every=10, k=5):
    """The rule, pair by pair."""
    sound = {}
    for vec_id, vector, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            sound.setdefault(vec_id, (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    found = []
    for anchor, (label, a) in sound.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label) for i, (other, v) in sound.items() if i != anchor)
        for top, positive, _ in [x for x in scored if x[2]][:k]:
            fits = [(s, i) for s, i, same in scored if not same and 80 * -top <= 100 * -s <= 100 * -top]
            found += [(anchor, positive, n + 1, i, -top, -s) for n, (s, i) in enumerate(fits[:k])]
    return sorted(found)


def made_up(seed, n, dims=6, groups=4):
    """Vectors in tight groups, with labels that often disagree with them."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(groups, dims))
    vectors = centres[random.integers(0, groups, n)] + 0.05 * random.normal(size=(n, dims))
    return [(i, v.astype(np.float32).tolist(), int(random.integers(0, 3)), 0.0, 1) for i, v in enumerate(vectors)]


ODD = [
    (1000, None, 1, None, None), (1001, [1.0] * 6, None, None, None), (None, [1.0] * 6, 1, None, None), (1010, [float("nan")] * 6, 1, None, None),
    (1011, [None] * 6, 1, None, None), (1020, [float("inf")] + [0.0] * 5, 2, None, None), (1030, [], 1, None, None), (1031, [2.0], 1, None, None),
]


@pytest.mark.parametrize("waves", [1 << 15, 9])
@pytest.mark.parametrize("tree", [1 << 10, 4])
def test_equals_brute_force(spark, monkeypatch, waves, tree):
    monkeypatch.setattr(hard_negatives, "WAVE_ANCHORS", waves)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
    rows = made_up(1, 300)
    rows += [(400 + i, rows[7][1], i % 3, 0.0, 1) for i in range(60)]  # ties
    rows += ODD + [rows[0], rows[20]]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert found.dtypes[2] == ("rank", "int")


@pytest.mark.parametrize("rows", [[], ODD, [(0, [1.0, 2.0], 1, 0.0, 1)], made_up(2, 9)])
def test_few_rows(spark, rows):
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_tree_bounds_leave_out_far_rows():
    vectors = np.array([x[1] for x in made_up(3, 80, dims=16)]).round(2) * 100
    tree = AnchorTree(vectors[:30])
    exact = vectors @ vectors[:30].T
    low = np.full(30, np.quantile(exact, 0.97))
    scored = [np.stack(x) for x in tree.scored(vectors, low, np.full(30, np.inf))]
    found = np.concatenate(scored, axis=1)
    assert len(tree.levels) > 2
    assert sorted(map(tuple, found.T.tolist())) == sorted((i, j, int(exact[i, j])) for i, j in zip(*np.nonzero(exact >= low)))
