"""Forest importances: planted structure, exact cuts, and the same answer when large nodes are split across tasks."""

from __future__ import annotations

import numpy as np
import pytest

from funnelcast.operators import forest


def _importance_by_hand(x, label, weight):
    """Impurity decrease of one cut, the best of all, by trying each."""

    def purity(own):
        sums = np.bincount(label[own], weight[own])
        return (sums**2).sum() / max(sums.sum(), 1)

    whole = purity(np.ones(len(x), bool))
    cuts = [(f, v) for f in range(x.shape[1]) for v in np.unique(x[:, f])[:-1]]
    return max(purity(x[:, f] <= v) + purity(x[:, f] > v) - whole for f, v in cuts)


def test_a_tree_takes_the_best_cuts_until_leaves_are_pure():
    rng = np.random.default_rng(3)
    x, weight = rng.integers(0, 6, (200, 3)), rng.integers(1, 4, 200)
    label = (x[:, 0] > 2).astype(int)
    one_cut = forest.grow(x, label, weight, 3, rng)
    assert one_cut[0] == pytest.approx(_importance_by_hand(x, label, weight)) and not one_cut[1:].any()
    # Leaves are pure, so the whole impurity is explained, however deep the tree gets.
    label = (x[:, 0] + x[:, 1] + x[:, 2]) % 3
    sums = np.bincount(label, weight)
    assert forest.grow(x, label, weight, 2, rng).sum() == pytest.approx(weight.sum() - (sums**2).sum() / weight.sum())


def test_large_nodes_split_across_tasks_like_small_ones(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 20, (3000, 4)), np.full(3000, 7)])
    label = np.where(x[:, 0] > 9, 2.0, np.where(x[:, 1] > 12, 1.0, 0.0))
    rows = [(r.tolist(), float(c), int(n)) for r, c, n in zip(x.astype(float), label, rng.integers(1, 5, 3000))]
    patterns = spark.createDataFrame(rows, "features array<double>, label double, count long").localCheckpoint()
    whole = forest.forest_importances(patterns, [0.0, 1.0, 2.0], 5, trees=12)
    monkeypatch.setattr(forest, "NODE_ROWS", 400)
    monkeypatch.setattr(forest, "TASK_ROWS", 1_000)
    sizes, grow = [], forest._best_cuts
    monkeypatch.setattr(forest, "_best_cuts", lambda *a: sizes.append(len(a[3])) or grow(*a))
    parted = forest.forest_importances(patterns, [0.0, 1.0, 2.0], 5, trees=12)
    assert sizes and whole.sum() == pytest.approx(1) and parted.sum() == pytest.approx(1)
    assert whole[4] == parted[4] == 0 and whole[:2].sum() > 0.8
    np.testing.assert_allclose(parted, whole, atol=0.12)


def test_one_class_has_no_importances(spark):
    patterns = spark.createDataFrame([([1.0, 2.0], 0.0, 3), ([2.0, 2.0], 0.0, 1)], "features array<double>, label double, count long")
    assert forest.forest_importances(patterns, [0.0], 2, trees=3).tolist() == [0.0, 0.0]
