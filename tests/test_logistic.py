"""Scores of the logistic models against counting by hand, and models that see one answer only."""

from __future__ import annotations

import numpy as np
import pytest

from funnelcast.operators import softmax
from funnelcast.operators.logistic import fit_binary_models, model_table, score_binary_models


def test_scores_count_weighted_cases(spark):
    models = model_table(spark, {(0, 1): np.array([-1.0, 2.0]), (0, 2): np.array([-1.0])})
    rows = [(0, 1, [1.0], 3), (0, 1, [0.0], 1), (0, 2, [1.0], 2), (0, 0, [0.0], 4), (7, 1, [1.0], 9)]
    got = {(r.src, r.dst): r for r in score_binary_models(spark.createDataFrame(rows, "src int, dst int, x array<double>, n int"), models).collect()}
    one = got[0, 1]
    assert set(got) == {(0, 1), (0, 2)}
    assert one.f_score == pytest.approx(100 * 2 * 3 / (2 * 3 + 2 + 1))
    assert one.weighted_precision == pytest.approx(100 * (3 / 5 * 4 + 4 / 5 * 6) / 10)
    assert one.weighted_recall == pytest.approx(70)
    assert got[0, 2].f_score == 0 and got[0, 2].weighted_recall == pytest.approx(80)


def test_counted_cases_equal_repeated_ones(spark):
    rng = np.random.default_rng(3)
    rows = [(1, [float(x)], [float(rng.random() < x / 4)], int(n)) for x in (0, 1, 2, 3) for n in rng.integers(1, 9, 5)]
    schema = "src int, x array<double>, reached array<double>, n long"
    counted = fit_binary_models(spark.createDataFrame(rows, schema), [2])
    repeated = fit_binary_models(spark.createDataFrame([(*r[:3], 1) for r in rows for _ in range(r[3])], schema), [2])
    np.testing.assert_allclose(counted[1, 2], repeated[1, 2], rtol=1e-6)


def test_no_model_without_both_answers(spark):
    cases = spark.createDataFrame([(1, [2.0], [1.0, 0.0]), (1, [3.0], [1.0, 1.0])], "src int, x array<double>, reached array<double>")
    assert set(fit_binary_models(cases, [4, 5])) == {(1, 5)}
    assert fit_binary_models(cases.limit(0), [4, 5]) == {}


def test_models_without_a_fold_share_second_derivatives(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 3))
    label = np.argmax(x @ rng.normal(size=(3, 3)) + rng.gumbel(size=(4000, 3)), axis=1).astype(float)
    rows = [(r.tolist(), c, 1, i % 5) for i, (r, c) in enumerate(zip(x, label.tolist()))]
    patterns = spark.createDataFrame(rows, "features array<double>, label double, count long, fold int").localCheckpoint()
    start = softmax.SoftmaxModel(np.arange(3.0), np.zeros((3, 4)))
    softmax.fit_softmax(patterns, [start])
    alone, shared = ([softmax.SoftmaxModel(start.classes, start.weights, k) for k in range(5)] for _ in range(2))
    softmax.fit_softmax(patterns, alone)
    softmax.share_curvature(patterns, start, shared)
    curved, summed = [], softmax._summed
    monkeypatch.setattr(softmax, "_summed", lambda rows, models: curved.append(sum(m.curved for m in models)) or summed(rows, models))
    softmax.fit_softmax(patterns, shared)
    assert sum(curved) == 0
    for one, other in zip(alone, shared, strict=True):
        np.testing.assert_allclose(one.weights, other.weights, atol=1e-6)
