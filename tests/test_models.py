"""Model jobs: optimality of the logistic fit, k-means acceptance rules, splits, least squares
and recovery of planted structure in per-transition models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from funnelcast.constants import AD_METRICS, TRAINING_END, TRAINING_START
from funnelcast.operators import softmax
from funnelcast.operators.softmax import SoftmaxModel, fit_softmax
from funnelcast.plans import engagement_models as em
from funnelcast.plans import segments, transition_models


def _softmax_l2_gd(x, y, k, steps=20000, lr=0.05):
    """Reference minimiser of summed multinomial log loss + |W|^2 / 2 (intercepts free), by gradient descent."""
    n, d = x.shape
    w = np.zeros((k, d))
    b = np.zeros(k)
    onehot = np.eye(k)[y]
    for _ in range(steps):
        z = x @ w.T + b
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        gw = (p - onehot).T @ x + w
        gb = (p - onehot).sum(axis=0)
        w -= lr * gw / n
        b -= lr * gb / n
    return w


def test_logistic_matches_reference_minimiser(spark):
    rng = np.random.default_rng(0)
    n, d, k = 300, 4, 3
    x = rng.normal(size=(n, d))
    true_w = rng.normal(size=(k, d))
    y = np.argmax(x @ true_w.T + rng.gumbel(size=(n, k)), axis=1)
    pdf = pd.DataFrame({"label": y.astype(float), "features": list(x), "count": 1, "fold": 0})
    model = SoftmaxModel(np.arange(3.0), np.zeros((k, d + 1)))
    fit_softmax(spark.createDataFrame(pdf), [model])
    np.testing.assert_allclose(model.weights[:, :-1], _softmax_l2_gd(x, y, k), atol=1e-5)


def test_large_fits_pass_over_all_rows_only_near_the_optimum(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.poisson(0.5, size=(12_000, len(em.FEATURES))).astype(float)
    y = np.argmax(x @ rng.normal(size=(x.shape[1], 3)) * 4 + rng.gumbel(size=(len(x), 3)), axis=1).astype(float)
    patterns = spark.createDataFrame(pd.DataFrame({"label": y, "features": list(x), "count": 1, "fold": 0})).localCheckpoint()
    passes, summed = [], softmax._summed
    monkeypatch.setattr(softmax, "_summed", lambda rows, models: passes.append(rows is patterns) or summed(rows, models))
    monkeypatch.setattr(em, "START_ROWS", len(x))
    whole = em.fit_all_rows(patterns)
    before = sum(passes)
    monkeypatch.setattr(em, "START_ROWS", 1_500)
    started = em.fit_all_rows(patterns)
    np.testing.assert_allclose(started.weights, whole.weights, atol=1e-5)
    assert sum(passes) - before <= 0.7 * before


def test_fold_models_stand_at_their_optimum(spark, sf001):
    folded = em.with_folds(em.training_table(spark, sf001))
    models = em.fit_folds(em.pattern_counts(folded))
    table = folded.toPandas()
    hits = {r[0]: r for r in em.cross_validate(em.training_table(spark, sf001))[0]}
    assert len(models) == 10
    for model in models:
        train, test = table[table.fold != model.held_out], table[table.fold == model.held_out]
        x = np.column_stack([train[list(em.FEATURES)].to_numpy(float), np.ones(len(train))])
        p = model.probabilities(x)
        assert model.classes.tolist() == sorted(set(train.label))
        gradient = (p - (train.label.to_numpy()[:, None] == model.classes)).T @ x
        gradient[:, :-1] += model.weights[:, :-1]
        assert np.abs(gradient).max() < 1e-4
        x = np.column_stack([test[list(em.FEATURES)].to_numpy(float), np.ones(len(test))])
        right = model.classes[model.probabilities(x).argmax(axis=1)] == test.label
        assert hits[model.held_out] == (model.held_out, len(test), pytest.approx(right.mean()))


def test_folds_are_balanced_within_labels(spark, sf001):
    rows = em.training_table(spark, sf001)
    folded = em.with_folds(rows).toPandas()
    for _, grp in folded.groupby("label"):
        g = grp.sort_values(["account_urn", "member_id"])
        assert g.fold.tolist() == [i % 10 for i in range(len(g))]


def test_holdout_split_is_repeatable_and_near_fraction(spark, sf001):
    a = em.engagement_holdout_split(spark, sf001).toPandas()
    b = em.engagement_holdout_split(spark, sf001).toPandas()
    m = a.merge(b, on=["account_urn", "member_id"])
    assert (m.split_x == m.split_y).all()
    share = (a.split == "test").mean()
    assert abs(share - 0.2) <= (0.05 if len(a) >= 1000 else 0.15)


def test_linear_fit_is_minimum_norm_least_squares(spark, sf001):
    got = em.engagement_linear_fit(spark, sf001).toPandas().set_index("feature")["coefficient"]
    t = em.training_table(spark, sf001).toPandas()
    x = t[list(em.FEATURES)].to_numpy(dtype=float)
    y = t["label"].to_numpy(dtype=float)
    xc = x - x.mean(axis=0)
    beta, *_ = np.linalg.lstsq(xc, y - y.mean(), rcond=None)
    np.testing.assert_allclose(got[list(em.FEATURES)].to_numpy(), beta, rtol=1e-6, atol=1e-8)
    assert got["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ beta, rel=1e-6, abs=1e-8)


def test_forest_importance_laws(spark, sf0001):
    got = em.engagement_forest_importances(spark, sf0001, trees=10).toPandas()
    assert len(got) == 30
    assert ((got.importance >= 0) & (got.importance <= 1)).all()
    assert got.importance.sum() == pytest.approx(1.0) or got.importance.sum() == 0


def test_segment_model_acceptance(spark, sf001):
    fit = segments.segment_model_fit(spark, sf001).toPandas()
    stats = pd.read_parquet(os.path.join(sf001, "ad_stats_daily.parquet"))
    day = pd.to_datetime(stats.date_partition, errors="coerce").dt.date
    t = stats[stats.member_id.notna() & (day >= TRAINING_START) & (day <= TRAINING_END)]
    sums = t.groupby(["account_id", "member_id"])[list(AD_METRICS)].sum(min_count=1).fillna(0.0).to_numpy(float)
    sd = sums.std(axis=0, ddof=1)
    z = np.where(sd > 0, (sums - sums.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    centers = np.array(fit.sort_values("segment").center.tolist())
    nearest = np.argmin(((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert fit["size"].sum() == len(z)
    for seg, row in fit.set_index("segment").iterrows():
        members = z[nearest == seg]
        assert len(members) == row["size"]
        if len(members):
            np.testing.assert_allclose(members.mean(axis=0), row["center"], rtol=1e-4, atol=1e-6)


def test_transition_models_find_planted_signal(spark, tmp_out):
    # Made-up weekly snapshots: members in stage 0 with many impressions move to stage 1 next week.
    rng = np.random.default_rng(1)
    rows = []
    start = dt.date(2021, 1, 4)
    for member in range(600):
        stage = 0
        for week in range(6):
            imp = int(rng.integers(0, 100))
            metrics = [imp] + [int(rng.integers(0, 3)) for _ in AD_METRICS[1:]]
            rows.append((1, member, start + dt.timedelta(days=7 * week), stage, *metrics))
            stage = 1 if (stage == 0 and imp > 70) else 0
    schema = "account_id bigint, member_id bigint, period date, segment int, " + ", ".join(f"{m} bigint" for m in AD_METRICS)
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(tmp_out, "segment_snapshots.parquet"))
    scores = transition_models.transition_engagement_models(spark, tmp_out).toPandas().set_index(["src", "dst"])
    assert scores.loc[(0, 1), "f_score"] > 80
    imps = transition_models.transition_importances(spark, tmp_out).toPandas().set_index(["src", "dst"])
    assert imps.loc[(0, 1), "impressions"] >= 50
    assert 86 <= imps.loc[(0, 1), list(AD_METRICS)].sum() <= 114


def test_cases_of_a_stage_are_dealt_into_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(transition_models, "TASK_CASES", 100)
    cases = spark.range(1000).selectExpr("cast(id % 2 as int) src", "id").coalesce(1)
    parts = transition_models.origin_cases(cases, 1, 500).rdd.glom().map(len).collect()
    assert sum(parts) == 500 and max(parts) <= 110


def test_choose_segment_count_reports_each_k(spark, sf0001):
    got = segments.choose_segment_count(spark, sf0001, ks=(2, 3)).toPandas()
    assert got.k.tolist() == [2, 3]
    assert (got.cost >= 0).all()
    assert got.cost.iloc[1] <= got.cost.iloc[0] * 1.5


def test_coefficient_summary_over_present_classes(spark, sf0001):
    got = em.engagement_coefficient_summary(spark, sf0001).toPandas()
    assert sorted(got.feature) == sorted(em.FEATURES)
    assert (got.var_pop >= 0).all()


def test_exported_scores_stand_beside_fitted_ones(spark, tmp_out):
    # Made-up panel: members in stage 0 with many impressions move to stage 1 next week, and always back after it.
    rng = np.random.default_rng(2)
    rows, cases, moved = [], 0, 0
    for member in range(300):
        stage = 0
        for week in range(5):
            impressions = int(rng.integers(0, 100))
            day = dt.date(2021, 2, 1) + dt.timedelta(days=7 * week)
            rows.append((1, member, day, stage, impressions, *[0] * (len(AD_METRICS) - 1)))
            following = int(stage == 0 and impressions > 70)
            if stage == 0 and week < 4:
                cases, moved = cases + 1, moved + following
            stage = following
    schema = "account_id bigint, member_id bigint, period date, segment int, " + ", ".join(f"{m} bigint" for m in AD_METRICS)
    spark.createDataFrame(rows + rows[:50], schema).write.parquet(os.path.join(tmp_out, "panel_snapshots.parquet"))
    dashes = ["-"] * 8
    sheets = [(1, "0", "-", '"75.5"', *dashes), (2, " 1", "40.0", "-", *dashes)]
    columns = "sheet_id bigint, src string, " + ", ".join(f"d{i} string" for i in range(10))
    spark.createDataFrame(sheets, columns).write.parquet(os.path.join(tmp_out, "score_sheet.parquet"))
    got = {(r.sheet_id, r.src, r.dst): r for r in transition_models.transition_scores_from_sheets(spark, tmp_out).collect()}
    assert set(got) == {(1, 0, 1), (2, 0, 1), (2, 1, 0)}
    both, model_only, sheet_only = got[1, 0, 1], got[2, 0, 1], got[2, 1, 0]
    assert (both.n_cases, both.positives, both.sheet_score) == (cases, moved, 75.5)
    assert both.model_score > 80 and both.difference == pytest.approx(both.model_score - 75.5)
    assert model_only.sheet_score is None and model_only.difference is None and model_only.model_score == both.model_score
    assert sheet_only.sheet_score == 40.0 and sheet_only.n_cases is None and sheet_only.model_score is None
