"""Models of later stages sit at their optimum, and rankings follow the probabilities."""

from __future__ import annotations

import numpy as np

from funnelcast.operators.logistic import fit_binary_models
from funnelcast.plans.member_ranking import later_stage_rows, member_transition_explanations, member_transition_ranking
from funnelcast.session import read_table


def test_fitted_models_have_no_gradient_left(spark, sf001):
    snapshots = read_table(spark, sf001, "segment_snapshots")
    stages = sorted(r[0] for r in snapshots.select("segment").where("segment is not null").distinct().collect())
    cases = later_stage_rows(snapshots, stages).where("not latest").cache()
    models = fit_binary_models(cases, stages)
    table = cases.toPandas()
    eligible = 0
    for src, group in table.groupby("src"):
        x = np.column_stack([np.ones(len(group)), np.stack(group["x"])])
        reached = np.stack(group["reached"])
        for i, dst in enumerate(stages):
            if dst == src or not 0 < reached[:, i].sum() < len(group):
                assert (src, dst) not in models
                continue
            eligible += 1
            w = models[src, dst]
            p = 1 / (1 + np.exp(-x @ w))
            gradient = x.T @ (p - reached[:, i]) + np.r_[0.0, w[1:]]
            assert np.abs(gradient).max() < 1e-3 * np.abs(x).sum(axis=0).max() ** 0.5
    assert eligible == len(models) > 0


def test_every_pair_is_ranked_once_per_stage(spark, sf0001):
    got = member_transition_ranking(spark, sf0001).toPandas()
    assert not got.duplicated(["account_id", "member_id", "dst"]).any()
    assert got["probability"].between(0, 1).all()
    for _, group in got.groupby(["src", "dst"]):
        ordered = group.sort_values(["probability", "account_id", "member_id"], ascending=[False, True, True])
        assert list(ordered["rank"]) == list(range(1, len(group) + 1))


def test_contributions_add_up_to_the_log_odds(spark, sf0001):
    key = ["account_id", "member_id", "src", "dst"]
    parts = member_transition_explanations(spark, sf0001).toPandas()
    assert not parts.duplicated([*key, "metric"]).any()
    ranked = member_transition_ranking(spark, sf0001).toPandas().set_index(key)["probability"]
    total = parts.groupby(key)["contribution"].sum()
    assert len(total) * 14 == len(parts) and total.index.sort_values().equals(ranked.index.sort_values())
    constant = np.log(ranked / (1 - ranked)) - total
    spread = constant.groupby(["src", "dst"]).agg(lambda values: values.max() - values.min())
    assert spread.max() < 1e-6
