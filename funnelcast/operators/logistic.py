"""Yes-or-no logistic models, many of them in each pass over the cases.

Cases belong to a group (``src``) and say for every outcome whether it came true.  There is one
model per group and outcome, all fitted together by Newton's method: one pass sums the loss,
gradient and curvature of every model, and the driver takes the steps from these sums, which
hold a few hundred numbers a model whatever the number of cases.  Newton's method does not
depend on the scale of the features, so raw counts need some ten passes.  Scores come from
native expressions over the coefficients, again for all models in one pass.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.session import collect_bounded, ship_package, small_table

MAX_GROUPS = 1_000
MAX_PASSES = 200
#: A model is done when a full step would lower its loss by less than this share.
TOLERANCE = 1e-12

Key = tuple[int, int]


@dataclass
class Model:
    """Intercept and weights of one model, and the step that is being tried from them."""

    at: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(1))
    loss: float = np.inf
    done: bool = False

    def update(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take the tried step, or half of it next time if the loss rose; the intercept has no penalty."""
        tried = self.at + self.step
        penalty = np.r_[0.0, np.ones(len(tried) - 1)]
        loss += 0.5 * float(penalty @ tried**2)
        if loss > self.loss * (1 + TOLERANCE):
            self.step = self.step / 2
            self.done = not np.any(np.abs(self.step) > 1e-12 * (1 + np.abs(self.at)))
            return
        self.at, self.loss = tried, loss
        gradient = gradient + penalty * tried
        curvature = curvature + np.diag(penalty)
        scale = 1 / np.sqrt(np.maximum(np.diag(curvature), 1e-12))
        self.step = -scale * np.linalg.lstsq(curvature * np.outer(scale, scale), scale * gradient, rcond=None)[0]
        self.done = abs(float(gradient @ self.step)) <= TOLERANCE * (1 + loss)


def _loss_sums(cases: DataFrame, outcomes: Sequence[int], weights: dict[int, dict[int, np.ndarray]]) -> dict:
    """Per model: loss, gradient and curvature over all cases at the given weights, as one flat array."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[Key, np.ndarray] = {}
        for batch in batches:
            for src, group in batch.groupby("src"):
                if src not in weights:
                    continue
                x = np.column_stack([np.ones(len(group)), np.stack(group["x"].to_numpy())])
                reached, n = np.stack(group["reached"].to_numpy()), group["n"].to_numpy()
                for dst, w in weights[src].items():
                    z, y = x @ w, reached[:, outcomes.index(dst)]
                    p = np.exp(-np.logaddexp(0, -z))
                    loss, curvature = n @ (np.logaddexp(0, z) - y * z), (x * (n * p * (1 - p))[:, None]).T @ x
                    parts = np.r_[loss, x.T @ (n * (p - y)), curvature.ravel()]
                    sums[src, dst] = sums.get((src, dst), 0.0) + parts
        for (src, dst), values in sums.items():
            yield pd.DataFrame({"src": src, "dst": dst, "pos": np.arange(len(values)), "value": values})

    sums = cases.select("src", "x", "reached", "n").mapInPandas(partial, "src int, dst int, pos int, value double")
    by_place = sums.groupBy("src", "dst", "pos").agg(F.sum("value").alias("value"))
    in_order = F.array_sort(F.collect_list(F.struct("pos", "value"))).getField("value")
    lists = by_place.groupBy("src", "dst").agg(in_order.alias("values"))
    return {(r["src"], r["dst"]): np.array(r["values"]) for r in collect_bounded(lists, MAX_GROUPS**2, "models")}


def fit_binary_models(
    cases: DataFrame, outcomes: Sequence[int], wanted: Collection[Key] | None = None
) -> dict[Key, np.ndarray]:
    """Intercept and weights per (src, dst) whose cases include both labels.

    ``cases`` holds ``src``, features ``x`` (doubles, no nulls), ``reached`` (0 or 1 per entry of
    ``outcomes``) and optionally ``n``, how many such cases there are; it is best a stored table.
    ``wanted`` limits the models; without it every outcome but the group itself gets one.  Each
    model minimises the summed log loss plus half the squared norm of its weights.
    """
    ship_package(cases.sparkSession)
    if "n" not in cases.columns:
        cases = cases.withColumn("n", F.lit(1).cast("long"))
    positives = F.array(*[F.sum(F.col("reached")[i] * F.col("n")) for i in range(len(outcomes))])
    counts = cases.groupBy("src").agg(F.sum("n").alias("n"), positives.alias("positives"), F.max(F.size("x")).alias("size"))
    models: dict[Key, Model] = {}
    for r in collect_bounded(counts, MAX_GROUPS, "groups of cases"):
        for dst, k in zip(outcomes, r["positives"], strict=True):
            asked = dst != r["src"] if wanted is None else (r["src"], dst) in wanted
            if asked and 0 < k < r["n"]:
                models[r["src"], dst] = Model(np.zeros(1 + r["size"]), np.zeros(1 + r["size"]))
    for _ in range(MAX_PASSES):
        weights: dict[int, dict[int, np.ndarray]] = {}
        for (src, dst), model in models.items():
            if not model.done:
                weights.setdefault(src, {})[dst] = model.at + model.step
        if not weights:
            return {key: model.at for key, model in models.items()}
        for key, sums in _loss_sums(cases, outcomes, weights).items():
            size = len(models[key].at)
            models[key].update(float(sums[0]), sums[1 : 1 + size], sums[1 + size :].reshape(size, size))
    raise RuntimeError(f"the models did not converge in {MAX_PASSES} passes")


def model_table(spark: SparkSession, fitted: dict[Key, np.ndarray]) -> DataFrame:
    """The fitted models as rows: ``src``, ``dst``, ``base`` (intercept) and ``weights``, marked for broadcast."""
    rows = [(src, dst, float(w[0]), w[1:].tolist()) for (src, dst), w in fitted.items()]
    return small_table(
        spark.createDataFrame(rows, "src int, dst int, base double, weights array<double>"), MAX_GROUPS**2, "models"
    )


def log_odds(x: str = "x") -> Column:
    """Log odds of a case beside its model's ``base`` and ``weights`` (features without a weight add nothing)."""
    terms = F.zip_with(x, "weights", lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    return F.aggregate(terms, F.col("base"), lambda total, term: total + term)


def score_binary_models(cases: DataFrame, models: DataFrame) -> DataFrame:
    """Precision, recall and F-scores, in percent, of all models over ``cases`` (``src``, ``dst``, ``x``, optionally ``n``).

    A case counts for every model of its group.  ``f_score`` is that of the cases that went to
    the model's ``dst``, 0 if none was rightly foretold; the ``weighted_`` scores average both
    answers by how often they are true.
    """
    n = F.col("n") if "n" in cases.columns else F.lit(1)
    went, foretold = F.col("went") == F.col("dst"), log_odds() > 0
    both = cases.withColumnRenamed("dst", "went").join(models, "src")
    cells = {"tp": went & foretold, "fp": ~went & foretold, "fn": went & ~foretold, "tn": ~went & ~foretold}
    counts = both.groupBy("src", "dst").agg(*[F.sum(F.when(cell, n).otherwise(0)).alias(name) for name, cell in cells.items()])
    tp, fp, fn, tn = (F.col(c) for c in cells)

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    def weighted(yes: Column, no: Column) -> Column:
        return 100.0 * (yes * (tp + fn) + no * (tn + fp)) / (tp + fn + tn + fp)

    f_yes, f_no = share(2 * tp, 2 * tp + fp + fn), share(2 * tn, 2 * tn + fp + fn)
    return counts.select(
        "src",
        "dst",
        (100.0 * f_yes).alias("f_score"),
        weighted(share(tp, tp + fp), share(tn, tn + fn)).alias("weighted_precision"),
        weighted(share(tp, tp + fn), share(tn, tn + fp)).alias("weighted_recall"),
        weighted(f_yes, f_no).alias("weighted_f_score"),
    )
