"""Multinomial logistic fits by Newton's method, several models in each pass over the rows.

A fit minimises the summed log loss plus half the squared weights (C = 1), with intercepts
left free.  Gradient methods need hundreds of passes when features differ much in scale;
Newton steps need about ten.  Tasks sum the first and second derivatives of their rows, Spark adds
them up class by class, and only these sums, whose size depends on features and
classes alone, reach the driver.

Second derivatives take nearly all of the time.  A model keeps those it has while its steps still
close in fast, and models that leave out one fold each start from one shared pass that takes them by fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.session import ship_package

#: Rows whose derivatives are taken at once.
BLOCK_ROWS = 2000
#: Second derivatives are kept while every step lowers what is left to gain by this factor.
FAST = 10.0


@dataclass
class SoftmaxModel:
    """Weights (class by feature, the intercept last) over the ``classes`` of its training rows.

    ``held_out`` is the fold that the fit leaves out (None: it takes every row).
    """

    classes: np.ndarray
    weights: np.ndarray
    held_out: int | None = None
    loss: float = np.inf
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    done: bool = False
    curvature: np.ndarray | None = None
    #: How much the last step was expected to lower the loss, times two.
    decrement: float = np.inf
    #: Whether the next pass takes second derivatives anew.
    curved: bool = True

    def takes(self, fold: np.ndarray) -> np.ndarray:
        """Which rows the sums of this model cover."""
        return fold != (-1 if self.held_out is None else self.held_out)

    def probabilities(self, x: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Chance of each class for rows of features followed by a one."""
        scores = x @ (self.weights if weights is None else weights).T
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def derivatives(self, x: np.ndarray, label: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Second derivatives (only if the pass takes them), first derivatives and loss side by side, one row per weight."""
        size = self.weights.size
        out = np.zeros((size, (size if self.curved else 0) + 2))
        tried = self.weights + self.step
        for at in range(0, len(x), BLOCK_ROWS):
            rows, n = x[at : at + BLOCK_ROWS], count[at : at + BLOCK_ROWS]
            p = self.probabilities(rows, tried)
            own = np.searchsorted(self.classes, label[at : at + BLOCK_ROWS])
            out[:, -1] -= n @ np.log(np.maximum(p[np.arange(len(rows)), own], 1e-300))
            if self.curved:
                spread = ((p * np.sqrt(n)[:, None])[:, :, None] * rows[:, None, :]).reshape(len(rows), size)
                out[:, :size] -= spread.T @ spread
                for c in range(len(self.classes)):
                    part = slice(c * x.shape[1], (c + 1) * x.shape[1])
                    out[part, part] += (rows * (n * p[:, c])[:, None]).T @ rows
            p[np.arange(len(rows)), own] -= 1.0
            out[:, -2] += ((p * n[:, None]).T @ rows).ravel()
        return out

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Takes the tried step if it lowers the loss, and works out the next; otherwise halves it."""
        tried = self.weights + self.step
        size = tried.size
        penalised = tried.copy()
        penalised[:, -1] = 0.0
        loss = sums[0, -1] + (penalised**2).sum() / 2
        fresh = self.curved
        if fresh:
            self.curvature = sums[:, :size]
        if loss > self.loss + 1e-10 * abs(self.loss):
            self.step, self.curved = self.step / 2, True
            return
        self.weights, self.loss = tried, loss
        # Only differences between intercepts matter, so their sum is held at zero.
        intercept = np.zeros(tried.shape)
        intercept[:, -1] = 1.0
        free = intercept.ravel()
        curvature = self.curvature + np.diag(1.0 - free) + np.outer(free, free)
        slope = sums[:, -2] + penalised.ravel() + free * tried[:, -1].sum()
        self.step = -np.linalg.solve(curvature, slope).reshape(tried.shape)
        before, self.decrement = self.decrement, -slope @ self.step.ravel()
        self.curved = self.decrement > before / FAST
        # A step by older second derivatives lands less close to the optimum.
        if self.decrement < (tolerance if fresh else tolerance * 1e-4):
            self.weights, self.done = self.weights + self.step, True


class FoldPart(SoftmaxModel):
    """A model whose sums cover the rows of its fold alone."""

    def takes(self, fold: np.ndarray) -> np.ndarray:
        return fold == self.held_out


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Features with a one behind them, labels, counts and folds of a batch."""
    features = batch.column("features")
    x = features.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    rest = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("label", "count", "fold"))
    return np.column_stack([x, np.ones(len(x))]), *rest


def _summed(rows: DataFrame, models: Sequence[SoftmaxModel]) -> list[np.ndarray]:
    """The derivatives of every model over all its training rows."""
    sent = [replace(model, curvature=None) for model in models]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x, label, count, fold = _matrix(batch)
            parts = [
                model.derivatives(*(a[model.takes(fold)] for a in (x, label, count)))
                for model in sent
            ]
            sums = parts if sums is None else [a + b for a, b in zip(sums, parts, strict=True)]
        for number, (model, matrix) in enumerate(zip(sent, sums or [])):
            # The weights of a class go together: adding up few long rows is much faster than many short ones.
            matrix = matrix.reshape(len(model.classes), -1)
            yield pa.RecordBatch.from_pydict(
                {"model": pa.array([number] * len(matrix), pa.int32()), "place": pa.array(range(len(matrix)), pa.int32()),
                 "sums": pa.array(list(matrix), pa.list_(pa.float64()))}
            )

    parts = rows.mapInArrow(run, "model int, place int, sums array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    out = [np.zeros((m.weights.size, (m.weights.size if m.curved else 0) + 2)) for m in models]
    for batch in parts.groupBy("model", "place").agg(total).toArrow().to_batches():
        numbers, places, sums = batch.columns
        for number, place, values in zip(numbers.to_pylist(), places.to_pylist(), sums, strict=True):
            out[number].reshape(len(models[number].classes), -1)[place] = values.values.to_numpy()
    return out


def fit_softmax(
    rows: DataFrame, models: Sequence[SoftmaxModel], tolerance: float = 1e-9, max_passes: int = 200
) -> None:
    """Fits the models from the weights they have, all in the same passes over the rows.

    ``rows`` holds ``features`` (array of doubles, no nulls), ``label``, ``count`` (how many
    such rows there are) and ``fold`` (0 or more), and is best a stored table.  An error, not a worse
    model, when ``max_passes`` do not reach the optimum.
    """
    ship_package(rows.sparkSession)
    for model in models:
        model.step, model.loss, model.done = np.zeros(model.weights.shape), np.inf, not model.weights.size
        model.curved = model.curvature is None
        model.decrement = 0.0 if model.curved else np.inf
    for _ in range(max_passes):
        left = [model for model in models if not model.done]
        if not left:
            return
        for model, sums in zip(left, _summed(rows, left), strict=True):
            model.advance(sums, tolerance)
    if not all(model.done for model in models):
        raise RuntimeError(f"the logistic fit did not converge in {max_passes} passes")


def share_curvature(rows: DataFrame, start: SoftmaxModel, models: Sequence[SoftmaxModel]) -> None:
    """Gives models that leave out a fold each the second derivatives at ``start``, the model of all rows.

    ``models`` has one for every fold.  Those that lack a class of ``start`` are left as they are.
    """
    ship_package(rows.sparkSession)
    parts = [FoldPart(start.classes, start.weights, model.held_out, step=np.zeros(start.weights.shape)) for model in models]
    sums = [part[:, :-2] for part in _summed(rows, parts)]
    total = np.sum(sums, axis=0)
    for model, own in zip(models, sums, strict=True):
        if len(model.classes) == len(start.classes):
            model.curvature = total - own


def held_out_hits(rows: DataFrame, models: Sequence[SoftmaxModel]) -> dict[int, tuple[int, int]]:
    """Per held-out fold: how many rows it has and how many the model gets right (ties to the smaller class)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, label, count, fold = _matrix(batch)
            found = []
            for model in models:
                own = fold == model.held_out
                right = np.zeros(own.sum(), bool)
                if len(model.classes) and own.any():
                    right = model.classes[model.probabilities(x[own]).argmax(axis=1)] == label[own]
                found.append((model.held_out, int(count[own].sum()), int(count[own][right].sum())))
            folds, n, hits = zip(*found, strict=True)
            yield pa.RecordBatch.from_pydict({"fold": pa.array(folds, pa.int32()), "n": list(n), "hits": list(hits)})

    ship_package(rows.sparkSession)
    counted = rows.mapInArrow(run, "fold int, n long, hits long").groupBy("fold").agg(F.sum("n"), F.sum("hits"))
    return {fold: (n, hits) for fold, n, hits in counted.collect()}
