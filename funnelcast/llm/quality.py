"""Quality classifier learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: only good texts are trusted as labelled; the rest of the
corpus is a mixture of good and bad text in an estimated proportion.  A small neural
network over shape features of the whole text (repetition, capitals, symbols, word
lengths) minimises the non-negative unbiased risk

    prior * R_pos(good) + max(0, R_neg(unlabelled) - prior * R_neg(good)),

whose second term would otherwise turn negative once the network fits the good texts.

Null and empty texts count as texts without words and get a score like any other.  With
no trusted positives or no unlabelled rows nothing can be learnt: every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.common import per_text

FEATURES = (
    "log_words",
    "letters",
    "capitals",
    "digits",
    "spaces",
    "non_ascii",
    "exclamations",
    "bars",
    "marks",
    "stops",
    "word_length",
    "distinct_words",
    "repeated_words",
    "top_word",
)
_CLASS = np.zeros((256, 8))
for _i, _chars in enumerate(
    (
        b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b" \t\r\n\x0b\x0c",
        bytes(range(128, 256)),
        b"!?",
        b"|<>{}[]\\/_=",
        b"#$%&*+@^~",
    )
):
    _CLASS[list(_chars), _i] = 1.0


def shape_features(text: str | None) -> np.ndarray:
    """The ``FEATURES`` of one whole text, each about 0 to 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(len(FEATURES))
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = len(words)
    out[0] = np.log1p(n) / 10
    out[1:9] = counts @ _CLASS / len(data)
    out[9] = (counts[ord(".")] + counts[ord(",")]) / n
    out[10] = min(len(data) / n / 20, 2.0)
    distinct = len(set(words))
    out[11] = distinct / n
    out[12] = sum(map(bytes.__eq__, words, words[1:])) / n
    out[13] = (n - distinct) / n if n < 200 else 1 - min(1.0, distinct / n * np.log(n) / 5.3)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Standardisation and weights of the one-layer network; ``prior`` is the estimated share of good text."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability-like score of good text, 0 to 1."""
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(_with_one(np.tanh(_with_one(x) @ self.hidden)) @ self.output, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def fit_positive_unlabelled(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 12, steps: int = 600, seed: int = 7
) -> QualityModel:
    """Minimise the non-negative unbiased risk with sigmoid loss by full-batch Adam."""
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    positive, mixed = (_with_one(np.clip((x - mean) / scale, -8, 8)) for x in (good, unlabelled))
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (positive.shape[1], units)), rng.normal(0, 0.3, units + 1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]

    def forward(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layer = _with_one(np.tanh(x @ params[0]))
        return layer, 1 / (1 + np.exp(-np.clip(layer @ params[1], -30, 30)))

    def gradient(x: np.ndarray, layer: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * params[1][:-1] * (1 - layer[:, :-1] ** 2)
        return [x.T @ back, layer.T @ slope]

    for step in range(1, steps + 1):
        layer_p, p = forward(positive)
        layer_u, u = forward(mixed)
        slope_p, slope_u = p * (1 - p) / len(p), u * (1 - u) / len(u)
        if u.mean() - prior * p.mean() >= 0:
            # loss of a negative called good: its score; of a positive called bad: one minus its score
            g = [
                a + b
                for a, b in zip(
                    gradient(positive, layer_p, -2 * prior * slope_p), gradient(mixed, layer_u, slope_u), strict=True
                )
            ]
        else:  # the negative part went below zero: climb back instead of fitting it further
            g = [
                a - b
                for a, b in zip(
                    gradient(positive, layer_p, prior * slope_p), gradient(mixed, layer_u, slope_u), strict=True
                )
            ]
        for i, (p_i, (m, v)) in enumerate(zip(params, moments, strict=True)):
            m = 0.9 * m + 0.1 * g[i]
            v = 0.999 * v + 0.001 * g[i] ** 2
            moments[i] = (m, v)
            params[i] = p_i - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    return QualityModel(mean, scale, params[0], params[1], prior)


def _features(texts: list[str | None]) -> dict[str, list]:
    return {"features": [shape_features(t) for t in texts]}


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel | None:
    """Fit on at most ``sample_rows`` trusted positives and as many unlabelled texts, chosen by id hash.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  The bad ones only serve to
    estimate the prior, as their share among the labels.  Returns None without rows to learn from.
    """
    marks = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    share = marks.agg(F.avg((F.col("quality") == 1).cast("double")), F.count_if(F.col("quality") == 1)).first()
    if not share[1]:
        return None
    ids = docs.where("doc_id is not null").select("doc_id")
    order = F.xxhash64("doc_id")
    good = marks.where("quality = 1").join(ids, "doc_id", "left_semi").orderBy(order, "doc_id").limit(sample_rows)
    rest = ids.join(marks, "doc_id", "left_anti").distinct().orderBy(order, "doc_id").limit(sample_rows)
    chosen = good.select("doc_id", F.lit(True).alias("good")).unionByName(
        rest.select("doc_id", F.lit(False).alias("good"))
    )
    rows = per_text(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["good"], _features, "features array<double>"
    ).collect()
    good_x = np.array([r.features for r in rows if r.good])
    rest_x = np.array([r.features for r in rows if not r.good])
    if not len(good_x) or not len(rest_x):
        return None
    return fit_positive_unlabelled(good_x, rest_x, min(max(share[0], 0.05), 0.95))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``score`` of every document; 0.5 without a model."""

    def scores(texts: list[str | None]) -> dict[str, np.ndarray]:
        if model is None or not texts:
            return {"score": np.full(len(texts), 0.5)}
        return {"score": model.score(np.array([shape_features(t) for t in texts]))}

    return per_text(docs, keep, scores, "score double")
