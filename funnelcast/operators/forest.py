"""Feature importances of a random forest whose trees stay on the executors.

A forest grown until its leaves are pure has about as many nodes as rows in every tree, far more
than one machine should hold.  Here large nodes are split by histograms that Spark adds up over
all tasks.  Once a node has few enough rows, they are shuffled to one task, which grows the rest
of that tree below it.  Only the splits of large nodes and the importances reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.session import checkpointed, ship_package, spread_by

#: Rows below which one task grows the rest of a tree.
NODE_ROWS = 500_000
#: Rows of all trees that one task grows.
TASK_ROWS = 500_000
#: Values between which the histograms of large nodes tell apart.
BINS = 32


@dataclass
class TreeTop:
    """The splits of a tree's large nodes: rows above ``cut`` go to the node after ``left``, others to ``left``."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, cut: float) -> tuple[int, int]:
        """Splits a node and returns its children."""
        left = len(self.feature)
        self.feature[node], self.cut[node], self.left[node] = feature, cut, left
        for values, blank in ((self.feature, -1), (self.cut, 0.0), (self.left, 0)):
            values += [blank, blank]
        return left, left + 1

    def nodes(self, x: np.ndarray) -> np.ndarray:
        """The lowest known node of every row."""
        feature, cut, left = np.array(self.feature), np.array(self.cut), np.array(self.left)
        node = np.zeros(len(x), int)
        rows = np.arange(len(x))
        while len(rows := rows[feature[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = left[at] + (x[rows, feature[at]] > cut[at])
        return node


def cut_gains(counts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a cut behind each value lowers the Gini impurity by, times the node's weight.

    ``counts`` holds the weight of each class by node and value, in this order; ``owner`` is the
    node of each row.  No cut is possible behind a node's last value: its gain is -1.  Also returns
    the place of the best cut of every node.
    """
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    last = np.append(first[1:], len(owner)) - 1
    sizes = last - first + 1
    left = counts.cumsum(axis=0)
    left -= np.repeat(left[first] - counts[first], sizes, axis=0)
    total = left[last]
    right = np.repeat(total, sizes, axis=0) - left

    def purity(weights: np.ndarray) -> np.ndarray:
        return (weights**2).sum(axis=1) / np.maximum(weights.sum(axis=1), 1)

    gains = np.maximum(purity(left) + purity(right) - np.repeat(purity(total), sizes), 0.0)
    gains[last] = -1.0
    hits = np.flatnonzero(gains == np.repeat(np.maximum.reduceat(gains, first), sizes))
    return gains, hits[np.unique(owner[hits], return_index=True)[1]]


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, tries: int, rng: np.random.Generator) -> np.ndarray:
    """Impurity decrease by feature of a tree that is grown until its leaves are pure or cannot be split.

    Every node takes the best cut of ``tries`` random features, or of the first further one that has any.
    """
    features, classes = x.shape[1], int(label.max()) + 1
    importance = np.zeros(features)
    node = np.zeros(len(x), int)
    while True:
        # Pure nodes are leaves.
        mixed = np.bincount(node, np.bincount(node * classes + label)[node * classes + label] != np.bincount(node)[node]) > 0
        keep = mixed[node]
        if not keep.any():
            return importance
        x, label, weight = x[keep], label[keep], weight[keep]
        node = np.unique(node[keep], return_inverse=True)[1]
        nodes = int(node.max()) + 1
        order = rng.random((nodes, features)).argsort(axis=1)
        gain, feature, cut = np.full(nodes, -1.0), np.zeros(nodes, int), np.zeros(nodes)
        rows = np.arange(len(x))
        for turn in range(features):
            if turn >= tries:
                rows = rows[gain[node[rows]] < 0]
            if not len(rows):
                break
            at = node[rows]
            value = x[rows, order[at, turn]].astype(np.int64)
            width = int(value.max()) + 1
            places, place = np.unique(at * width + value, return_inverse=True)
            counts = np.bincount(place * classes + label[rows], weight[rows], len(places) * classes).reshape(-1, classes)
            gains, best = cut_gains(counts, places // width)
            best = best[gains[best] > gain[places[best] // width]]
            owner = places[best] // width
            gain[owner], feature[owner], cut[owner] = gains[best], order[owner, turn], places[best] % width
        importance += np.bincount(feature, np.maximum(gain, 0.0), features)
        keep = gain[node] >= 0
        x, label, weight, node = x[keep], label[keep], weight[keep], node[keep]
        if not len(x):
            return importance
        node = node * 2 + (x[np.arange(len(x)), feature[node]] > cut[node])


def _drawn(
    batches: Iterable[pa.RecordBatch], classes: np.ndarray, tops: Sequence[TreeTop], seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per tree: its number and the node, features, class and weight of the rows in its sample of this task's rows."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    x = np.vstack([b.column("features").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1).astype(np.int32) for b in held])
    label, count = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in held]) for c in ("label", "count"))
    label = np.searchsorted(classes, label)
    for tree, top in enumerate(tops):
        # Equal rows are drawn together; the same rows are drawn in every pass.
        weight = np.random.default_rng([seed, TaskContext.get().partitionId(), tree]).poisson(count)
        own = weight > 0
        yield tree, top.nodes(x[own]), x[own], label[own], weight[own]


def _best_cuts(
    rows: DataFrame, classes: np.ndarray, tops: Sequence[TreeTop], tried: dict[tuple[int, int], np.ndarray], edges: list[np.ndarray], seed: int
) -> dict[tuple[int, int], tuple]:
    """Per large node, its best cut by the features to be tried: gain, feature, value and rows on both sides."""
    wide = len(classes) + 1
    cells = (BINS + 1) * wide

    def histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, x, label, weight in _drawn(batches, classes, tops, seed):
            for at in np.unique(node):
                if (tree, int(at)) not in tried:
                    continue
                rows = np.flatnonzero(node == at)
                found = []
                for feature in tried[tree, int(at)]:
                    spot = np.searchsorted(edges[feature], x[rows, feature]) * wide
                    sums = np.bincount(spot + label[rows], weight[rows], cells)
                    found.append(sums + np.bincount(spot + wide - 1, minlength=cells))
                yield pa.RecordBatch.from_pydict(
                    {"tree": pa.array([tree] * len(found), pa.int32()), "node": pa.array([int(at)] * len(found), pa.int32()),
                     "feature": pa.array(tried[tree, int(at)], pa.int32()), "sums": pa.array(found, pa.list_(pa.float64()))}
                )

    def cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, node, feature, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.array(sums).reshape(-1, wide)
                taken = np.flatnonzero(counts[:, -1])
                gains, best = cut_gains(counts[taken, :-1], np.zeros(len(taken), int))
                if gains[best[0]] >= 0:
                    left = counts[: taken[best[0]] + 1, -1].sum()
                    cut = float(edges[feature][taken[best[0]]])
                    out.append((tree, node, feature, cut, float(gains[best[0]]), int(left), int(counts[:, -1].sum() - left)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    names = ["tree", "node", "feature", "cut", "gain", "below", "above"]
    total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    sums = rows.mapInArrow(histograms, "tree int, node int, feature int, sums array<double>").groupBy("tree", "node", "feature").agg(total)
    best: dict[tuple[int, int], tuple] = {}
    for r in sums.mapInArrow(cuts, "tree long, node long, feature long, cut double, gain double, below long, above long").collect():
        best[r.tree, r.node] = max(best.get((r.tree, r.node), (-1.0,)), (r.gain, r.feature, r.cut, r.below, r.above))
    return best


def forest_importances(patterns: DataFrame, classes: Sequence[float], features: int, trees: int = 100, seed: int = 0) -> np.ndarray:
    """Normalised impurity importance of each feature in a random forest of fully grown trees.

    ``patterns`` holds ``features`` (an array of whole numbers from 0), ``label`` and ``count``, how
    many such rows there are.  Every tree draws each row as often as a Poisson number of mean 1 says.
    All importances are 0 if no tree has a split.
    """
    ship_package(patterns.sparkSession)
    size = patterns.count()
    dealt = spread_by(patterns.select("features", "label", "count"), ["features", "label"], size, TASK_ROWS)
    rows = checkpointed(dealt.sortWithinPartitions("features", "label"))
    known, tops, tries = np.array(sorted(classes)), [TreeTop() for _ in range(trees)], int(np.ceil(np.sqrt(features)))
    gains, rng = np.zeros((trees, features)), np.random.default_rng(seed)
    left = {(tree, 0): rng.permutation(features) for tree in range(trees)} if size > NODE_ROWS else {}
    if left:
        columns = rows.select(*[F.col("features")[i].cast("double").alias(f"f{i}") for i in range(features)])
        steps = [i / BINS for i in range(BINS)]
        edges = [np.unique(q) for q in columns.approxQuantile(columns.columns, steps, 0.005)]
    while left:
        best = _best_cuts(rows, known, tops, {key: order[:tries] for key, order in left.items()}, edges, seed)
        further = {}
        for (tree, node), order in left.items():
            if (tree, node) in best:
                gain, feature, cut, *sizes = best[tree, node]
                gains[tree, feature] += gain
                children = tops[tree].split(node, feature, cut)
                further |= {(tree, c): rng.permutation(features) for c, n in zip(children, sizes, strict=True) if n > NODE_ROWS}
            elif len(order) > tries:
                further[tree, node] = order[tries:]
        left = further

    def dealt_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, x, label, weight in _drawn(batches, known, tops, seed):
            small = x.astype(np.min_scalar_type(x.max(initial=0)))
            for at in np.unique(node):
                own = node == at
                parts = [small[own], label[own].astype(np.int32), weight[own].astype(np.int32)]
                yield pa.RecordBatch.from_pydict(
                    {"tree": pa.array([tree], pa.int32()), "node": pa.array([int(at)], pa.int32()), "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                     "bytes": pa.array([small.itemsize], pa.int32()), **{n: [p.tobytes()] for n, p in zip(("x", "label", "weight"), parts, strict=True)}}
                )

    def grown(key: tuple, table: pa.Table) -> pa.Table:
        pieces = sorted(table.to_pylist(), key=lambda piece: piece["part"])
        x = np.vstack([np.frombuffer(p["x"], f"u{p['bytes']}").reshape(-1, features) for p in pieces])
        label, weight = (np.concatenate([np.frombuffer(p[name], np.int32) for p in pieces]) for name in ("label", "weight"))
        tree, node = (k.as_py() for k in key)
        found = grow(x, label.astype(np.int64), weight, tries, np.random.default_rng([seed, tree, node]))
        return pa.table({"tree": pa.array([tree], pa.int32()), "gains": pa.array([found], pa.list_(pa.float64()))})

    pieces = rows.mapInArrow(dealt_out, "tree int, node int, part int, bytes int, x binary, label binary, weight binary")
    below = spread_by(pieces, ["tree", "node"], size * trees, TASK_ROWS).groupBy("tree", "node").applyInArrow(grown, "tree int, gains array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("gains"))).alias("gains")
    for tree, found in below.groupBy("tree").agg(total).collect():
        gains[tree] += found
    whole = gains.sum(axis=1, keepdims=True)
    shares = (gains / np.where(whole > 0, whole, 1.0)).sum(axis=0)
    return shares / max(shares.sum(), 1e-300)
