"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node.  Most conversations soon leave the shared
part of the tree, and from there on every node is theirs alone.  A count-min sketch of all
prefix digests finds these tails: it never counts too low, so a digest estimated at one occurs
once, and so do all longer prefixes of that conversation.  Their nodes are made where the
conversation lies; only prefixes that may be shared are moved to be grouped exactly.

A node is named by its smallest conversation.  A conversation names the nodes of one stretch of
its path, down to its end, so sums over subtrees need no walk through the tree: each
conversation adds up what its own nodes contribute and passes it to the nodes above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.session import checkpointed, ship_package

#: The sketch has two rows of at most this many cells; a task counts in a byte a cell.
MAX_CELLS = 2**25
CELLS_A_BLOCK = 2**16


class PrefixTrie(NamedTuple):
    """``nodes``, one row each, and ``ends``: which conversations (``conv_id``) end at which ``node``."""

    nodes: DataFrame
    ends: DataFrame


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: its digest ``node``, that of the prefix before it, and its last turn's size.

    The digest combines digests of all turns with their places, in two times 64 bits.
    """
    known = turns if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    root = known.select("conv_id").where("conv_id is not null").distinct()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    said = turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content"), F.length(text).alias("size"))
    rows = said.unionByName(root, allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy(F.isnull("content").desc(), F.asc_nulls_first("turn"), "content")
    rows = rows.withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
    rows = rows.withColumn("last", F.lead("conv_id").over(in_order).isNull())
    own = F.xxhash64("depth", "content"), F.xxhash64("content", "depth")
    rows = rows.withColumn("a", F.when(F.isnull("content"), 0).otherwise(own[0]))
    rows = rows.withColumn("b", F.when(F.isnull("content"), 0).otherwise(own[1]))
    so_far = [F.bit_xor(c).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) for c in ("a", "b")]
    rows = rows.withColumn("sum_a", so_far[0]).withColumn("sum_b", so_far[1])
    return rows.select(
        "conv_id",
        "depth",
        F.struct(F.col("sum_a").alias("a"), F.col("sum_b").alias("b")).alias("node"),
        F.struct(F.col("sum_a").bitwiseXOR(F.col("a")).alias("a"), F.col("sum_b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        "last",
    )


def _cells(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (keys >> (32 * row)) & (cells - 1)


def crowded_cells(keys: DataFrame, cells: int) -> np.ndarray:
    """Both rows of a count-min sketch of the numbers in ``keys``, as bits: is the count of the cell above one?

    ``cells`` is a power of two.  Tasks count their rows up to two; the counts are added per block of cells.
    """
    block = min(cells, CELLS_A_BLOCK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for row in range(2):
                met, times = np.unique(_cells(batch.column(0).to_numpy(), row, cells), return_counts=True)
                counts[row, met] = np.minimum(counts[row, met] + times, 2)
        for number, part in enumerate(counts.reshape(-1, block)):
            if part.any():
                bits = np.packbits(part > 0).tobytes(), np.packbits(part > 1).tobytes()
                yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "once": [bits[0]], "more": [bits[1]]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, *bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, more = (np.frombuffer(b, np.uint8) for b in bits)
                if number in sums:
                    before = sums[number]
                    once, more = before[0] | once, before[1] | more | (before[0] & once)
                sums[number] = once, more
        for number, (_, more) in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "more": [more.tobytes()]})

    parts = keys.mapInArrow(count, "block int, once binary, more binary")
    whole = np.zeros((2 * cells // block, block // 8), np.uint8)
    for number, more in parts.repartition("block").mapInArrow(add, "block int, more binary").collect():
        whole[number] = np.frombuffer(more, np.uint8)
    return whole.reshape(2, -1)


def with_tails(paths: DataFrame) -> DataFrame:
    """The prefixes with ``alone``: certainly no other conversation begins like this."""
    spark = paths.sparkSession
    ship_package(spark)
    cells = min(MAX_CELLS, 1 << max(3, (4 * paths.count()).bit_length()))
    crowded = spark.sparkContext.broadcast(crowded_cells(paths.select("node.a"), cells))

    @F.pandas_udf("boolean")
    def occurs_once(keys: pd.Series) -> pd.Series:
        once = np.zeros(len(keys), bool)
        for row, bits in enumerate(crowded.value):
            at = _cells(keys.to_numpy(), row, cells)
            once |= (bits[at >> 3] >> (7 - (at & 7))) & 1 == 0
        return pd.Series(once)

    so_far = Window.partitionBy("conv_id").orderBy("depth")
    return paths.withColumn("once", occurs_once("node.a")).withColumn("alone", F.max("once").over(so_far)).drop("once")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The tree of all first turns of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are put in order by number, null first, and equal numbers by their content.  A null role or text is
    empty; turns of no conversation (null ``conv_id``) are left out.  Repeated rows are repeated
    turns.  ``conversations`` names conversations that may have no turns; they end at the root.
    Without any conversation there are no nodes.  Other columns are not read.

    ``nodes`` holds per node its digest ``node``, ``conv_id`` (the smallest conversation that
    begins with it), ``depth`` (turns), ``parent_conv_id`` (that of the node above, null for
    the root), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included) and ``saved_tokens``: over its
    subtree, the characters of each node's last turn times the conversations but one, which is
    what storing or encoding each prefix once saves.

    The sketch is bounded at ``MAX_CELLS`` a row; with far more prefixes than that more of them
    are grouped than need be, and the result is the same.
    """
    paths = checkpointed(prefixes(turns, conversations))
    of_conversation = Window.partitionBy("conv_id").orderBy("depth")
    rows = with_tails(paths).withColumn("tail_next", F.coalesce(F.lead("alone").over(of_conversation), F.lit(False)))
    rows = checkpointed(rows.withColumn("tail_begins", F.col("alone") & ~F.coalesce(F.lag("alone").over(of_conversation), F.lit(False))))
    shared, tails = rows.where("not alone"), rows.where("alone")

    groups = shared.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("tail_next").alias("n_tails"),
        F.first("parent").alias("parent"),
        F.first("size").alias("size"),
    )
    below = groups.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_below"))
    groups = groups.join(below, "node", "left").withColumn("n_children", F.coalesce("n_below", F.lit(0)) + F.col("n_tails"))
    groups = checkpointed(groups.drop("n_below", "n_tails"))

    # What a conversation's own nodes add to every node above them, and to themselves.
    credit = groups.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    )
    from_here = of_conversation.rowsBetween(0, Window.unboundedFollowing)
    passed = shared.join(credit, ["conv_id", "depth"], "left").select(
        "node",
        F.sum(F.coalesce("leaf", F.lit(0)) + F.col("tail_next").cast("long")).over(from_here).alias("leaves"),
        F.sum(F.coalesce("saved", F.lit(0))).over(from_here).alias("saved"),
    )
    totals = passed.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    single = tails.select(
        "node",
        "depth",
        "conv_id",
        F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("tail_begins"), F.col("parent")).alias("parent"),
        (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
    )
    below_shared = groups.join(totals, "node").drop("size").unionByName(single.where("parent is not null and depth > 0"))
    above = groups.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = F.col("depth") == 0
    found = below_shared.withColumn("parent", F.when(~root, F.col("parent"))).join(above, "parent", "left")
    inner = single.where("parent is null or depth = 0").withColumn("parent_conv_id", F.when(~root, F.col("conv_id")))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return PrefixTrie(found.select(columns).unionByName(inner.select(columns)), rows.where("last").select("node", "conv_id"))
