"""Distributed numbering of rows in a global order.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is range-partitioned on the order keys (rows that are equal in
all of them share a partition, so pass keys that tell rows apart), sorted within partitions,
and each row gets its position inside its partition.  Only the per-partition
row counts (one row per partition) come to the driver, where they become
offsets that a broadcast join adds back.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.session import checkpointed, collect_bounded

MAX_PARTITIONS = 1_000_000


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row in the order given, without gaps.

    Rows equal in every order key get consecutive numbers in an unspecified
    order, so pass a unique order when the numbering must be repeatable.
    The numbered partitions are checkpointed first, so positions and offsets
    come from one materialisation even if a task is retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    local = checkpointed(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = collect_bounded(local.groupBy("_pid").count(), MAX_PARTITIONS, "partition counts")
    sizes = {int(r["_pid"]): int(r["count"]) for r in counts}
    offsets, running = [], 0
    for pid in sorted(sizes):
        offsets.append((pid, running))
        running += sizes[pid]
    offset_df = F.broadcast(spark.createDataFrame(offsets, "_pid int, _offset long"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        local.join(offset_df, "_pid")
        .withColumn(name, F.col("_offset") + position + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )


def running_total(df: DataFrame, order_by: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole-number column ``amount`` over all rows up to this one, in the order given.

    Rows equal in every order key share a total.  As in ``global_row_number``, rows are split
    into ranges of the order, and only the totals of the ranges come to the driver.
    """
    ranges = checkpointed(df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy("_range").agg(F.sum(amount).alias("total"))
    totals = sorted(map(tuple, collect_bounded(sums, MAX_PARTITIONS, "ranges")))
    before = itertools.accumulate((total for _, total in totals), initial=0)
    offsets = [(number, start) for (number, _), start in zip(totals, before)]
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_range int, _start long"))
    inside = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by))
    return ranges.join(starts, "_range").withColumn(name, F.col("_start") + inside).drop("_range", "_start")


def chunk_rows(df: DataFrame, order_by: Sequence[Column | str], size: int = 100_000) -> DataFrame:
    """Number rows globally and assign ``chunk_id = floor((row_num - 1) / size)``, chunks from 0."""
    numbered = global_row_number(df, order_by)
    return numbered.withColumn("chunk_id", F.floor((F.col("row_num") - 1) / F.lit(size)).cast("bigint"))


def exact_quantiles(values: DataFrame, col: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """Linear-interpolation quantiles (position ``1 + p (n - 1)``) over all non-null values.

    Equal values are counted first, so one common value is one row.  The counts are then
    split into ranges; their totals say which ranges hold the needed positions, and only
    those are searched.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("k")).repartitionByRange("v")
    ranges = checkpointed(counts.withColumn("part", F.spark_partition_id()))
    totals = collect_bounded(ranges.groupBy("part").agg(F.sum("k").alias("k")), MAX_PARTITIONS, "partition counts")
    ends = list(itertools.accumulate(r["k"] for r in sorted(totals, key=lambda r: r["part"])))
    parts = sorted(r["part"] for r in totals)
    n = ends[-1] if ends else 0
    if n == 0:
        return 0, [None for _ in probs]
    spots = [1 + p * (n - 1) for p in probs]
    wanted = sorted({position for h in spots for position in (int(h), min(int(h) + 1, n))})
    found: dict[int, float] = {}
    for i, positions in itertools.groupby(wanted, key=lambda position: bisect.bisect_left(ends, position)):
        before = ends[i - 1] if i else 0
        last = F.sum("k").over(Window.partitionBy("part").orderBy("v")) + before
        places = F.array(*[F.lit(position) for position in positions])
        held = F.filter(places, lambda place: (place > F.col("last") - F.col("k")) & (place <= F.col("last")))
        rows = ranges.where(F.col("part") == parts[i]).withColumn("last", last).select("v", F.explode(held).alias("place"))
        found |= {r["place"]: r["v"] for r in rows.collect()}
    out = []
    for h in spots:
        low, high = found[int(h)], found[min(int(h) + 1, n)]
        out.append(low + (h - int(h)) * (high - low) if h > int(h) else low)
    return n, out


def rank_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Position of each row within its group under a unique order, without one task per group.

    A window partitioned by the group sorts a whole group in one task, which
    fails when one group holds a large share of the rows.  Here rows are
    numbered in one global order (groups first, then ``order_by``), so range
    partitioning splits a large group across tasks; each group's first
    number comes from a per-group minimum, joined back on the group keys
    (an equi-join that adaptive execution splits when one group is skewed).
    """
    keys = [F.col(g).asc_nulls_first() for g in group_by]
    numbered = global_row_number(df, [*keys, *order_by], "_gpos", partitions)
    starts = numbered.groupBy(*group_by).agg(F.min("_gpos").alias("_gstart"))
    renamed = starts.select(*[F.col(g).alias(f"_g_{g}") for g in group_by], "_gstart")
    cond = None
    for g in group_by:
        c = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        cond = c if cond is None else cond & c
    joined = numbered.join(renamed, cond, "inner")
    return joined.withColumn(name, (F.col("_gpos") - F.col("_gstart") + 1).cast("int")).drop(
        "_gpos", "_gstart", *[f"_g_{g}" for g in group_by]
    )
