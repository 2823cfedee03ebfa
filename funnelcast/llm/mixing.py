"""Mixing of sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queue up.  A document's virtual finish time
is the tokens its source has sent by then, divided by the source's target; a source with a
larger target runs slower against this clock and so sends more.  Serving all queues in the
order of finish times and stopping when the total budget is used gives every source its
share, spread evenly over the mix.  Sources short of tokens are sent again, up to a limit.

Whole documents leave a gap at the end of each source's share.  Further passes over documents
that still fit are added there, largest first, until none fits, so that sources of few or long
documents come near their target too (unless a budget of its own ends the mix earlier).

Running totals come from two levels, sums of ranges and order within a range, so the largest
source and the global order are spread over as many tasks as they need.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm.common import WORD_PATTERN
from funnelcast.session import checkpointed

#: Documents whose order is settled in one task.
RANGE_ROWS = 4000


def source_targets(sources: DataFrame, max_passes: int = 3) -> DataFrame:
    """Adds each source's token ``target``: its share by ``weight`` of the total ``source_size``.

    No target exceeds ``max_passes`` times the source's size; what is left over goes to the
    others by weight.  In the order of the level at which sources fill up, the first one that
    its share leaves below its limit tells the common share per unit of weight.
    """
    filled = sources.withColumn("most", F.col("source_size") * max_passes).withColumn(
        "level", F.col("most") / F.col("weight")
    )
    order = Window.orderBy("level", "source_key")
    spent = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = filled.withColumn(
        "share",
        (F.sum("source_size").over(Window.partitionBy()) - spent)
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    )
    first = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "source_key", "share")))
    common = first.over(Window.partitionBy())["share"]
    return filled.select(
        "source_key",
        "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(common, F.lit(math.inf)) * F.col("weight")).alias("target"),
    )


def _source_key(column: str = "source") -> Column:
    """A key that is never null: the source behind a mark, or nothing for the null source."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle`` in turn for the sources by code point, the null source last."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % cycle + 1).alias("weight"))


def _with_running_total(rows: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over the earlier rows of the same ``keys`` in ticket order.

    Sums of ticket ranges come first, then the order within each range.
    """
    ranges = rows.groupBy(*keys, "range").agg(F.sum(amount).alias("range_total"))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*keys, "range", F.coalesce(F.sum("range_total").over(earlier), F.lit(0)).alias("before_range"))
    within = Window.partitionBy(*keys, "range").orderBy("ticket", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(ranges, [*keys, "range"])
        .withColumn("before", F.col("before_range") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("before_range")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_passes: int = 3, total_budget: int | None = None, seed: int = 17
) -> DataFrame:
    """How many words a mix takes from every document (``doc_id``, ``source``, ``text``).

    ``weights`` has a ``weight`` above 0 per ``source``.  The budget is by default all words
    there are.  Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken``
    (the size times the passes in the mix), ``passes`` and ``virtual_finish`` of the first pass.
    Reruns agree.  Null texts have size 0; empty documents are never taken.
    """
    sizes = checkpointed(
        docs.select(
            "doc_id",
            _source_key().alias("source_key"),
            F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", F.col("text").cast("string")).alias("ticket"),
        )
    )
    bits = max(1, math.ceil(math.log2(max(2, sizes.count() / RANGE_ROWS))))
    sizes = sizes.withColumn("range", F.shiftrightunsigned("ticket", 64 - bits).cast("long"))
    targets = source_targets(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.select(_source_key().alias("source_key"), "weight"), "source_key"),
        max_passes,
    )
    queued = checkpointed(
        _with_running_total(sizes, ["source_key"], "size")
        .withColumn("sent", F.col("before") + F.col("size"))
        .drop("before")
        .join(targets, "source_key")
    )
    end = _closing_time(queued, max_passes, total_budget)
    # A pass is in the mix when it ends by the closing time: pass p of a document ends at p * source_size + sent.
    room = F.floor((F.col("target") * end - F.col("sent")) / F.col("source_size")) + 1
    served = queued.withColumn(
        "passes", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_passes), room))).otherwise(0).cast("long")
    )
    if total_budget is None:
        served = _fill_gaps(served, max_passes)
    return served.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("passes")).alias("taken"),
        "passes",
        F.try_divide("sent", "target").alias("virtual_finish"),
    )


def _fill_gaps(served: DataFrame, max_passes: int) -> DataFrame:
    """Adds ``passes`` to documents that fit between what their source has sent and its target.

    A gap is smaller than one document, so a source has fewer sizes that fit than its longest
    text has words.  One pass over these sizes, largest first, takes as many of each as fit;
    afterwards every document left is larger than the gap left.
    """
    free = (F.lit(max_passes) - F.col("passes")).alias("free")
    gaps = served.groupBy("source_key").agg(
        F.floor(F.max("target") - F.sum(F.col("size") * F.col("passes")) + 1e-6).alias("gap")
    )
    fitting = (
        served.where("size > 0")
        .select("source_key", "size", free)
        .where("free > 0")
        .groupBy("source_key", "size")
        .agg(F.sum("free").alias("free"))
        .join(gaps, "source_key")
        .where("size <= gap")
        .groupBy("source_key", "gap")
        .agg(F.sort_array(F.collect_list(F.struct("size", "free")), asc=False).alias("sizes"))
    )

    def take(left: Column, size: Column) -> Column:
        count = F.least(size["free"], F.floor(left["gap"] / size["size"]))
        chosen = F.array(F.struct(size["size"].alias("size"), count.alias("count")))
        return F.when(
            count > 0,
            F.struct((left["gap"] - count * size["size"]).alias("gap"), F.concat(left["chosen"], chosen).alias("chosen")),
        ).otherwise(left)

    nothing = F.struct(F.col("gap"), F.expr("cast(array() as array<struct<size: bigint, count: bigint>>)").alias("chosen"))
    chosen = fitting.select("source_key", F.inline(F.aggregate("sizes", nothing, take, lambda left: left["chosen"])))
    chosen = checkpointed(chosen)
    keys = ["source_key", "size"]
    added = F.greatest(F.lit(0), F.least(F.col("free"), F.col("count") - F.col("before")))
    filled = (
        _with_running_total(served.join(chosen, keys).withColumn("free", F.lit(max_passes) - F.col("passes")), keys, "free")
        .withColumn("passes", F.col("passes") + added)
        .select(served.columns)
    )
    return served.join(chosen, keys, "left_anti").select(served.columns).unionByName(filled)


def _closing_time(queued: DataFrame, max_passes: int, total_budget: int | None) -> float:
    """The virtual time at which the documents served in order of finish times use up the budget.

    All targets are met at time 1.  Between 0 and 1 every stretch of time serves about as many
    tokens, so equal stretches are the ranges of the global order: their sums lead to the one
    in which the budget ends, and only that one is put in order.
    """
    if total_budget is None:
        total_budget = queued.agg(F.sum("size")).first()[0] or 0
    passes = queued.where("size > 0 and target > 0").select(
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("pass"),
        "source_size",
        "sent",
        "target",
    )
    served = passes.select(
        "size", ((F.col("pass") * F.col("source_size") + F.col("sent")) / F.col("target")).alias("finish")
    ).where("finish <= 1")
    stretches = max(1, queued.count() // RANGE_ROWS)
    served = served.withColumn("stretch", F.floor(F.col("finish") * stretches))
    sums = served.groupBy("stretch").agg(F.sum("size").alias("size"))
    running = sums.withColumn("until", F.sum("size").over(Window.orderBy("stretch")))
    last = running.where(F.col("until") > total_budget).orderBy("stretch").first()
    if last is None:
        return 1.0
    left = total_budget - (last.until - last.size)
    order = Window.orderBy("finish")
    within = served.where(F.col("stretch") == last.stretch).withColumn("until", F.sum("size").over(order))
    end = within.where(F.col("until") <= left).agg(F.max("finish")).first()[0]
    return float(end if end is not None else last.stretch / stretches)
