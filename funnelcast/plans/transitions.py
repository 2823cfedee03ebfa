"""Stage-transition reports over stored weekly stage snapshots.

A transition is a pair's stage in one week (src) and in the week starting
seven days later (dst); a missing week breaks the chain and staying in a
stage counts.  From the transitions these jobs build the movement matrix
(shares of all moves, shares per origin, the heat-map grid), the flow
diagram's edges and indexed graphs, labels of eventual moves, and the
weekly scores of the "stay in the same stage" baseline.

Scale notes: the snapshots are hash-partitioned once by pair, then the
de-duplication and the ordered window both reuse that partitioning (one
exchange).  A pair holds at most one row per week, so each window partition
is bounded by the calendar.  Everything after that aggregates to at most
stages x stages rows per period before any unpartitioned step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.constants import AD_METRICS
from funnelcast.plans.segments import MAX_PERIODS, counted_snapshots, percent_of_total
from funnelcast.plans.sheets import lookup_labels
from funnelcast.session import collect_bounded, read_table

PAIR = ("account_id", "member_id")
GRID_LEVELS = tuple(range(7))
MAX_STAGES = 1_000


def pair_partitioned(snapshots: DataFrame) -> DataFrame:
    """Counted snapshots, hash-partitioned by pair for the per-pair windows that follow."""
    return counted_snapshots(snapshots.repartition(*PAIR))


def next_week_pairs(counted: DataFrame, step_days: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """Rows that have a counted row exactly ``step_days`` later: ``period``, ``next_period``, ``src``, ``dst``."""
    w = Window.partitionBy(*PAIR).orderBy("period")
    nxt = F.lead(F.struct(F.col("period").alias("p"), F.col("segment").alias("s"))).over(w)
    return (
        counted.select(*PAIR, "period", "segment", *keep, nxt.alias("nxt"))
        .where(F.col("nxt.p") == F.date_add(F.col("period"), step_days))
        .select(
            *PAIR,
            "period",
            F.col("nxt.p").alias("next_period"),
            F.col("segment").alias("src"),
            F.col("nxt.s").alias("dst"),
            *keep,
        )
    )


def transitions_frame(snapshots: DataFrame) -> DataFrame:
    """Week-to-week transitions of the stored snapshots."""
    return next_week_pairs(pair_partitioned(snapshots))


def next_period_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's stage in a week next to its stage in the following week."""
    return transitions_frame(read_table(spark, data_dir, "segment_snapshots"))


def move_counts(snapshots: DataFrame) -> DataFrame:
    """Transitions counted per (src, dst)."""
    return transitions_frame(snapshots).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("transitions"))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all week-to-week moves per origin and destination."""
    counts = move_counts(read_table(spark, data_dir, "segment_snapshots"))
    return counts.select("src", "dst", "transitions", percent_of_total(counts, "transitions").alias("percent"))


def transition_outflow_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each origin's moves that end in each destination."""
    counts = move_counts(read_table(spark, data_dir, "segment_snapshots"))
    return counts.select(
        "src", "dst", "transitions", percent_of_total(counts, "transitions", ("src",)).alias("percent")
    )


def transition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between different stages as weighted edges with display labels."""
    counts = move_counts(read_table(spark, data_dir, "segment_snapshots"))
    edges = counts.select("src", "dst", percent_of_total(counts, "transitions").alias("value")).where(
        F.col("src") != F.col("dst")
    )
    labels = read_table(spark, data_dir, "display_labels")
    edges = lookup_labels(edges, "src", labels, "segment", "src_label")
    edges = lookup_labels(edges, "dst", labels, "segment", "dst_label")
    return edges.select("src", "dst", "value", "src_label", "dst_label")


def long_to_matrix(df: DataFrame, row: str, col: str, value: str, levels: Sequence[int], prefix: str) -> DataFrame:
    """Pivot long cells into one column per level; absent cells are null."""
    wide = df.groupBy(row).pivot(col, list(levels)).agg(F.first(value))
    return wide.select(row, *[F.col(str(v)).alias(f"{prefix}{v}") for v in levels])


def transition_matrix_grid(spark: SparkSession, data_dir: str, levels: Sequence[int] = GRID_LEVELS) -> DataFrame:
    """Origin x destination percent grid over stages 0 to 6 (other stages count in the total only)."""
    counts = move_counts(read_table(spark, data_dir, "segment_snapshots"))
    cells = counts.select("src", "dst", percent_of_total(counts, "transitions").alias("percent"))
    grid = long_to_matrix(cells, "src", "dst", "percent", levels, "to_")
    return grid.where(F.col("src").isin(list(levels)))


def transition_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub stage and direction, the linked stages numbered from 1 with their move counts."""
    counts = move_counts(read_table(spark, data_dir, "segment_snapshots")).where(F.col("src") != F.col("dst"))
    out_links = counts.select(
        F.col("src").alias("hub"), F.lit("out").alias("direction"), F.col("dst").alias("stage"), "transitions"
    )
    in_links = counts.select(
        F.col("dst").alias("hub"), F.lit("in").alias("direction"), F.col("src").alias("stage"), "transitions"
    )
    links = out_links.unionByName(in_links)
    w = Window.partitionBy("hub", "direction").orderBy("stage")
    return links.select(
        "hub",
        "direction",
        F.row_number().over(w).cast("int").alias("node_index"),
        "stage",
        F.col("transitions").cast("bigint").alias("value"),
    )


def eventual_labels_frame(snapshots: DataFrame, stages: Sequence[int]) -> DataFrame:
    """For each counted pair-week and stage: 1 when the pair is in that stage in any later week.

    Later stages are gathered with a growing frame over the pair's weeks in
    reverse order, which Spark evaluates incrementally.
    """
    counted = pair_partitioned(snapshots)
    w = Window.partitionBy(*PAIR).orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = F.collect_set("segment").over(w)
    stage_arr = F.array(*[F.lit(int(s)) for s in stages])
    return (
        counted.select(*PAIR, "period", F.col("segment").alias("src"), later.alias("later"))
        .select(*PAIR, "period", "src", "later", F.explode(stage_arr).alias("dst"))
        .select(
            *PAIR,
            "period",
            "src",
            "dst",
            F.array_contains("later", F.col("dst")).cast("int").alias("reached"),
        )
    )


def eventual_transition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 label per pair-week and stage: is the pair ever in that stage later?"""
    snaps = read_table(spark, data_dir, "segment_snapshots")
    stage_rows = collect_bounded(
        snaps.where(F.col("segment").isNotNull()).select("segment").distinct(), MAX_STAGES, "stage ids"
    )
    stages = sorted(int(r["segment"]) for r in stage_rows)
    return eventual_labels_frame(snaps, stages)


def class_scores(cases: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Support-weighted precision, recall and F-score (percent) per group, from confusion counts.

    Counts are aggregated to (group, label, prediction) first, so every later
    step works on at most classes x classes rows per group.
    """
    cells = cases.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n"))
    as_pred = cells.select(
        *by,
        F.col(prediction).alias("c"),
        F.col("n").alias("predicted"),
        F.lit(0).cast("bigint").alias("labelled"),
        F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0).alias("tp"),
    )
    as_label = cells.select(
        *by,
        F.col(label).alias("c"),
        F.lit(0).cast("bigint").alias("predicted"),
        F.col("n").alias("labelled"),
        F.lit(0).cast("bigint").alias("tp"),
    )
    per_class = (
        as_pred.unionByName(as_label)
        .groupBy(*by, "c")
        .agg(F.sum("predicted").alias("predicted"), F.sum("labelled").alias("labelled"), F.sum("tp").alias("tp"))
    )
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("labelled")), F.lit(0.0))
    f = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    scored = per_class.select(*by, "labelled", p.alias("p"), r.alias("r"), f.alias("f"))
    total = F.sum("labelled")
    return scored.groupBy(*by).agg(
        total.cast("bigint").alias("cases"),
        (F.lit(100.0) * F.sum(F.col("p") * F.col("labelled")) / total).alias("precision"),
        (F.lit(100.0) * F.sum(F.col("r") * F.col("labelled")) / total).alias("recall"),
        (F.lit(100.0) * F.sum(F.col("f") * F.col("labelled")) / total).alias("f_score"),
    )


def persistence_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly precision, recall and F-score of predicting that every pair keeps its stage."""
    moves = transitions_frame(read_table(spark, data_dir, "segment_snapshots"))
    return class_scores(moves, ["period"], label="dst", prediction="src").select(
        "period", "cases", "precision", "recall", "f_score"
    )


def dwell_runs_frame(snapshots: DataFrame, step_days: int = 7) -> DataFrame:
    """Per stage and run length in weeks: how many runs of consecutive weeks pairs spent in the stage.

    A run is a maximal sequence of a pair's counted weeks in one stage, each
    exactly ``step_days`` after the previous; a missing week or a change of
    stage starts a new run.  Runs are numbered with a running sum over the
    pair's weeks, so every step stays within the pair's partition.
    """
    counted = pair_partitioned(snapshots)
    w = Window.partitionBy(*PAIR).orderBy("period")
    prev = F.lag(F.struct(F.col("period").alias("p"), F.col("segment").alias("s"))).over(w)
    flagged = counted.select(*PAIR, "period", "segment", prev.alias("prev")).withColumn(
        "starts",
        F.when(
            F.col("prev").isNull()
            | (F.col("prev.p") != F.date_sub(F.col("period"), step_days))
            | (F.col("prev.s") != F.col("segment")),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    running = Window.partitionBy(*PAIR).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        flagged.withColumn("run", F.sum("starts").over(running))
        .groupBy(*PAIR, "run")
        .agg(F.first("segment").alias("segment"), F.count(F.lit(1)).alias("weeks"))
    )
    return runs.groupBy("segment", F.col("weeks").cast("int").alias("weeks")).agg(F.count(F.lit(1)).alias("runs"))


def stage_dwell_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long pairs stay in each stage: runs of consecutive weeks per stage and length."""
    return dwell_runs_frame(read_table(spark, data_dir, "segment_snapshots")).select("segment", "weeks", "runs")


def stage_engagement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where pairs go next from each stage, by the engagements they showed in that week.

    A move with several engagements counts once under each; one without any counts under ``none``.
    """
    kinds = [m for m in AD_METRICS if m != "impressions"]
    moves = next_week_pairs(pair_partitioned(read_table(spark, data_dir, "segment_snapshots")), keep=kinds)
    shown = F.array_compact(F.array(*[F.when(F.col(m) > 0, F.lit(m)) for m in kinds]))
    shown = F.when(F.size(shown) > 0, shown).otherwise(F.array(F.lit("none")))
    counts = moves.select("src", "dst", F.explode(shown).alias("engagement")).groupBy("src", "engagement", "dst")
    counts = counts.agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("percent", percent_of_total(counts, "transitions", ("src", "engagement")))


def population_forecast(snapshots: DataFrame, weeks: int = 52) -> DataFrame:
    """Expected pairs per stage for every week from the latest period on, if moves keep their shares.

    Snapshots are counted per period and stage, and per move; the forecast itself only needs
    these counts.  A stage that no transition leaves keeps its pairs.
    """
    spark = snapshots.sparkSession
    sizes = counted_snapshots(snapshots).groupBy("period", "segment").agg(F.count("*").alias("pairs"))
    found = collect_bounded(sizes, MAX_STAGES * MAX_PERIODS, "stage sizes")
    stages = sorted({r["segment"] for r in found})
    place = {stage: i for i, stage in enumerate(stages)}
    moves = np.zeros((len(stages), len(stages)))
    for r in collect_bounded(move_counts(snapshots), MAX_STAGES**2, "moves"):
        moves[place[r["src"]], place[r["dst"]]] = r["transitions"]
    moves += np.diag(moves.sum(axis=1) == 0)
    shares = moves / moves.sum(axis=1, keepdims=True)
    latest = max((r["period"] for r in found), default=None)
    members = np.zeros(len(stages))
    for r in found:
        members[place[r["segment"]]] += r["pairs"] if r["period"] == latest else 0
    rows = []
    for week in range(weeks + 1 if stages else 0):
        period = latest + dt.timedelta(weeks=week)
        rows += [(period, week, stage, float(n)) for stage, n in zip(stages, members, strict=True)]
        members = members @ shares
    return spark.createDataFrame(rows, "period date, weeks_ahead int, segment int, members double")


def stage_population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per funnel stage over the coming year if they keep moving as they have."""
    return population_forecast(read_table(spark, data_dir, "segment_snapshots"))
