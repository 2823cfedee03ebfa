"""Members ranked by how likely they are to reach each other funnel stage, and why.

For every origin stage and later stage there is a logistic model from a week's metrics.  All
of them are fitted in the same passes over the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.constants import AD_METRICS
from funnelcast.operators.logistic import fit_binary_models, log_odds, model_table
from funnelcast.operators.ranking import rank_within_groups
from funnelcast.operators.vectors import metric_vector
from funnelcast.plans.transitions import MAX_STAGES, PAIR, pair_partitioned
from funnelcast.session import checkpointed, collect_bounded, read_table, small_table


def later_stage_rows(snapshots: DataFrame, stages: list[int]) -> DataFrame:
    """Each counted row with its metrics ``x``, 0/1 per stage reached later, and whether it is the pair's latest."""
    by_time = Window.partitionBy(*PAIR).orderBy("period")
    later = F.collect_set("segment").over(by_time.rowsBetween(1, Window.unboundedFollowing))
    rows = pair_partitioned(snapshots).select(
        *PAIR,
        F.col("segment").alias("src"),
        metric_vector(AD_METRICS).alias("x"),
        later.alias("later"),
        F.lead("period").over(by_time).isNull().alias("latest"),
    )
    reached = F.array(*[F.array_contains("later", s).cast("double") for s in stages])
    return rows.withColumn("reached", reached).drop("later")


def scored_members(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every counted row of the stored snapshots, and the fitted models of reaching each other stage."""
    snapshots = read_table(spark, data_dir, "segment_snapshots")
    found = collect_bounded(snapshots.select("segment").where("segment is not null").distinct(), MAX_STAGES, "stages")
    stages = sorted(r["segment"] for r in found)
    rows = checkpointed(later_stage_rows(snapshots, stages))
    return rows, model_table(spark, fit_binary_models(rows.where(~F.col("latest")), stages))


def member_transition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's probability of reaching each other stage, from its latest week, ranked per move."""
    rows, models = scored_members(spark, data_dir)
    scored = rows.where("latest").join(models, "src")
    scored = scored.select(*PAIR, "src", "dst", (1 / (1 + F.exp(-log_odds()))).alias("probability"))
    order = [F.col("probability").desc(), *[F.col(c).asc() for c in PAIR]]
    return rank_within_groups(scored, ["src", "dst"], order, "rank").select(
        *PAIR, "src", "dst", "probability", F.col("rank").cast("bigint")
    )


def member_transition_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each metric of a pair's latest week raises or lowers its log odds of reaching each other stage.

    A contribution is measured from the mean of the metric over all cases that the models of
    the pair's stage learnt from, so an average member has none.
    """
    rows, models = scored_members(spark, data_dir)
    means = F.array(*[F.avg(F.col("x")[i]) for i in range(len(AD_METRICS))])
    means = rows.where("not latest").groupBy("src").agg(means.alias("means"))
    models = models.join(small_table(means, MAX_STAGES, "stages"), "src")
    explained = rows.where("latest").join(F.broadcast(models), "src")
    parts = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col("x")[i].cast("bigint").alias("value"),
            (F.col("weights")[i] * (F.col("x")[i] - F.col("means")[i])).alias("contribution"),
        )
        for i, metric in enumerate(AD_METRICS)
    ]
    return explained.select(*PAIR, "src", "dst", F.inline(F.array(*parts)))
