"""Per-transition classifiers: which members in a stage move to another stage next week?

For every origin stage ``src`` and destination ``dst != src`` with enough
support (at least 20 cases of each label), one classifier predicts whether
a member in ``src`` moves to ``dst`` the following week:

- from the origin week's fourteen metrics (logistic regression, scored by the
  F-score of the positive label on held-out cases, coefficients stored as a table);
- from the member's three previous weekly stages (one-hot categories,
  logistic regression, support-weighted precision, recall and F-score);
- tree ensembles on the metrics, whose importances say which metrics drive
  each move.

The case table is built once by Spark (windows over pairs, bounded by the
calendar).  All logistic models are fitted in the same passes over it and
scored in one more.  Cases of the stage-history models differ only in their
stages, so they are counted first, and the passes read a few thousand rows
whatever the number of members.  The forests are one MLlib job per move, over
cases stored by origin stage, so the dominant stage is spread over all executors.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.constants import AD_METRICS, MIN_LABEL_SUPPORT
from funnelcast.operators.logistic import fit_binary_models, model_table, score_binary_models
from funnelcast.operators.vectors import metric_vector
from funnelcast.plans.sheets import score_sheet_long
from funnelcast.plans.transitions import PAIR, next_week_pairs, pair_partitioned
from funnelcast.session import checkpointed, collect_bounded, new_work_dir, read_table
from funnelcast.sources.sinks import clustered_for_write

FIT_THREADS = 4
MAX_PAIRS = 1_000_000
TEST_FRACTION = 0.2
#: Cases that one task of a forest keeps in memory, each of about 300 bytes.
TASK_CASES = 200_000


def holdout_flag(seed: int = 0, test_fraction: float = TEST_FRACTION):
    """True for held-out cases: a seeded hash of the case key below a threshold."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *PAIR, "period"), F.lit(1_000_000))
    return bucket < int(test_fraction * 1_000_000)


def stored_by_origin(cases: DataFrame) -> DataFrame:
    """The cases as a stored table in one folder per origin stage."""
    path = f"{new_work_dir(cases.sparkSession, 'transition_cases')}/cases"
    clustered_for_write(cases, ["src"]).write.partitionBy("src").parquet(path)
    return cases.sparkSession.read.schema(cases.schema).parquet(path)


def metric_cases(snapshots: DataFrame) -> DataFrame:
    """Transitions with the origin week's metric vector (nulls as 0) and a held-out flag, stored by origin."""
    from pyspark.ml.functions import array_to_vector

    moves = next_week_pairs(pair_partitioned(snapshots), keep=AD_METRICS)
    return stored_by_origin(
        moves.select(
            *PAIR,
            "period",
            "src",
            "dst",
            array_to_vector(metric_vector(AD_METRICS)).alias("features"),
            holdout_flag().alias("held_out"),
        )
    )


def eligible_transitions(cases: DataFrame, min_support: int = MIN_LABEL_SUPPORT) -> list[tuple[int, int, int, int]]:
    """``(src, dst, n_cases, positives)`` for every dst != src with enough cases of both labels."""
    n = F.col("n") if "n" in cases.columns else F.lit(1)
    per_pair = cases.groupBy("src", "dst").agg(F.sum(n).alias("k"))
    rows = collect_bounded(per_pair, MAX_PAIRS, "stage pairs")
    totals: dict[int, int] = {}
    for r in rows:
        totals[int(r["src"])] = totals.get(int(r["src"]), 0) + int(r["k"])
    stages = sorted({int(r["src"]) for r in rows} | {int(r["dst"]) for r in rows})
    pos = {(int(r["src"]), int(r["dst"])): int(r["k"]) for r in rows}
    out = []
    for s, n in sorted(totals.items()):
        for d in stages:
            if d == s:
                continue
            p = pos.get((s, d), 0)
            if p >= min_support and n - p >= min_support:
                out.append((s, d, n, p))
    return out


def origin_cases(cases: DataFrame, src: int, n: int) -> DataFrame:
    """The ``n`` cases of an origin stage, in parts of at most about ``TASK_CASES``.

    Stored cases take a few bytes each, so one part of a file can hold many millions.
    """
    own = cases.where(F.col("src") == src)
    return own if n <= TASK_CASES else checkpointed(own.repartition(-(-n // TASK_CASES)))


def _run_all(items: list, fn: Callable) -> list:
    with ThreadPoolExecutor(FIT_THREADS) as pool:
        return list(pool.map(fn, items))


def fit_and_score(cases: DataFrame, name: str) -> DataFrame:
    """Fits a logistic model per eligible move to the cases not held out, and scores it on the others.

    ``cases`` is a stored table of ``src``, ``dst``, ``x``, ``held_out`` and ``n``.  The fitted
    models are written to a table of that ``name``.  A move whose training cases all have one
    label gets a model that never foretells it.
    """
    spark = cases.sparkSession
    eligible = {(src, dst): (n, p) for src, dst, n, p in eligible_transitions(cases)}
    outcomes = sorted({dst for _, dst in eligible})
    reached = F.array(*[(F.col("dst") == dst).cast("double") for dst in outcomes])
    fitted = fit_binary_models(cases.where("not held_out").withColumn("reached", reached), outcomes, eligible) if eligible else {}
    never = {key: np.array([-1.0]) for key in eligible if key not in fitted}
    models = model_table(spark, fitted | never)
    models.write.parquet(f"{new_work_dir(spark, name)}/models")
    rows = [(*key, *counts) for key, counts in eligible.items()]
    counts = spark.createDataFrame(rows, "src int, dst int, n_cases bigint, positives bigint")
    return counts.join(score_binary_models(cases.where("held_out"), models), ["src", "dst"], "left")


def engagement_model_scores(snapshots: DataFrame) -> DataFrame:
    """Held-out F-score and case counts of a logistic model per transition, from the origin week's metrics."""
    moves = next_week_pairs(pair_partitioned(snapshots), keep=AD_METRICS)
    x = metric_vector(AD_METRICS).alias("x")
    cases = checkpointed(moves.select("src", "dst", x, holdout_flag().alias("held_out"), F.lit(1).cast("long").alias("n")))
    scores = fit_and_score(cases, "transition_models")
    return scores.select("src", "dst", "n_cases", "positives", F.coalesce("f_score", F.lit(0.0)).alias("f_score"))


def transition_engagement_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out F-score of a logistic model per stage transition, from the origin week's metrics."""
    return engagement_model_scores(read_table(spark, data_dir, "segment_snapshots"))


def transition_scores_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported scores of each sheet beside those of models fitted to the study panel now."""
    models = checkpointed(engagement_model_scores(read_table(spark, data_dir, "panel_snapshots")))
    fitted = [F.struct(*[F.lit(v).alias(k) for k, v in r.asDict().items()]) for r in collect_bounded(models, MAX_PAIRS, "models")]
    sheets = read_table(spark, data_dir, "score_sheet").select("sheet_id").distinct()
    # Every sheet is set against the same few models: one list of them beside each sheet's id.
    modelled = sheets.select("sheet_id", F.inline(F.array(*fitted))) if fitted else models.select(F.lit(0).alias("sheet_id"), "*")
    scores = score_sheet_long(spark, data_dir).where(F.col("src").isNotNull()).withColumnRenamed("score", "sheet_score")
    both = scores.unionByName(modelled, allowMissingColumns=True).groupBy("sheet_id", "src", "dst")
    out = both.agg(
        F.max("sheet_score").alias("sheet_score"),
        F.max("n_cases").cast("bigint").alias("n_cases"),
        F.max("positives").cast("bigint").alias("positives"),
        F.max("f_score").alias("model_score"),
    )
    return out.withColumn("difference", F.col("model_score") - F.col("sheet_score"))


def transition_importances(spark: SparkSession, data_dir: str, trees: int = 20, depth: int = 5) -> DataFrame:
    """Whole-number percent importance of each metric per stage transition, from a random forest."""
    from pyspark.ml.classification import RandomForestClassifier

    cases = metric_cases(read_table(spark, data_dir, "segment_snapshots"))
    eligible = eligible_transitions(cases)
    origins = {src: origin_cases(cases, src, n) for src, n in {src: n for src, _, n, _ in eligible}.items()}

    def fit(item):
        src, dst, _, _ = item
        forest = RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=0
        ).fit(origins[src].withColumn("label", (F.col("dst") == dst).cast("double")))
        imp = forest.featureImportances.toArray()
        total = float(imp.sum())
        shares = [int(round(100.0 * v / total)) if total > 0 else 0 for v in imp]
        return (src, dst, *shares)

    rows = _run_all(eligible, fit)
    schema = "src int, dst int, " + ", ".join(f"{m} bigint" for m in AD_METRICS)
    return spark.createDataFrame(rows, schema)


def history_cases(snapshots: DataFrame, stages: list[int], lags: int = 3, step_days: int = 7) -> DataFrame:
    """Counts of the transitions whose pair also has rows 7, 14 and 21 days earlier, by all their stages.

    ``x`` has a 0 or 1 per earlier week and stage.
    """
    counted = pair_partitioned(snapshots)
    w = Window.partitionBy(*PAIR).orderBy("period")
    prev = [F.lag(F.struct(F.col("period").alias("p"), F.col("segment").alias("s")), k).over(w) for k in range(1, lags + 1)]
    names = [f"prev_{k}" for k in range(1, lags + 1)]
    with_prev = counted.select(*PAIR, "period", "segment", *[p.alias(name) for name, p in zip(names, prev, strict=True)])
    moves = next_week_pairs(with_prev, step_days, keep=names)
    unbroken = [F.col(f"{name}.p") == F.date_sub("period", step_days * k) for k, name in enumerate(names, 1)]
    earlier = [F.col(f"{name}.s").alias(name) for name in names]
    known = moves.where(functools.reduce(Column.__and__, unbroken)).withColumn("held_out", holdout_flag())
    counts = known.groupBy("src", "dst", "held_out", *earlier).agg(F.count("*").alias("n"))
    onehot = [(F.col(name) == stage).cast("double") for name in names for stage in stages]
    return counts.select("src", "dst", "held_out", "n", F.array(*onehot).alias("x"))


def stage_history_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage transition, a logistic model on the three previous stages; held-out weighted scores."""
    snaps = read_table(spark, data_dir, "segment_snapshots")
    stage_rows = collect_bounded(
        snaps.where(F.col("segment").isNotNull()).select("segment").distinct(), 1_000, "stage ids"
    )
    stages = sorted(int(r["segment"]) for r in stage_rows)
    scores = fit_and_score(checkpointed(history_cases(snaps, stages)), "stage_history_models")
    weighted = [F.col(f"weighted_{score}").alias(score) for score in ("precision", "recall", "f_score")]
    return scores.select("src", "dst", "n_cases", *weighted)
