"""Models of engaged months from recency-band exposures.

Which recency bands predict how many months a pair engages?  The training
table is the exposure feature table for one metric (total engagements by
default): 30 band counts as features and the engaged-month label (0 to 12)
as classes.  The rows stay on the executors; only coefficients, importances
and small matrices reach the driver.

The logistic fits are the usual "C = 1" L2 model on unscaled features: the
summed log loss plus ``|W|^2 / 2``.  All folds are fitted in the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.constants import BAND_NAMES, OBJECTIVE_PREFIXES
from funnelcast.operators.forest import forest_importances
from funnelcast.operators.ranking import global_row_number
from funnelcast.operators.softmax import SoftmaxModel, fit_softmax, held_out_hits, share_curvature
from funnelcast.plans.exposure import exposure_features_frame
from funnelcast.session import checkpointed, collect_bounded, new_work_dir, read_table, right_sized

log = logging.getLogger(__name__)

FEATURES: tuple[str, ...] = tuple(f"{p}_{b}" for _, p in OBJECTIVE_PREFIXES for b in BAND_NAMES)
MODEL_METRIC = "total_engagements"
FOLDS = 10
MAX_CLASSES = 100
# Bytes per training row: 30 counts stored twice (columns and vector) plus keys.
ROW_BYTES = 600
#: Pattern rows of each class that a fit of all rows takes its first steps on.
START_ROWS = 5_000


def training_table(spark: SparkSession, data_dir: str, metric: str = MODEL_METRIC) -> DataFrame:
    """Feature rows of one metric with a ``features`` vector, checkpointed for repeated fits."""
    from pyspark.ml.functions import array_to_vector

    facts = read_table(spark, data_dir, "engagement_daily")
    rows = exposure_features_frame(facts, metrics=(metric,)).where(F.col("metric") == metric)
    vec = array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES]))
    table = checkpointed(
        rows.select("account_urn", "member_id", F.col("label").cast("double").alias("label"), *FEATURES, vec.alias("features"))
    )
    return right_sized(table, table.count(), ROW_BYTES)


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``: within each label, rows ordered by (account_urn, member_id) get ``(position - 1) mod folds``.

    Positions come from one distributed global numbering minus each label's
    starting offset, so the largest class is never numbered in one task.
    """
    numbered = global_row_number(rows, ["label", "account_urn", "member_id"], "_rn")
    counts = collect_bounded(rows.groupBy("label").count(), MAX_CLASSES, "label classes")
    start, running = {}, 0
    for r in sorted(counts, key=lambda r: r["label"]):
        start[float(r["label"])] = running
        running += int(r["count"])
    offsets = F.create_map(*[x for k, v in start.items() for x in (F.lit(k), F.lit(v))])
    position = F.col("_rn") - offsets[F.col("label")]
    return numbered.withColumn("fold", F.pmod(position - 1, F.lit(folds)).cast("int")).drop("_rn")


def pattern_counts(rows: DataFrame) -> DataFrame:
    """Equal training rows as one row with their ``count``, stored for repeated passes.

    The passes compute far more than they read, so even a small table is spread over all cores.
    """
    features = F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    counted = checkpointed(rows.groupBy("label", "fold", features).count())
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return counted if counted.rdd.getNumPartitions() >= cores else checkpointed(counted.repartition(cores))


def starting_rows(patterns: DataFrame, totals: dict[float, int]) -> DataFrame:
    """About ``START_ROWS`` patterns of each class, counted so that they stand for its ``totals`` rows.

    The more often a pattern occurs, the likelier it is taken; the choice repeats itself on equal tables.
    """
    total = F.create_map(*[F.lit(x) for item in totals.items() for x in item])[F.col("label")]
    share = F.least(F.lit(1.0), F.lit(START_ROWS) * F.col("count") / total)
    place = F.pmod(F.xxhash64("label", "fold", "features"), F.lit(2**30)) / 2**30
    chosen = patterns.withColumn("share", share).where(place < F.col("share"))
    few = chosen.select("label", "fold", "features", (F.col("count") / F.col("share")).alias("count"))
    return checkpointed(few.repartition(patterns.sparkSession.sparkContext.defaultParallelism))


def fit_all_rows(patterns: DataFrame) -> SoftmaxModel:
    """The logistic model of every row.

    Most steps only lead to the neighbourhood of the optimum, so on a large table they are
    taken on a few rows, and the passes over all rows start from there.
    """
    sizes = collect_bounded(patterns.groupBy("label").agg(F.count("*"), F.sum("count")), MAX_CLASSES, "classes")
    totals = {label: total for label, _, total in sorted(sizes)}
    model = SoftmaxModel(np.array(list(totals), dtype=float), np.zeros((len(totals), len(FEATURES) + 1)))
    if sum(rows for _, rows, _ in sizes) > 2 * START_ROWS * len(totals):
        fit_softmax(starting_rows(patterns, totals), [model], tolerance=1.0)
    fit_softmax(patterns, [model])
    return model


def coefficient_rows(model: SoftmaxModel) -> list[tuple]:
    """``(fold, class, feature, coefficient)`` for the classes of a fitted model."""
    return [
        (model.held_out, int(c), name, float(weight))
        for c, weights in zip(model.classes, model.weights, strict=True)
        for name, weight in zip(FEATURES, weights[:-1], strict=True)
    ]


def _present_classes(df: DataFrame) -> list[int]:
    return sorted(int(r["label"]) for r in collect_bounded(df.select("label").distinct(), MAX_CLASSES, "classes"))


def fit_folds(patterns: DataFrame) -> list[SoftmaxModel]:
    """One model per fold, fitted on the other folds, starting from the model of all rows."""
    start = fit_all_rows(patterns)
    seen = collect_bounded(patterns.select("fold", "label").distinct(), FOLDS * MAX_CLASSES, "classes by fold")
    models = []
    for fold in sorted({r["fold"] for r in seen}):
        present = np.isin(start.classes, [r["label"] for r in seen if r["fold"] != fold])
        models.append(SoftmaxModel(start.classes[present], start.weights[present], held_out=int(fold)))
    if models:
        share_curvature(patterns, start, models)
    fit_softmax(patterns, models)
    return models


def cross_validate(rows: DataFrame, folds: int = FOLDS) -> tuple[list[tuple], list[tuple]]:
    """Per-fold accuracy rows and coefficient rows of the models fitted on the other folds."""
    patterns = pattern_counts(with_folds(rows, folds))
    models = fit_folds(patterns)
    hits = held_out_hits(patterns, models) if models else {}
    accuracy = [(fold, n, right / n) for fold, (n, right) in sorted(hits.items())]
    return accuracy, [row for model in models for row in coefficient_rows(model)]


COEF_SCHEMA = "fold int, class int, feature string, coefficient double"


def engagement_level_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold accuracy of the multiclass logistic model; fold coefficients and the mean are stored."""
    accs, coefs = cross_validate(training_table(spark, data_dir))
    out_dir = new_work_dir(spark, "engagement_level_models")
    spark.createDataFrame(coefs, COEF_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    result = spark.createDataFrame(accs, "fold int, n_test bigint, accuracy double")
    mean = float(np.mean([a for _, _, a in accs])) if accs else None
    spark.createDataFrame([(mean,)], "mean_accuracy double").write.mode("overwrite").parquet(f"{out_dir}/mean_accuracy")
    log.info("mean cross-validated accuracy: %s", mean)
    return result


def engagement_coefficient_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and class, features ranked by signed coefficient, then name, both descending."""
    _, coefs = cross_validate(training_table(spark, data_dir))
    df = spark.createDataFrame(coefs, COEF_SCHEMA)
    # Each window partition holds the 30 features of one fold and class.
    w = Window.partitionBy("fold", "class").orderBy(F.col("coefficient").desc(), F.col("feature").desc())
    return df.select("fold", "class", F.row_number().over(w).cast("int").alias("rank"), "feature", "coefficient")


def engagement_coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and population variance of each band's coefficient across the classes present."""
    model = fit_all_rows(pattern_counts(training_table(spark, data_dir).withColumn("fold", F.lit(0))))
    coefs = spark.createDataFrame(coefficient_rows(model), COEF_SCHEMA)
    return coefs.groupBy("feature").agg(
        F.median("coefficient").alias("median"),
        F.avg("coefficient").alias("mean"),
        F.var_pop("coefficient").alias("var_pop"),
    )


def engagement_forest_importances(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 0) -> DataFrame:
    """Normalised impurity importance of each band in a random forest of fully grown trees."""
    patterns = pattern_counts(training_table(spark, data_dir).withColumn("fold", F.lit(0)))
    imp = forest_importances(patterns, _present_classes(patterns), len(FEATURES), trees, seed)
    return spark.createDataFrame([(f, float(imp[i])) for i, f in enumerate(FEATURES)], "feature string, importance double")


def engagement_holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Repeatable train/test split by key: a seeded hash of (account_urn, member_id) against a threshold."""
    facts = read_table(spark, data_dir, "engagement_daily")
    pairs = (
        exposure_features_frame(facts, metrics=(MODEL_METRIC,))
        .where(F.col("metric") == MODEL_METRIC)
        .select("account_urn", "member_id")
        .distinct()
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "account_urn", "member_id"), F.lit(1_000_000))
    split = F.when(bucket < int(test_fraction * 1_000_000), F.lit("test")).otherwise(F.lit("train"))
    return pairs.select("account_urn", "member_id", split.alias("split"))


def centered_gram(rows: DataFrame, features: Sequence[str], label: str = "label") -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Means and centred cross-products of the features and the label: (means, XtX, Xty, mean_y).

    Two native MLlib passes: ``Summarizer`` for means and variances and
    ``Correlation`` for the correlation matrix (a distributed covariance),
    rescaled to cross-products.  Constant columns have no correlation and
    get zero cross-products.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation, Summarizer

    vec = array_to_vector(F.array(*[F.col(c).cast("double") for c in features], F.col(label).cast("double")))
    data = rows.select(vec.alias("v"))
    summary = data.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")).collect()[0]["s"]
    mean = summary["mean"].toArray()
    sd = np.sqrt(summary["variance"].toArray())
    n = float(summary["count"])
    corr = Correlation.corr(data, "v").collect()[0][0].toArray()
    corr = np.nan_to_num(corr, nan=0.0)
    cross = corr * np.outer(sd, sd) * (n - 1)
    k = len(features)
    return mean[:k], cross[:k, :k], cross[:k, k], float(mean[k])


def engagement_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of engaged months on the 30 band counts (minimum-norm when not unique)."""
    rows = training_table(spark, data_dir)
    mx, xtx, xty, my = centered_gram(rows, FEATURES)
    beta = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True) @ xty
    intercept = my - float(mx @ beta)
    out = [(f, float(b)) for f, b in zip(FEATURES, beta)] + [("intercept", intercept)]
    return spark.createDataFrame(out, "feature string, coefficient double")


def engagement_tree_fit(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Regression tree of engaged months on the band counts: importance of each band and the tree's size."""
    from pyspark.ml.regression import DecisionTreeRegressor

    rows = training_table(spark, data_dir)
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=0).fit(rows)
    imp = tree.featureImportances.toArray()
    out = [(f, float(imp[i]), int(tree.depth), int(tree.numNodes)) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(out, "feature string, importance double, tree_depth int, tree_nodes int")
