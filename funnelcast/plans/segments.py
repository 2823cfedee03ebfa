"""Funnel-stage segmentation of account-member pairs from daily ad statistics.

Daily statistics are summed per pair and period, standardised against all
pairs of the same period (or with a scaler frozen on a training month), and
each pair is assigned the stage of the nearest centroid of a saved k-means
model.  Stage snapshots are stored one folder per week and can be read back
as one table; snapshots that are delivered again change nothing.

Scale notes: the weekly rollup is computed once and checkpointed to the
shared folder, because both the per-period statistics and the scoring read
it.  Per-period statistics have one row per period, so they are collected
under a row bound and broadcast; centroids are literals.  Nothing is
partitioned by account alone, so the hot account never lands in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from funnelcast.constants import AD_METRICS, EXPOSURE_END, PERIOD_ORIGIN, TRAINING_END, TRAINING_START
from funnelcast.functions.dates import parse_date, period_start
from funnelcast.operators.kmeans import fit_clusters
from funnelcast.operators.vectors import metric_vector, nearest_centroid, standardized
from funnelcast.session import checkpointed, collect_bounded, new_work_dir, read_table, small_table, spread_by
from funnelcast.sources.sinks import clustered_for_write, read_batches, write_batch

PAIR = ("account_id", "member_id")

# Periods per table are bounded by the calendar (one per week); centroid
# models by their k.  These bounds guard every collect and broadcast below.
MAX_PERIODS = 100_000
MAX_CENTROIDS = 1_000

#: Rows, counted once per window that covers them, that one task sums in memory.
TASK_WINDOW_ROWS = 1_000_000


def _metric_sums(metrics: Sequence[str]) -> list[Column]:
    return [F.sum(m).alias(m) for m in metrics]


def daily_stats_frame(stats: DataFrame, metrics: Sequence[str] = AD_METRICS) -> DataFrame:
    """Per day, account and member (null member its own group): each metric's sum."""
    return (
        stats.withColumn("stat_date", parse_date("date_partition"))
        .groupBy("stat_date", *PAIR)
        .agg(*_metric_sums(metrics))
    )


def daily_member_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-pair sums of the fourteen statistics, written as one dated snapshot per day."""
    daily = daily_stats_frame(read_table(spark, data_dir, "ad_stats_daily"))
    path = f"{new_work_dir(spark, 'daily_member_stats')}/daily"
    clustered_for_write(daily, ["stat_date"]).write.mode("overwrite").partitionBy("stat_date").parquet(path)
    schema = StructType(
        [StructField("account_id", LongType()), StructField("member_id", LongType())]
        + [StructField(m, LongType()) for m in AD_METRICS]
        + [StructField("stat_date", DateType())]
    )
    return spark.read.schema(schema).parquet(path).select("stat_date", *PAIR, *AD_METRICS)


def weekly_rollup_frame(
    stats: DataFrame,
    origin: dt.date = PERIOD_ORIGIN,
    length_days: int = 7,
    metrics: Sequence[str] = AD_METRICS,
) -> DataFrame:
    """Per period, account and member: each metric's sum (null when all inputs are null)."""
    return (
        stats.withColumn("period_start", period_start(parse_date("date_partition"), origin, length_days))
        .groupBy("period_start", *PAIR)
        .agg(*_metric_sums(metrics))
    )


def weekly_member_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per-pair sums of the fourteen statistics over the year."""
    return weekly_rollup_frame(read_table(spark, data_dir, "ad_stats_daily"))


def known_member_rollup(stats: DataFrame) -> DataFrame:
    """Weekly rollup of pairs with a known member, checkpointed for reuse."""
    return checkpointed(weekly_rollup_frame(stats.where(F.col("member_id").isNotNull())))


def period_statistics(
    rollup: DataFrame, metrics: Sequence[str] = AD_METRICS, period: str = "period_start"
) -> DataFrame:
    """Per period: mean and sample standard deviation of each metric (nulls as 0), broadcast-ready."""
    aggs = []
    for m in metrics:
        x = F.coalesce(F.col(m), F.lit(0)).cast("double")
        aggs += [F.avg(x).alias(f"mean_{m}"), F.stddev_samp(x).alias(f"sd_{m}")]
    return small_table(rollup.groupBy(period).agg(*aggs), MAX_PERIODS, "period statistics")


def with_period_z(rollup: DataFrame, metrics: Sequence[str] = AD_METRICS, period: str = "period_start") -> DataFrame:
    """Add ``z``: each pair's metric vector standardised within its period."""
    stats = period_statistics(rollup, metrics, period)
    joined = rollup.join(stats, period)
    values = [F.coalesce(F.col(m), F.lit(0)).cast("double") for m in metrics]
    z = standardized(values, [F.col(f"mean_{m}") for m in metrics], [F.col(f"sd_{m}") for m in metrics])
    return joined.select(*rollup.columns, z.alias("z"))


def period_standardized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's weekly metric vector standardised against all pairs of the same week."""
    rollup = known_member_rollup(read_table(spark, data_dir, "ad_stats_daily"))
    return with_period_z(rollup).select("period_start", *PAIR, "z")


def load_centroids(centroids: DataFrame) -> list[tuple[int, list[float]]]:
    """Saved centroid rows as ``(segment, center)``, collected under a bound."""
    rows = collect_bounded(centroids.select("segment", "center"), MAX_CENTROIDS, "centroid model")
    return sorted((int(r["segment"]), [float(x) for x in r["center"]]) for r in rows)


def assign_segments(scored: DataFrame, centers: Sequence[tuple[int, Sequence[float]]], z: str = "z") -> DataFrame:
    """Add ``segment``: the nearest centre to ``z`` (ties to the smaller id)."""
    return scored.withColumn("segment", nearest_centroid(F.col(z), centers).cast("int"))


def snapshot_columns() -> list[str]:
    return ["period_start", *PAIR, "segment", *AD_METRICS]


def weekly_segments_frame(stats: DataFrame, centroids: DataFrame) -> DataFrame:
    """Stage per pair and week from per-week standardisation and the saved centroids."""
    rollup = known_member_rollup(stats)
    return assign_segments(with_period_z(rollup), load_centroids(centroids)).select(*snapshot_columns())


SNAPSHOT_CSV_SCHEMA = StructType(
    [StructField("account_id", LongType()), StructField("member_id", LongType()), StructField("segment", IntegerType())]
    + [StructField(m, LongType()) for m in AD_METRICS]
    + [StructField("period_start", DateType())]
)


def write_weekly_snapshots(snapshots: DataFrame, path: str, period: str = "period_start") -> None:
    """One header-bearing comma-separated folder per period (``period_start=<date>``)."""
    (
        clustered_for_write(snapshots, [period])
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy(period)
        .csv(path)
    )


def read_weekly_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """All weekly folders through one path pattern, the week recovered from each folder name."""
    df = (
        spark.read.option("header", True)
        .option("basePath", path)
        .schema(SNAPSHOT_CSV_SCHEMA)
        .csv(f"{path}/period_start=*")
    )
    return df.select(*snapshot_columns())


def weekly_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly stage of every pair under the saved model, stored one text folder per week."""
    snaps = checkpointed(
        weekly_segments_frame(read_table(spark, data_dir, "ad_stats_daily"), read_table(spark, data_dir, "segment_centroids"))
    )
    write_weekly_snapshots(snaps, f"{new_work_dir(spark, 'weekly_segments')}/weeks")
    return snaps


def snapshot_period_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly stage folders, then read them all back as one typed table."""
    snaps = weekly_segments_frame(
        read_table(spark, data_dir, "ad_stats_daily"), read_table(spark, data_dir, "segment_centroids")
    )
    path = f"{new_work_dir(spark, 'weekly_reload')}/weeks"
    write_weekly_snapshots(snaps, path)
    return read_weekly_snapshots(spark, path)


def training_rows(
    stats: DataFrame,
    start: dt.date = TRAINING_START,
    end: dt.date = TRAINING_END,
    metrics: Sequence[str] = AD_METRICS,
) -> DataFrame:
    """Per pair with a known member: metric sums over ``[start, end]`` (nulls as 0) as ``x``."""
    day = parse_date("date_partition")
    sums = (
        stats.where(
            F.col("member_id").isNotNull()
            & (F.col("date_partition") >= start.isoformat())
            & (F.col("date_partition") <= end.isoformat())
        )
        .where(day.between(F.lit(start), F.lit(end)))
        .groupBy(*PAIR)
        .agg(*_metric_sums(metrics))
    )
    return sums.select(*PAIR, *metrics, metric_vector(metrics).alias("x"))


def frozen_scaler(training: DataFrame, metrics: Sequence[str] = AD_METRICS) -> DataFrame:
    """One row: mean and sample standard deviation of each metric over the training rows."""
    aggs = []
    for i, m in enumerate(metrics):
        x = F.col("x")[i]
        aggs += [F.avg(x).alias(f"mean_{m}"), F.stddev_samp(x).alias(f"sd_{m}")]
    return training.agg(*aggs)


def apply_frozen_scaler(rollup: DataFrame, scaler_row, metrics: Sequence[str] = AD_METRICS) -> DataFrame:
    """Standardise each week's vector with fixed means and deviations (0 where sd is 0)."""
    values = [F.coalesce(F.col(m), F.lit(0)).cast("double") for m in metrics]
    means = [F.lit(scaler_row[f"mean_{m}"]).cast("double") for m in metrics]
    sds = [F.lit(scaler_row[f"sd_{m}"]).cast("double") for m in metrics]
    return rollup.withColumn("z", standardized(values, means, sds))


def weekly_segments_frozen_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly stages scored with one scaler frozen on the training month, stored beside the model."""
    stats = read_table(spark, data_dir, "ad_stats_daily")
    model_dir = new_work_dir(spark, "frozen_scale_model")
    centroids = read_table(spark, data_dir, "segment_centroids")
    centroids.write.mode("overwrite").parquet(f"{model_dir}/centroids")
    frozen_scaler(training_rows(stats)).write.mode("overwrite").parquet(f"{model_dir}/scaler")
    scaler = collect_bounded(spark.read.parquet(f"{model_dir}/scaler"), 1, "frozen scaler")[0]
    centers = load_centroids(spark.read.parquet(f"{model_dir}/centroids"))
    rollup = weekly_rollup_frame(stats.where(F.col("member_id").isNotNull()))
    return assign_segments(apply_frozen_scaler(rollup, scaler), centers).select(*snapshot_columns())


def stage_transitions(snapshots: DataFrame, period: str = "period_start", step_days: int = 7) -> DataFrame:
    """Each pair's stage in one period and in the period ``step_days`` later (when both exist).

    The window is partitioned by pair, so a partition holds one row per
    period of one pair: bounded by the calendar, whatever the skew.
    """
    w = Window.partitionBy(*PAIR).orderBy(period)
    nxt = F.lead(F.struct(F.col(period).alias("p"), F.col("segment").alias("s"))).over(w)
    return (
        snapshots.select(*PAIR, period, "segment", nxt.alias("nxt"))
        .where(F.col("nxt.p") == F.date_add(F.col(period), step_days))
        .select(*PAIR, period, F.col("segment").alias("src"), F.col("nxt.s").alias("dst"))
    )


def percent_of_total(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> Column:
    """``100 * count / total`` where total is over ``by`` groups (the whole table when empty).

    Used only on aggregated tables (stages x stages), never on raw rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w)


def model_stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-to-week stage moves of pairs scored by the saved model, as counts and percent."""
    snaps = weekly_segments_frame(
        read_table(spark, data_dir, "ad_stats_daily"), read_table(spark, data_dir, "segment_centroids")
    )
    counts = stage_transitions(snaps).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.select("src", "dst", "transitions", percent_of_total(counts, "transitions").alias("percent"))


def account_stage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and week, members per stage and their share of the account's pairs."""
    snaps = weekly_segments_frame(
        read_table(spark, data_dir, "ad_stats_daily"), read_table(spark, data_dir, "segment_centroids")
    )
    counts = snaps.groupBy("account_id", "period_start", "segment").agg(F.count(F.lit(1)).alias("members"))
    # The window runs over the aggregated counts: at most one row per stage per account-week.
    share = percent_of_total(counts, "members", ("account_id", "period_start"))
    return counts.select("account_id", "period_start", "segment", "members", share.alias("share"))


# ---------------------------------------------------------------- model fitting


def _training_vectors(stats: DataFrame):
    from pyspark.ml.functions import array_to_vector

    return training_rows(stats).select(*PAIR, array_to_vector("x").alias("features"))


def fit_segment_model(training, k: int = 10, seed: int = 1, max_iter: int = 300):
    """Standardise (mean, sample sd; constant columns give 0) and fit k-means, as one pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler

    scaler = StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="z", predictionCol="segment", k=k, seed=seed, maxIter=max_iter, tol=0.0)
    return Pipeline(stages=[scaler, kmeans]).fit(training)


def segment_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ten-stage model on standardised 30-day sums, save it, reload it and report centres and sizes."""
    from pyspark.ml import PipelineModel

    training = checkpointed(_training_vectors(read_table(spark, data_dir, "ad_stats_daily")))
    model_path = f"{new_work_dir(spark, 'segment_model')}/model"
    fit_segment_model(training).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    kmeans = model.stages[-1]
    centers = [(i, [float(x) for x in c]) for i, c in enumerate(kmeans.clusterCenters())]
    sizes = model.transform(training).groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    center_df = spark.createDataFrame(centers, "segment int, center array<double>")
    out = center_df.join(F.broadcast(sizes), "segment", "left").select(
        "segment", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )
    return out


def choose_segment_count(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 4, 6, 8, 10)
) -> DataFrame:
    """Within-cluster cost and silhouette of k-means fits for several k, to pick the stage count."""
    training = checkpointed(training_rows(read_table(spark, data_dir, "ad_stats_daily")).select("x"))
    places = range(len(AD_METRICS))
    scale = training.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_samp) for i in places]).first()
    means, sds = ([F.lit(v) for v in part] for part in (scale[: len(places)], scale[len(places) :]))
    points = checkpointed(training.select(standardized([F.col("x")[i] for i in places], means, sds).alias("z")))
    fits = zip(ks, fit_clusters(points, ks), strict=True)
    rows = [(k, fit.cost, fit.silhouette, int((fit.rows > 0).sum())) for k, fit in fits]
    return spark.createDataFrame(rows, "k int, cost double, silhouette double, clusters int")


# ---------------------------------------------------------------- stored snapshots


SNAPSHOT_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("member_id", LongType()),
        StructField("period", DateType()),
        StructField("segment", IntegerType()),
    ]
    + [StructField(m, LongType()) for m in AD_METRICS]
)


def snapshot_store_upsert(spark: SparkSession, data_dir: str, root: str | None = None, delivery: int = 0) -> DataFrame:
    """One snapshot per account, member and week from all deliveries to the table at ``root`` (default: a new one).

    The delivered snapshots are added as batch ``delivery``, one folder per week.
    """
    keys = ["account_id", "member_id", "period"]
    path = f"{root or new_work_dir(spark, 'snapshot_store')}/snapshots"
    write_batch(read_table(spark, data_dir, "segment_snapshots").dropDuplicates(keys), path, delivery, ["period"])
    return read_batches(spark, path, SNAPSHOT_SCHEMA).dropDuplicates(keys)


def counted_snapshots(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots with repeats removed and unknown stages left out.

    Rows sharing account, member and week are copies, so de-duplicating on
    that key equals de-duplicating on every column, with a narrower shuffle.
    """
    return snapshots.where(F.col("segment").isNotNull()).dropDuplicates(["account_id", "member_id", "period"])


def segment_sizes_frame(snapshots: DataFrame) -> DataFrame:
    """Rows and percent of all counted rows per stage."""
    counts = counted_snapshots(snapshots).groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("segment", "rows", percent_of_total(counts, "rows").alias("percent"))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored snapshot rows in each stage."""
    return segment_sizes_frame(read_table(spark, data_dir, "segment_snapshots"))


def segment_sizes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage shares within each week."""
    snaps = counted_snapshots(read_table(spark, data_dir, "segment_snapshots"))
    counts = snaps.groupBy("period", "segment").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("period", "segment", "rows", percent_of_total(counts, "rows", ("period",)).alias("percent"))


def drop_last(df: DataFrame, order_by: str, n: int = 1) -> DataFrame:
    """All rows but the ``n`` last by a unique ordering column."""
    last = df.select(order_by).orderBy(F.col(order_by).desc()).limit(n)
    return df.join(F.broadcast(last), order_by, "left_anti")


def segment_sizes_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage-size table without the row of the largest stage id (percent not renormalised)."""
    return drop_last(segment_sizes(spark, data_dir), "segment").select("segment", "rows", "percent")


def segment_profiles_frame(centroids: DataFrame, metrics: Sequence[str] = AD_METRICS, k: int = 3) -> DataFrame:
    """Each centroid's ``k`` highest metrics (ties in metric order), with their standardised values."""
    names = F.array(*[F.lit(m) for m in metrics])
    exploded = centroids.select("segment", F.posexplode("center").alias("pos", "z"))
    w = Window.partitionBy("segment").orderBy(F.col("z").desc(), F.col("pos").asc())
    return (
        exploded.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("segment", F.col("rank").cast("int"), F.element_at(names, F.col("pos") + 1).alias("metric"), "z")
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three metrics of each stage's centroid, in standard deviations."""
    return segment_profiles_frame(read_table(spark, data_dir, "segment_centroids"))


def stage_metric_lift_frame(snapshots: DataFrame, metrics: Sequence[str] = AD_METRICS) -> DataFrame:
    """Mean of each metric per stage next to its overall mean, and their ratio (the stage's lift).

    Means treat a null metric as 0.  Rows are summed once per stage; the overall
    means come from those sums, so everything after runs on one row per stage.
    """
    totals = (
        counted_snapshots(snapshots)
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.coalesce(F.col(m), F.lit(0)).cast("double")).alias(m) for m in metrics])
    )
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("total")) for m in metrics])
    w = Window.partitionBy("metric")
    overall = F.sum("total").over(w) / F.sum("n").over(w)
    means = totals.select("segment", "n", F.inline(entries)).select(
        "segment", "metric", (F.col("total") / F.col("n")).alias("stage_mean"), overall.alias("overall_mean")
    )
    return means.withColumn("lift", F.try_divide("stage_mean", F.nullif(F.col("overall_mean"), F.lit(0.0))))


def stage_metric_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which metrics set each stored stage apart: per-stage metric means relative to the overall mean."""
    return stage_metric_lift_frame(read_table(spark, data_dir, "segment_snapshots"))


def period_rollup(
    stats: DataFrame,
    as_of: dt.date,
    length_days: int,
    step_days: int,
    horizon_days: int,
    keys: Sequence[str] = PAIR,
    metrics: Sequence[str] = AD_METRICS,
) -> DataFrame:
    """Sums over dated snapshot windows: every ``step_days`` back from ``as_of`` for ``horizon_days``.

    Window ``k`` ends on ``as_of - k * step_days`` (inclusive) and spans
    ``length_days`` days, so windows overlap when the length exceeds the
    step (a 30-day window every 7 days) and leave gaps when it is shorter
    (one day every week).  Each row is exploded into only the windows that
    cover it, then one aggregation sums every window at once, with no loop
    of jobs over dates.  Few rows share a pair and window, so they are shuffled
    by pair first and summed in tasks of bounded size.
    """
    n_windows = horizon_days // step_days + 1
    end = F.lit(as_of.isoformat()).cast("date")
    day = parse_date("date_partition")
    age = F.datediff(end, day)
    first_k = F.greatest(F.lit(0), F.ceil((age - F.lit(length_days - 1)) / F.lit(step_days)).cast("int"))
    last_k = F.least(F.lit(n_windows - 1), F.floor(age / F.lit(step_days)).cast("int"))
    # Null when no window covers the row (before the horizon, after as_of, or in a gap).
    ks = F.when((age >= 0) & (last_k >= first_k), F.sequence(first_k, last_k))
    covering = -(-length_days // step_days)
    spread = spread_by(stats.select("date_partition", *keys, *metrics), keys, stats.count(), TASK_WINDOW_ROWS // covering)
    exploded = spread.select(*keys, *metrics, F.explode(ks).alias("k"))
    return (
        exploded.withColumn("period_end", F.date_sub(end, F.col("k") * step_days))
        .groupBy("period_end", *keys)
        .agg(*_metric_sums(metrics))
    )


def rolling_stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage of every pair in overlapping 30-day windows, one ending every seven days for a year.

    The windows end on the last day of the exposure study's range and on every seventh day
    before it; early ones reach back before the data and hold fewer days.  Each window is
    stored as its own text folder.
    """
    stats = read_table(spark, data_dir, "ad_stats_daily").where(F.col("member_id").isNotNull())
    last_end = EXPOSURE_END - dt.timedelta(days=1)
    sums = checkpointed(period_rollup(stats, last_end, length_days=30, step_days=7, horizon_days=51 * 7))
    centers = load_centroids(read_table(spark, data_dir, "segment_centroids"))
    staged = assign_segments(with_period_z(sums, period="period_end"), centers).select(
        F.date_sub("period_end", 29).alias("window_start"),
        F.col("period_end").alias("window_end"),
        *PAIR,
        "segment",
        *AD_METRICS,
    )
    snaps = checkpointed(staged)
    write_weekly_snapshots(snaps, f"{new_work_dir(spark, 'rolling_segments')}/windows", "window_end")
    return snaps


def daily_monthly_stage_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each daily stage of a pair meets each stage of the month that holds the day.

    Months are summed from the daily sums, so the facts are read and shuffled once.  The join
    is by pair and month: at most 31 days meet one month.
    """
    stats = read_table(spark, data_dir, "ad_stats_daily").where(F.col("member_id").isNotNull())
    days = checkpointed(daily_stats_frame(stats).where(F.col("stat_date").isNotNull()))
    months = checkpointed(
        days.groupBy(F.trunc("stat_date", "month").alias("month"), *PAIR).agg(*_metric_sums(AD_METRICS))
    )
    centers = load_centroids(read_table(spark, data_dir, "segment_centroids"))
    by_day = assign_segments(with_period_z(days, period="stat_date"), centers).select(
        F.trunc("stat_date", "month").alias("month"), *PAIR, F.col("segment").alias("day_segment")
    )
    by_month = assign_segments(with_period_z(months, period="month"), centers).select(
        "month", *PAIR, F.col("segment").alias("month_segment")
    )
    met = by_day.join(by_month, ["month", *PAIR]).groupBy("day_segment", "month_segment")
    counts = met.agg(F.count(F.lit(1)).alias("pair_days"))
    return counts.withColumn("percent", percent_of_total(counts, "pair_days", ("day_segment",)))


def stage_profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage's three leading centroid metrics with display names for the stage and the metrics."""
    from funnelcast.plans.sheets import lookup_labels

    profiles = segment_profiles_frame(read_table(spark, data_dir, "segment_centroids"))
    labels = read_table(spark, data_dir, "display_labels")
    named = lookup_labels(profiles, "segment", labels, "segment", "stage_label")
    named = lookup_labels(named, "metric", labels, "metric", "metric_label")
    return named.select("segment", "stage_label", "rank", "metric", "metric_label", "z")
