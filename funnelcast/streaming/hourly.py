"""Hourly engagement totals per objective from a stream of engagement rows.

Rows are placed in their partition hour.  A row is late when it arrives
more than seven days after its hour ended; late rows go to a separate
late-row table, so each hour's totals are closed a week after it ends.  The
rule uses each row's own arrival time, so the totals do not depend on how
rows were batched.

Each micro-batch writes its partial totals (and its late rows) into a folder
named by the batch id; a replayed batch overwrites its own folder, so a
restart never double counts.  The current totals are the sum of the stored
partials, a table of at most hours x objectives x batches rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcast.constants import ENGAGEMENT_METRICS
from funnelcast.functions.dates import is_partition_hour, partition_hour_start
from funnelcast.sources.sinks import path_exists
from funnelcast.streaming.common import landing_stream, run_to_end, start_batches

LATE_AFTER_DAYS = 7


def classify_rows(rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Valid-hour rows with ``hour_start`` and a ``late`` flag (arrived over a week after the hour ended)."""
    hour = partition_hour_start("date_partition")
    closes = F.timestamp_add("DAY", F.lit(late_after_days), F.timestamp_add("HOUR", F.lit(1), hour))
    return (
        rows.where(is_partition_hour("date_partition"))
        .withColumn("hour_start", hour)
        .withColumn("late", F.col("received_at") > closes)
    )


def hourly_partials(classified: DataFrame) -> DataFrame:
    """On-time rows per hour and objective: row count and metric sums."""
    return (
        classified.where(~F.col("late"))
        .groupBy("hour_start", "objective")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.sum(m).alias(m) for m in ENGAGEMENT_METRICS],
            F.max("received_at").alias("last_received"),
        )
    )


def hourly_totals(partials: DataFrame) -> DataFrame:
    """Merge partial totals: counts add up; a metric stays null only if all its partials are null."""
    return partials.groupBy("hour_start", "objective").agg(
        F.sum("rows").cast("bigint").alias("rows"), *[F.sum(m).cast("bigint").alias(m) for m in ENGAGEMENT_METRICS]
    )


def read_hourly_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Current totals: the sum of every committed batch's partials."""
    schema = (
        "hour_start timestamp, objective string, rows bigint, "
        + ", ".join(f"{m} bigint" for m in ENGAGEMENT_METRICS)
        + ", batch_id bigint"
    )
    return hourly_totals(spark.read.schema(schema).parquet(f"{out_root}/partials"))


def run_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    out_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the rows present in ``source_dir``: partial totals and late rows per batch, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_rows(batch).persist()
        try:
            hourly_partials(classified).write.mode("overwrite").parquet(f"{out_root}/partials/batch_id={batch_id}")
            (
                classified.where(F.col("late"))
                .drop("late")
                .write.mode("overwrite")
                .parquet(f"{out_root}/late_rows/batch_id={batch_id}")
            )
        finally:
            classified.unpersist()

    stream = landing_stream(spark, source_dir, source_schema, max_files_per_trigger)
    run_to_end(start_batches(stream, handle, checkpoint_dir))


def closed_hourly_totals(spark: SparkSession, out_root: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Totals of the hours that are closed: ended more than ``late_after_days`` before the latest arrival seen.

    A closed hour can no longer receive on-time rows, so its totals are
    final.  The latest arrival comes from the stored batches themselves
    (largest ``received_at`` among on-time and late rows), so the cut is
    the same however the stream was batched.
    """
    totals = read_hourly_totals(spark, out_root)
    partial_schema = (
        "hour_start timestamp, objective string, rows bigint, "
        + ", ".join(f"{m} bigint" for m in ENGAGEMENT_METRICS)
        + ", last_received timestamp, batch_id bigint"
    )
    latest = spark.read.schema(partial_schema).parquet(f"{out_root}/partials").agg(F.max("last_received")).collect()[0][0]
    late_path = f"{out_root}/late_rows"
    if path_exists(spark, late_path):
        late_latest = spark.read.parquet(late_path).agg(F.max("received_at")).collect()[0][0]
        if late_latest is not None and (latest is None or late_latest > latest):
            latest = late_latest
    if latest is None:
        return totals.limit(0)
    closes = F.timestamp_add("DAY", F.lit(late_after_days), F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")))
    return totals.where(closes < F.lit(latest))
