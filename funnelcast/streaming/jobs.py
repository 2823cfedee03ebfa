"""Streaming jobs run over stored tables: a catch-up on everything that has arrived so far.

A stored table is laid out as files in order of arrival, which the file stream then reads
in micro-batches, as it would read files that land one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.session import new_work_dir, read_table
from funnelcast.streaming.anchors import run_anchor_stream
from funnelcast.streaming.hourly import read_hourly_totals, run_hourly_stream
from funnelcast.streaming.request_keys import run_key_stream


def stage_landing(df: DataFrame, order_col: str, landing_dir: str, n_files: int | None = None) -> None:
    """Write the table as parquet files, each a contiguous range of arrival times.

    Without ``n_files`` the size of the data decides how many.
    """
    ranges = df.repartitionByRange(n_files, order_col) if n_files else df.repartitionByRange(order_col)
    ranges.sortWithinPartitions(order_col).write.parquet(landing_dir)


def files_at_once(spark: SparkSession) -> int:
    """Files in a micro-batch: enough to keep every core busy."""
    return spark.sparkContext.defaultParallelism


def streaming_engagement_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-engagement anchors, kept up to date as engagement rows arrive."""
    facts = read_table(spark, data_dir, "engagement_daily")
    work = new_work_dir(spark, "stream_anchors")
    stage_landing(facts, "received_at", f"{work}/landing")
    return run_anchor_stream(
        spark,
        f"{work}/landing",
        facts.schema,
        f"{work}/anchors",
        f"{work}/checkpoint",
        max_files_per_trigger=files_at_once(spark),
    )


def streaming_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per objective, with late rows in a table of their own."""
    facts = read_table(spark, data_dir, "engagement_daily")
    work = new_work_dir(spark, "stream_hourly")
    stage_landing(facts, "received_at", f"{work}/landing")
    run_hourly_stream(
        spark,
        f"{work}/landing",
        facts.schema,
        f"{work}/out",
        f"{work}/checkpoint",
        max_files_per_trigger=files_at_once(spark),
    )
    return read_hourly_totals(spark, f"{work}/out")


def streaming_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-context keys with the time each was first seen, as the log streams in."""
    log = read_table(spark, data_dir, "request_log")
    work = new_work_dir(spark, "stream_keys")
    stage_landing(log, "logged_at", f"{work}/landing")
    return run_key_stream(
        spark,
        f"{work}/landing",
        log.schema,
        f"{work}/keys",
        f"{work}/checkpoint",
        max_files_per_trigger=files_at_once(spark),
    )
