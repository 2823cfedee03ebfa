"""The set of request-context keys, kept current as the request log streams in.

Each micro-batch stores its keys with the earliest time each was logged; reading takes the
earliest time per key.  A replayed batch replaces its first attempt, so restarts leave the
result equal to the census over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from funnelcast.sources.sinks import read_batches, write_batch
from funnelcast.streaming.common import landing_stream, run_to_end, start_batches

KEY_SCHEMA = StructType([StructField("key", StringType()), StructField("first_logged_at", TimestampType())])


def first_seen_keys(log: DataFrame) -> DataFrame:
    """Per map key, the smallest ``logged_at`` of a row whose context holds it."""
    return (
        log.select(F.explode(F.map_keys("request_context")).alias("key"), "logged_at")
        .groupBy("key")
        .agg(F.min("logged_at").alias("first_logged_at"))
    )


def run_key_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    table: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the request-log files present in ``source_dir`` and return all keys of the ``table`` so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_seen_keys(batch), table, batch_id)

    stream = landing_stream(spark, source_dir, source_schema, max_files_per_trigger)
    run_to_end(start_batches(stream, handle, checkpoint_dir))
    return read_batches(spark, table, KEY_SCHEMA).groupBy("key").agg(F.min("first_logged_at").alias("first_logged_at"))
