"""Last-engagement anchors maintained continuously as engagement rows arrive.

Each micro-batch is reduced to its latest engaged day per metric and pair, under the same
counting rules as the batch anchor job, and stored; reading takes the latest day per key.
A replayed batch replaces its first attempt, so late rows, replays and restarts leave the
result equal to the batch job over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from funnelcast.plans.exposure import anchors_frame
from funnelcast.sources.sinks import read_batches, write_batch
from funnelcast.streaming.common import landing_stream, run_to_end, start_batches

ANCHOR_SCHEMA = StructType(
    [
        StructField("metric", StringType()),
        StructField("account_urn", StringType()),
        StructField("member_id", LongType()),
        StructField("anchor_date", DateType()),
    ]
)
KEYS = ["metric", "account_urn", "member_id"]


def run_anchor_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    table: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the engagement rows present in ``source_dir`` and return the anchors of the ``table`` so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(anchors_frame(batch), table, batch_id, ["metric"])

    stream = landing_stream(spark, source_dir, source_schema, max_files_per_trigger)
    run_to_end(start_batches(stream, handle, checkpoint_dir))
    return read_batches(spark, table, ANCHOR_SCHEMA).groupBy(*KEYS).agg(F.max("anchor_date").alias("anchor_date"))
