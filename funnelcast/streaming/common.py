"""Shared pieces of the streaming jobs: the file stream source and run control.

Every job reads files landing in a folder with Structured Streaming, handles
each micro-batch with ``foreachBatch`` and writes results so that a replayed
batch (after a crash or restart, Spark re-runs the last uncommitted batch
with the same input) changes nothing: merges are idempotent or each batch's
output goes to a folder named by its batch id and is overwritten on replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchFn = Callable[[DataFrame, int], None]


def landing_stream(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_batches(
    stream: DataFrame,
    handle: BatchFn,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its own checkpoint folder.

    ``available_now`` processes everything present and stops (the batch-style
    run used for catch-up and tests); otherwise the query keeps running with
    the given trigger interval.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
