"""The served-request log: numbering, batching, key census and de-duplication.

The request context is a free-form map whose keys vary between requests.
The census of keys scans the log in numbered chunks and merges the chunks'
key sets; the chunk numbering is a distributed global order (range
partitioning plus per-partition offsets), never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators.ranking import chunk_rows, global_row_number
from funnelcast.session import new_work_dir, read_table
from funnelcast.sources.readers import scan_orc
from funnelcast.sources.sinks import read_batches, write_batch

ORDER = ("logged_at", "request_id")
CHUNK_SIZE = 100_000


def numbered_requests(log: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Every request-log row numbered in (logged_at, request_id) order, with its chunk."""
    return chunk_rows(log, list(ORDER), size)


def request_row_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row numbers from 1 and chunk ids of 100,000 rows over the whole request log."""
    numbered = numbered_requests(read_table(spark, data_dir, "request_log").select(*ORDER))
    return numbered.select("request_id", "logged_at", "row_num", "chunk_id")


def map_key_census(df: DataFrame, map_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct keys of a map column (per ``by`` groups); null and empty maps add nothing."""
    return df.select(*by, F.explode(F.map_keys(map_col)).alias("key")).distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Merge several key sets into one, each key once."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def context_keys_frame(log: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Keys of the request contexts, gathered per numbered chunk and then merged.

    Only the keys are moved for the numbering, never the values.  Both steps are aggregations with map-side combining: a chunk's key set is
    a handful of rows however many requests it holds.
    """
    keys = log.select(*ORDER, F.map_keys("request_context").alias("keys"))
    per_chunk = numbered_requests(keys, size).select("chunk_id", F.explode("keys").alias("key")).distinct()
    return per_chunk.select("key").distinct()


def request_context_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census of every key in the request-context maps."""
    return context_keys_frame(read_table(spark, data_dir, "request_log"))


def context_features(entries: DataFrame) -> DataFrame:
    """Every distinct ``key`` and ``value`` with its count of ``requests``, numbered from 0, the most frequent first."""
    counts = entries.where("key is not null").groupBy("key", "value").agg(F.count("*").alias("requests"))
    numbered = global_row_number(counts, [F.desc("requests"), "key", "value"], "number")
    return numbered.select((F.col("number") - 1).cast("int").alias("number"), "key", "value", "requests")


def request_feature_frame(log: DataFrame, features_path: str) -> DataFrame:
    """Each request once, with the sorted numbers of the features in its context; stores the feature list.

    A request without entries, or with null values only, has an empty list.
    """
    once = log.select("request_id", "request_context").dropDuplicates(["request_id"])
    entries = once.select("request_id", F.explode_outer("request_context"))
    entries = entries.withColumn("key", F.when(F.col("value").isNotNull(), F.col("key")))
    context_features(entries).write.parquet(features_path)
    features = log.sparkSession.read.parquet(features_path).select("number", "key", "value")
    found = entries.join(features, ["key", "value"], "left")
    return found.groupBy("request_id").agg(F.array_sort(F.collect_list("number")).alias("features"))


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log's contexts as numbered features, read from an ORC copy of the log."""
    log, root = read_table(spark, data_dir, "request_log"), new_work_dir(spark, "request_features")
    log.write.orc(f"{root}/log")
    return request_feature_frame(scan_orc(spark, f"{root}/log", log.schema), f"{root}/features")


def request_log_dedup(spark: SparkSession, data_dir: str, root: str | None = None, load: int = 0) -> DataFrame:
    """Each request once, from all loads of the table at ``root`` (default: a new one).

    The log is added as batch ``load``; loading it again leaves the table's rows unchanged.
    """
    log = read_table(spark, data_dir, "request_log")
    path = f"{root or new_work_dir(spark, 'request_log')}/requests"
    write_batch(log.dropDuplicates(["request_id"]), path, load)
    return read_batches(spark, path, log.schema).dropDuplicates(["request_id"])
