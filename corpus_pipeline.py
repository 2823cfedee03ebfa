"""Builds a training corpus from raw documents in five stages.

Low-quality text goes first, then exact and near copies, then documents that hold benchmark
items; what is left is mixed by source.  Each stage takes the documents its predecessor kept
and decides on all of them.  ``run`` writes every stage as Parquet to the shared folder of
the session, so a lost executor costs no more than its own part of one stage.

Rows are told apart by id and text together: ids may be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.llm.common import read_documents
from funnelcast.llm.decontamination import find_benchmark_items
from funnelcast.llm.exact_dedup import equal_text_groups
from funnelcast.llm.mixing import cyclic_weights, mix_sources
from funnelcast.llm.quality import score_quality, train_quality
from funnelcast.llm.simhash import near_duplicate_groups
from funnelcast.session import new_work_dir

#: Documents that score below this are rejected.
LEAST_QUALITY = 0.3


def row_key() -> Column:
    """Id and text hash, which tell any two different rows apart."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    """The columns that operators read, with the row key as id."""
    return docs.select(row_key().alias("doc_id"), "source", "text")


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside their key, so that no column name can clash."""
    return docs.select(row_key().alias("row_key"), F.struct(*docs.columns).alias("row"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects what the quality classifier scores low."""
    model = train_quality(docs, read_documents(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_quality(rows, model, ["row"]).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group with equal text, also where whole rows repeat."""
    kept = equal_text_groups(_keyed(docs)).where("kept").select(F.col("doc_id").alias("row_key")).distinct()
    one = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return _rows(docs).join(kept, "row_key").withColumn("copy", one).where("copy = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    groups = near_duplicate_groups(_keyed(docs), shingle_words=3, max_distance=3)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row_key")).distinct()
    return _rows(docs).join(first, "row_key").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_benchmark_items(_keyed(docs), read_documents(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return _rows(docs).join(leaks, "row_key", "left_anti").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``passes`` over each and their place in the mix (``virtual_finish``)."""
    mix = mix_sources(_keyed(docs), cyclic_weights(docs)).where("passes > 0")
    mix = mix.select(F.col("doc_id").alias("row_key"), "passes", "virtual_finish").dropDuplicates(["row_key"])
    rows = _rows(docs.drop("passes", "virtual_finish"))
    return rows.join(mix, "row_key").select("row.*", "passes", "virtual_finish")


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the mixed corpus."""
    folder = new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
