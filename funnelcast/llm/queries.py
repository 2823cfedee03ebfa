"""The text operators applied to the standard tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.common import id_bucket, read_documents
from funnelcast.llm.decontamination import find_benchmark_items
from funnelcast.llm.exact_dedup import equal_text_groups
from funnelcast.llm.language_model import score_texts
from funnelcast.llm.mixing import cyclic_weights, mix_sources
from funnelcast.llm.quality import score_quality, train_quality
from funnelcast.llm.secret_scan import scan_secrets
from funnelcast.llm.simhash import near_duplicate_groups
from funnelcast.llm.toxicity import score_toxicity, train_toxicity
from funnelcast.llm.web_archive import mark_revisits, read_archives, write_archives
from funnelcast.session import new_work_dir

GOOD_ENOUGH = 0.3
TOXIC = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 in turn takes from every document."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, cyclic_weights(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (as hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from the labels."""
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    model = train_quality(docs, labels.where(~held_out))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    return scan_secrets(read_documents(spark, data_dir))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from the labels."""
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays among those with equal text."""
    return equal_text_groups(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie and word-model scores of every document, learnt from four fifths of the ids."""
    docs = read_documents(spark, data_dir)
    held_out = id_bucket(F.col("doc_id"), 5) == 1
    scores = score_texts(docs, docs.where(~held_out), ["doc_id"])
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from packaged web archives that store equal payloads once."""
    folder = new_work_dir(spark, "archives")
    paths = write_archives(mark_revisits(read_documents(spark, data_dir, "pages")), folder)
    return read_archives(paths, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place of its best copy."""
    return find_benchmark_items(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
