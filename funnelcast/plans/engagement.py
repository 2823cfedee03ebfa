"""Loading, checking and profiling the raw hourly engagement facts.

Jobs here validate rows (quarantining failures with reasons), load a clean
typed table idempotently, report late arrivals, and give account-level views
that join the urn-keyed engagement facts to the id-keyed ad statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from funnelcast.constants import ENGAGEMENT_METRICS, OBJECTIVE_PREFIXES
from funnelcast.functions.dates import (
    is_partition_hour,
    month_start,
    partition_date,
    partition_hour,
    partition_hour_start,
)
from funnelcast.functions.text import strip_prefix
from funnelcast.session import new_work_dir, read_table, spread_by
from funnelcast.sources.sinks import read_batches, write_batch

ACCOUNT_PREFIX = "acct-"

# Check names, in the sorted order they appear in a row's reasons.
CHECKS = ("bad_partition", "negative_metric", "no_member", "no_objective")


def failed_checks(metrics: tuple[str, ...] = ENGAGEMENT_METRICS) -> Column:
    """Sorted array of the names of the checks a raw engagement row fails."""
    negative = F.lit(False)
    for m in metrics:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    flags = [
        F.when(~is_partition_hour("date_partition"), F.lit("bad_partition")),
        F.when(negative, F.lit("negative_metric")),
        F.when(F.col("header").isNull() | F.col("header.member_id").isNull(), F.lit("no_member")),
        F.when(F.col("objective").isNull(), F.lit("no_objective")),
    ]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def validated(facts: DataFrame) -> DataFrame:
    """Every raw row with its failed checks (empty array when it passes)."""
    return facts.withColumn("reasons", failed_checks())


def quarantine_frame(facts: DataFrame) -> DataFrame:
    """One row per failing input row: identifying columns and the sorted reasons."""
    return validated(facts).where(F.size("reasons") > 0).select(
        "account_urn",
        F.col("header.member_id").alias("member_id"),
        "objective",
        "date_partition",
        "received_at",
        "reasons",
    )


def write_validated(facts: DataFrame, path: str) -> None:
    """Store clean and quarantined rows apart: ``quarantined=false|true`` folders.

    Each folder is written straight from the scan; splitting one write by folder would sort every task's rows.
    """
    rows = validated(facts)
    rows.where(F.size("reasons") == 0).write.mode("overwrite").parquet(f"{path}/quarantined=false")
    rows.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{path}/quarantined=true")


def engagement_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing engagement rows with their reasons, after storing clean and quarantined rows apart."""
    facts = read_table(spark, data_dir, "engagement_daily")
    path = f"{new_work_dir(spark, 'engagement_validation')}/rows"
    write_validated(facts, path)
    stored = spark.read.schema(
        StructType(facts.schema.fields + [StructField("reasons", ArrayType(StringType())), StructField("quarantined", BooleanType())])
    ).parquet(path)
    return stored.where(F.col("quarantined")).select(
        "account_urn",
        F.col("header.member_id").alias("member_id"),
        "objective",
        "date_partition",
        "received_at",
        "reasons",
    )


CLEAN_SCHEMA = StructType(
    [
        StructField("member_id", LongType()),
        StructField("surface", StringType()),
        StructField("account_urn", StringType()),
        StructField("objective", StringType()),
        StructField("event_date", DateType()),
        StructField("event_hour", IntegerType()),
        *[StructField(m, LongType()) for m in ENGAGEMENT_METRICS],
        StructField("received_at", TimestampType()),
    ]
)


#: Rows that one task searches for exact repeats in memory.
TASK_ROWS = 500_000


def without_repeats(rows: DataFrame, total: int) -> DataFrame:
    """Exact repeats kept once; ``total`` is about how many rows there are."""
    return spread_by(rows, ["account_urn", "member_id", "event_date", "event_hour"], total, TASK_ROWS).dropDuplicates()


def clean_rows(facts: DataFrame) -> DataFrame:
    """Valid rows flattened and typed, exact repeats kept once."""
    valid = (
        validated(facts)
        .where(F.size("reasons") == 0)
        .select(
            F.col("header.member_id").alias("member_id"),
            F.col("header.surface").alias("surface"),
            "account_urn",
            "objective",
            partition_date("date_partition").alias("event_date"),
            partition_hour("date_partition").alias("event_hour"),
            *ENGAGEMENT_METRICS,
            "received_at",
        )
    )
    return without_repeats(valid, facts.count())


def engagement_clean_load(spark: SparkSession, data_dir: str, root: str | None = None, load: int = 0) -> DataFrame:
    """Valid, de-duplicated engagement rows from all loads of the table at ``root`` (default: a new one).

    The facts are added as batch ``load``, one folder per date; loading the same rows again adds none.
    """
    path = f"{root or new_work_dir(spark, 'engagement_clean')}/clean"
    write_batch(clean_rows(read_table(spark, data_dir, "engagement_daily")), path, load, ["event_date"])
    stored = read_batches(spark, path, CLEAN_SCHEMA)
    return without_repeats(stored, stored.count())


def late_arrival_frame(facts: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per event date: rows, rows later than ``late_hours`` after their hour ended, worst delay in hours."""
    end = F.timestamp_add("HOUR", F.lit(1), partition_hour_start("date_partition"))
    delay = (F.unix_micros("received_at") - F.unix_micros(end)) / F.lit(3_600_000_000.0)
    return (
        facts.where(is_partition_hour("date_partition"))
        .select(partition_date("date_partition").alias("event_date"), delay.alias("delay"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > late_hours).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, rows, late rows (over 48 hours) and the largest delay."""
    return late_arrival_frame(read_table(spark, data_dir, "engagement_daily"))


def table_totals_frame(df: DataFrame, cols: tuple[str, ...] = ENGAGEMENT_METRICS) -> DataFrame:
    """Whole-table row count and column sums, a load check."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), *[F.sum(c).alias(f"sum_{c}") for c in cols])


def engagement_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and metric sums over the raw engagement facts."""
    return table_totals_frame(read_table(spark, data_dir, "engagement_daily"))


def studied_pairs(facts: DataFrame) -> DataFrame:
    """Distinct (account_urn, member_id) under the two studied objectives."""
    return (
        facts.where(F.col("objective").isin([o for o, _ in OBJECTIVE_PREFIXES]) & F.col("header.member_id").isNotNull())
        .select("account_urn", F.col("header.member_id").alias("member_id"))
        .distinct()
    )


def distinct_account_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account-member pairs seen under the studied objectives."""
    return studied_pairs(read_table(spark, data_dir, "engagement_daily"))


def urn_ids(facts: DataFrame) -> DataFrame:
    """Distinct account urns with their numeric account id (null when the urn is malformed)."""
    return facts.select("account_urn").distinct().select(
        "account_urn", strip_prefix("account_urn", ACCOUNT_PREFIX).alias("account_id")
    )


def account_urn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric account id of every account urn in the engagement facts."""
    return urn_ids(read_table(spark, data_dir, "engagement_daily"))


def engagement_overview_frame(facts: DataFrame, stats: DataFrame) -> DataFrame:
    """Per numeric account: engagement rows and engaged members next to ad-statistics rows and impressions.

    Distinct engaged members are counted in two levels (per account and
    member, then per account) so the hot account's rows are combined map-side.
    Both sides shrink to one row per account before the full outer join.
    """
    eng = (
        facts.select(
            strip_prefix("account_urn", ACCOUNT_PREFIX).alias("account_id"),
            F.col("header.member_id").alias("member_id"),
            "total_engagements",
        )
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", "member_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("total_engagements") > 0).alias("engaged"))
        .groupBy("account_id")
        .agg(
            F.sum("rows").alias("engagement_rows"),
            F.count_if(F.col("member_id").isNotNull() & F.coalesce(F.col("engaged"), F.lit(False))).alias(
                "engaged_members"
            ),
        )
    )
    st = stats.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("stats_rows"), F.sum("impressions").alias("impressions")
    )
    joined = eng.join(st, "account_id", "full_outer")
    return joined.select(
        "account_id",
        F.coalesce("engagement_rows", F.lit(0)).cast("bigint").alias("engagement_rows"),
        F.coalesce("engaged_members", F.lit(0)).cast("bigint").alias("engaged_members"),
        F.coalesce("stats_rows", F.lit(0)).cast("bigint").alias("stats_rows"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
    )


def account_engagement_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement facts and ad statistics side by side per numeric account."""
    return engagement_overview_frame(
        read_table(spark, data_dir, "engagement_daily"), read_table(spark, data_dir, "ad_stats_daily")
    )


def top_engaged_frame(facts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` pairs with the most total engagements, ranked from 1.

    ``orderBy`` + ``limit`` plans as a per-partition top-n followed by a
    merge of n rows per partition, so no task sees more than its share.
    """
    totals = (
        facts.where(F.col("header.member_id").isNotNull())
        .groupBy("account_urn", F.col("header.member_id").alias("member_id"))
        .agg(F.sum("total_engagements").alias("total_engagements"))
    )
    top = totals.orderBy(
        F.col("total_engagements").desc_nulls_last(), F.col("member_id").asc(), F.col("account_urn").asc()
    ).limit(n)
    # Ranks are given over the n rows kept: a bounded, single-partition step.
    w = Window.orderBy(
        F.col("total_engagements").desc_nulls_last(), F.col("member_id").asc(), F.col("account_urn").asc()
    )
    return top.select(F.row_number().over(w).alias("rank"), "account_urn", "member_id", "total_engagements")


def top_engaged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 account-member pairs with the most total engagements."""
    return top_engaged_frame(read_table(spark, data_dir, "engagement_daily"))


def approx_members_frame(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct members per account and month.

    The sketches start as short lists and only grow to ``2 ** precision`` registers with the
    members they see, so the many small accounts cost little; the standard error is below 1%.
    """
    return (
        facts.where(F.col("header.member_id").isNotNull())
        .select("account_urn", month_start(partition_date("date_partition")).alias("month"), F.col("header.member_id").alias("member_id"))
        .where(F.col("month").isNotNull())
        .groupBy("account_urn", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", precision)).alias("members"))
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members per account urn and month."""
    return approx_members_frame(read_table(spark, data_dir, "engagement_daily"))
