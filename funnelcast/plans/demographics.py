"""Daily top-N demographic report per creative and category.

Delivery facts are summed per demographic group (nine dimensions), the
conflicting attribute ids of a group settled by each column's maximum, and
values are ranked within their creative, day and category by impressions
(then value, so ranks never tie).  The report keeps the top 100 values per
category plus a deeper top-10,000 cut of member companies under its own
category name.

Scale notes: the ranking window runs on the aggregated groups, so a hot
creative contributes one row per distinct value, not one per delivery row.
Both cuts share one ranking, whose rank filter Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most as
many rows per window partition as the deep cut holds.  Spark does so up to
``spark.sql.optimizer.windowGroupLimitThreshold``, which ``build_session``
raises to cover the deep cut.  The full ranking of every value has no
such limit, so it uses a distributed global order instead of a window, and
one hot creative is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from funnelcast.constants import (
    EXPANDED_CATEGORY,
    EXPANDED_CATEGORY_NAME,
    EXPANDED_TOP_N,
    NO_CONVERSION,
    TOP_N,
    UNKNOWN_LOCATION,
)
from funnelcast.operators.ranking import rank_within_groups
from funnelcast.session import new_work_dir, read_table
from funnelcast.sources.sinks import write_clustered

DIMENSIONS = (
    "days_since_epoch",
    "months_since_epoch",
    "years_since_epoch",
    "account_id",
    "campaign_id",
    "creative_id",
    "campaign_type",
    "demographic_category",
    "demographic_value",
)
RANK_PARTITION = tuple(d for d in DIMENSIONS if d != "demographic_value")
ATTRIBUTES = ("advertiser_company_id", "advertiser_industry_id", "activity_id", "campaign_group_id")
METRICS = (("impressions", LongType()), ("clicks", LongType()), ("spend", None))


def typed_sums(metrics: Sequence[tuple[str, object]] = METRICS) -> list:
    """Sums with null as 0, cast back to each metric's own type (overflow raises under ANSI)."""
    out = []
    for name, dtype in metrics:
        zero = F.lit(0.0) if dtype is None else F.lit(0)
        total = F.sum(F.coalesce(F.col(name), zero))
        out.append((total if dtype is None else total.cast(dtype)).alias(name))
    return out


def resolve_attributes(attrs: Sequence[str] = ATTRIBUTES) -> list:
    """Each attribute's own maximum within the group (not taken from one row)."""
    return [F.max(a).alias(a) for a in attrs]


def group_totals_frame(facts: DataFrame) -> DataFrame:
    """One row per demographic group with summed metrics and settled attribute ids."""
    return facts.groupBy(*DIMENSIONS).agg(*typed_sums(), *resolve_attributes())


def rank_in_group(groups: DataFrame, metric: str = "impressions", value: str = "demographic_value") -> DataFrame:
    """Add ``value_rank``: rank within the other dimensions by metric, then value, both descending."""
    w = Window.partitionBy(*RANK_PARTITION).orderBy(F.col(metric).desc(), F.col(value).desc_nulls_last())
    return groups.withColumn("value_rank", F.rank().over(w).cast("int"))


def with_collapsed_fields(df: DataFrame) -> DataFrame:
    """Reset the collapsed fields to their sentinels."""
    return df.withColumns(
        {
            "location": F.lit(UNKNOWN_LOCATION).cast(StringType()),
            "conversion_id": F.lit(NO_CONVERSION).cast(LongType()),
        }
    )


REPORT_COLUMNS = (
    *DIMENSIONS,
    "impressions",
    "clicks",
    "spend",
    "advertiser_company_id",
    "advertiser_industry_id",
    "activity_id",
    "campaign_group_id",
    "location",
    "conversion_id",
)


def top_n_report_frame(
    facts: DataFrame,
    n: int = TOP_N,
    expanded_n: int = EXPANDED_TOP_N,
    expanded_category: str = EXPANDED_CATEGORY,
    expanded_name: str = EXPANDED_CATEGORY_NAME,
) -> DataFrame:
    """Regular top-n cut of every category plus the expanded cut of one category.

    Values are ranked once; a row that belongs to both cuts is then listed under both names.
    """
    deep = F.col("demographic_category") == expanded_category
    ranked = rank_in_group(group_totals_frame(facts)).where(F.col("value_rank") <= max(n, expanded_n))
    cuts = F.array_compact(
        F.array(
            F.when(F.col("value_rank") <= n, F.col("demographic_category")),
            F.when(deep & (F.col("value_rank") <= expanded_n), F.lit(expanded_name)),
        )
    )
    both = ranked.withColumn("cut", F.explode(cuts)).withColumn("demographic_category", F.col("cut"))
    return with_collapsed_fields(both).select(
        *[F.col(c) for c in REPORT_COLUMNS]
    ).withColumns(
        {
            "advertiser_company_id": F.col("advertiser_company_id").cast(IntegerType()),
            "advertiser_industry_id": F.col("advertiser_industry_id").cast(IntegerType()),
        }
    )


def top_n_demographics(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """The daily top-N report, written in sorted files by account, then campaign and creative, then read back."""
    report = top_n_report_frame(read_table(spark, data_dir, "demographic_daily"))
    path = f"{new_work_dir(spark, 'top_n_report')}/report"
    write_clustered(
        report,
        path,
        n_files,
        by=["account_id", "campaign_group_id", "campaign_id", "creative_id"],
        sort_by=["account_id", "campaign_group_id", "campaign_id", "creative_id"],
    )
    return spark.read.schema(report.schema).parquet(path)


def demographic_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery totals per demographic group with settled attribute ids."""
    return group_totals_frame(read_table(spark, data_dir, "demographic_daily"))


def demographic_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every demographic value within its creative, day and category.

    Every value is ranked, so no top-n limit bounds a group; the ranking uses
    a distributed global order so that one creative holding most values is
    still spread over many tasks.
    """
    groups = group_totals_frame(read_table(spark, data_dir, "demographic_daily"))
    ranked = rank_within_groups(
        groups,
        RANK_PARTITION,
        [F.col("impressions").desc(), F.col("demographic_value").desc_nulls_last()],
        "value_rank",
    )
    return ranked.select(*DIMENSIONS, "impressions", "value_rank")
