"""Who the ads reach: frequency, response, conversion and the overlap between advertisers.

All jobs read the daily ad statistics and first reduce them to one row per member or account
and day, with map-side partial sums.  A member has at most one row per day from there on, so
everything done per member is bounded by the calendar, also for members with many facts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.constants import AD_METRICS
from funnelcast.functions.dates import parse_date
from funnelcast.session import new_work_dir, read_table
from funnelcast.sources.readers import sql_view
from funnelcast.sources.sinks import write_partitioned

#: 2^14 registers: the standard error of a merged estimate is 0.8 %.
SKETCH_SIZE = 14
REACH_DAYS = 30
REACH_BUCKETS = 200

#: Metrics that count as engagement in the conversion funnel.
NO_ENGAGEMENT = ("impressions", "conversions", "post_view_conversions", "post_click_conversions")


def seen(stats: DataFrame) -> DataFrame:
    """Facts in which a known member saw an ad."""
    return stats.where("member_id is not null and impressions > 0")


def account_day_reach(stats: DataFrame) -> DataFrame:
    """One summary per account and day: impressions and a sketch of the members who had them.

    Sketches of any days merge into the reach over those days.
    """
    by_day = seen(stats).groupBy(parse_date("date_partition").alias("stat_date"), "account_id")
    summary = by_day.agg(F.sum("impressions").alias("impressions"), F.hll_sketch_agg("member_id", SKETCH_SIZE).alias("members"))
    return summary.where("stat_date is not null")


def rolling_reach(summaries: DataFrame, days: int = REACH_DAYS) -> DataFrame:
    """Impressions, distinct members and their ratio over the ``days`` up to every day an account has a summary for."""
    day = F.unix_date("stat_date")
    window = Window.partitionBy("account_id").orderBy(day).rangeBetween(1 - days, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("members").over(window))
    out = summaries.select(
        "account_id", F.col("stat_date").alias("window_end"), F.sum("impressions").over(window).alias("impressions"), merged.alias("reach")
    )
    return out.withColumn("frequency", F.col("impressions") / F.col("reach"))


def account_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and frequency of every account over the last 30 days, from stored daily summaries."""
    path = f"{new_work_dir(spark, 'account_reach')}/days"
    summaries = account_day_reach(read_table(spark, data_dir, "ad_stats_daily"))
    write_partitioned(summaries, path, ["stat_date"])
    return rolling_reach(spark.read.schema(summaries.schema).parquet(path))


def impression_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of member days with an engagement, by the impressions the member had seen on earlier days."""
    stats = read_table(spark, data_dir, "ad_stats_daily").where("member_id is not null")
    sums = [F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in AD_METRICS]
    days = stats.groupBy("member_id", "date_partition").agg(*sums)
    before = Window.partitionBy("member_id").orderBy("date_partition").rowsBetween(Window.unboundedPreceding, -1)
    responses = days.select(
        "impressions",
        F.coalesce(F.sum("impressions").over(before), F.lit(0)).alias("impressions_before"),
        (F.greatest(*AD_METRICS[1:]) > 0).alias("engaged"),
    ).where("impressions > 0")
    curve = responses.groupBy("impressions_before").agg(
        F.count("*").alias("member_days"), F.count_if("engaged").alias("engaged_days")
    )
    return curve.withColumn("percent", 100.0 * F.col("engaged_days") / F.col("member_days"))


def member_steps(stats: DataFrame) -> DataFrame:
    """Per reached member the first days of being reached, then engaged, then converted (null if it never came to that)."""
    day = parse_date("date_partition")
    engagement = [F.coalesce(m, F.lit(0)) for m in AD_METRICS if m not in NO_ENGAGEMENT]

    def days_with(condition: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(condition, day)))

    days = stats.where("member_id is not null").groupBy("member_id").agg(
        F.min(F.when(F.col("impressions") > 0, day)).alias("reached"),
        days_with(F.greatest(*engagement) > 0).alias("engaged"),
        days_with(F.col("conversions") > 0).alias("converted"),
    )
    days = days.where("reached is not null")
    engaged = F.get(F.filter("engaged", lambda d: d >= F.col("reached")), F.lit(0))
    days = days.withColumn("engaged", engaged)
    return days.withColumn("converted", F.get(F.filter("converted", lambda d: d >= F.col("engaged")), F.lit(0)))


COHORTS = """
SELECT
    CAST(trunc(reached, 'MM') AS date) AS cohort,
    count(*) AS reached,
    count(engaged) AS engaged,
    count(converted) AS converted,
    median(datediff(engaged, reached)) AS median_days_to_engage,
    median(datediff(converted, engaged)) AS median_days_to_convert
FROM member_steps
WHERE reached BETWEEN :first AND :last
GROUP BY 1
"""


def member_conversion_cohorts(
    spark: SparkSession, data_dir: str, first: str = "0001-01-01", last: str = "9999-12-31"
) -> DataFrame:
    """By month of first contact, how many members engage and convert, and how long that takes.

    ``first`` and ``last`` limit the days of first contact.  The dates of all members stay
    available to further SQL as the view ``member_steps``.
    """
    steps = member_steps(read_table(spark, data_dir, "ad_stats_daily"))
    return sql_view(steps, "member_steps", COHORTS, first=first, last=last)


def reach_table(stats: DataFrame, buckets: int = REACH_BUCKETS) -> DataFrame:
    """Which accounts reached which members, each pair once, as a stored table bucketed and sorted by member."""
    spark = stats.sparkSession
    name = f"account_reach_{uuid.uuid4().hex}"
    pairs = seen(stats).select("account_id", "member_id").distinct().repartition(buckets, "member_id")
    table = pairs.write.bucketBy(buckets, "member_id").sortBy("member_id").format("parquet")
    table.option("path", new_work_dir(spark, "account_reach")).saveAsTable(name)
    return spark.table(name)


def account_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two accounts with members in common, how many, and their share of either audience.

    The table of reached members is joined with itself bucket by bucket, without moving it.
    """
    reached = reach_table(read_table(spark, data_dir, "ad_stats_daily"))
    a, b = (reached.select(F.col("account_id").alias(f"account_{side}"), "member_id") for side in "ab")
    shared = a.join(b.hint("merge"), "member_id").where("account_a < account_b").groupBy("account_a", "account_b")
    shared = shared.agg(F.count("*").alias("shared"))
    for side in "ab":
        size = reached.groupBy(F.col("account_id").alias(f"account_{side}")).agg(F.count("*").alias(f"size_{side}"))
        shared = shared.join(size, f"account_{side}")
    shares = [(100.0 * F.col("shared") / F.col(f"size_{side}")).alias(f"percent_{side}") for side in "ab"]
    return shared.select("account_a", "account_b", "shared", *shares)
