"""Does the demographic report agree with what was delivered?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.functions.dates import parse_date
from funnelcast.session import checkpointed, new_work_dir, read_table
from funnelcast.sources.readers import scan_dates
from funnelcast.sources.sinks import write_partitioned


def impressions_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.coalesce("impressions", F.lit(0))).alias("impressions"))


def delivery_check(report: DataFrame, stats_path: str) -> DataFrame:
    """Reported against delivered impressions per day, account and demographic category.

    ``report`` holds ``stat_date``, ``account_id``, ``demographic_category`` and ``impressions``;
    ``stats_path`` is a table with one folder per ``stat_date``, of which only the report's days
    are read.  Every category of a day is compared for every account of that day in either table.
    """
    reported = checkpointed(impressions_by(report, "stat_date", "account_id", "demographic_category"))
    days = reported.select("stat_date").distinct()
    delivered = impressions_by(scan_dates(report.sparkSession, stats_path, days, "stat_date"), "stat_date", "account_id")
    accounts = reported.groupBy("stat_date", "account_id").agg(F.lit(0).alias("delivered"))
    accounts = accounts.unionByName(delivered.withColumnRenamed("impressions", "delivered"))
    accounts = accounts.groupBy("stat_date", "account_id").agg(F.sum("delivered").alias("delivered"))
    categories = reported.select("stat_date", "demographic_category").distinct()
    keys = ["stat_date", "account_id", "demographic_category"]
    compared = accounts.join(categories, "stat_date").join(reported, keys, "left")
    compared = compared.withColumn("reported", F.coalesce("impressions", F.lit(0)))
    percent = F.try_divide(100.0 * F.col("reported"), F.col("delivered"))
    return compared.select(*keys, "reported", "delivered", percent.alias("percent"))


def demographic_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the demographic report misses or inflates the delivery in the ad statistics."""
    stats = read_table(spark, data_dir, "ad_stats_daily").withColumn("stat_date", parse_date("date_partition"))
    path = f"{new_work_dir(spark, 'ad_stats')}/days"
    write_partitioned(stats.select("stat_date", "account_id", "impressions"), path, ["stat_date"])
    report = read_table(spark, data_dir, "demographic_daily")
    return delivery_check(report.withColumn("stat_date", F.date_from_unix_date("days_since_epoch")), path)
