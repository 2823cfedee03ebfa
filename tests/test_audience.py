"""Reach against exact counts, and the plans that spare reading or moving data."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from funnelcast.plans.audience import account_day_reach, account_reach_frequency, member_conversion_cohorts, reach_table, rolling_reach
from funnelcast.session import read_table
from funnelcast.sources.readers import scan_dates
from funnelcast.sources.sinks import write_partitioned


def test_reach_is_close_to_exact_counts(spark, sf001):
    rows = read_table(spark, sf001, "ad_stats_daily").where("member_id is not null and impressions > 0").toPandas()
    days = defaultdict(list)
    for account, day, member, shown in zip(rows.account_id, rows.date_partition, rows.member_id, rows.impressions):
        days[account].append((dt.date.fromisoformat(day), member, shown))
    got = account_reach_frequency(spark, sf001).collect()
    assert {(r.account_id, r.window_end) for r in got} == {(account, f[0]) for account, facts in days.items() for f in facts}
    for r in got:
        inside = [f for f in days[r.account_id] if 0 <= (r.window_end - f[0]).days < 30]
        exact = len({f[1] for f in inside})
        assert abs(r.reach - exact) <= (2 if exact < 40 else 0.05 * exact)
        assert r.impressions == sum(f[2] for f in inside) and r.frequency == r.impressions / r.reach


def test_large_audiences_merge_over_days(spark):
    facts = spark.range(300_000).select(
        F.lit(1).alias("account_id"),
        (F.col("id") % 90_000).alias("member_id"),
        F.date_format(F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 7).cast("int")), "yyyy-MM-dd").alias("date_partition"),
        F.lit(2).cast("long").alias("impressions"),
    )
    last = rolling_reach(account_day_reach(facts)).orderBy(F.desc("window_end")).first()
    assert abs(last.reach - 90_000) < 0.04 * 90_000 and last.impressions == 600_000


def test_members_dates_stay_open_to_sql(spark, sf0001):
    every = member_conversion_cohorts(spark, sf0001).collect()
    some = member_conversion_cohorts(spark, sf0001, first="2020-10-01", last="2020-10-31").collect()
    assert some == [r for r in every if r.cohort == dt.date(2020, 10, 1)]
    assert spark.sql("SELECT count(*) FROM member_steps").first()[0] == sum(r.reached for r in every)


def test_bucketed_reach_joins_without_a_shuffle(spark, sf0001):
    reached = reach_table(read_table(spark, sf0001, "ad_stats_daily"), buckets=4)
    joined = reached.join(reached.withColumnRenamed("account_id", "other").hint("merge"), "member_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_only_folders_of_wanted_dates_are_read(spark, tmp_out):
    days = spark.range(40).select(F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int")).alias("day"), "id")
    write_partitioned(days, f"{tmp_out}/t", ["day"])
    wanted = days.where("id in (3, 5)").unionByName(spark.sql("SELECT CAST(NULL AS date) AS day, 0L AS id"))
    found = scan_dates(spark, f"{tmp_out}/t", wanted, "day")
    assert sorted(r.id for r in found.collect()) == [3, 5]
    plan = found._jdf.queryExecution().executedPlan()
    assert "dynamicpruning" in plan.toString()
    leaves = plan.executedPlan().plan().collectLeaves()
    metrics = [leaves.apply(i).metrics().get("numFiles") for i in range(leaves.size())]
    read = [m.get().value() for m in metrics if m.isDefined()]
    assert read == [2], read
