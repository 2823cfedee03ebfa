"""Hand-worked cases: the top-N report rules, exposure bands and labels, and stage transitions."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from funnelcast.plans import demographics, transitions
from funnelcast.plans.segments import drop_last, segment_profiles_frame

DEMO_SCHEMA = (
    "days_since_epoch int, months_since_epoch int, years_since_epoch int, account_id bigint, campaign_id bigint, "
    "creative_id bigint, campaign_type string, demographic_category string, demographic_value string, "
    "advertiser_company_id int, advertiser_industry_id int, activity_id bigint, campaign_group_id bigint, "
    "impressions bigint, clicks bigint, spend double, location string, conversion_id bigint"
)


def _demo(spark, rows):
    """Delivery rows of (day, creative, category, value, impressions), all made up."""
    full = [(day, 617, 51, 7, 70, c, "SPONSORED", cat, val, day, c, 1, 1, imp, 0, 0.0, "x", 5) for day, c, cat, val, imp in rows]
    return spark.createDataFrame(full, DEMO_SCHEMA)


def test_top_values_match_a_plain_ranking(spark):
    """Three creatives on two days, with repeated rows, null metrics and values that differ in case or spaces."""
    rng = random.Random(11)
    values = ["Nurse", "nurse", "nurse ", "Pilot", "Welder", "Baker"]
    rows = [
        (rng.choice([18810, 18811]), rng.choice([31, 32, 33]), rng.choice(["title", "company"]), rng.choice(values),
         rng.choice([None, 0, 3, 4, 9]))
        for _ in range(300)
    ]
    rows += rows[:20]
    df = _demo(spark, rows)
    totals = {}
    for r in demographics.group_totals_frame(df).collect():
        key = (r.days_since_epoch, r.creative_id, r.demographic_category)
        totals.setdefault(key, []).append((r.impressions, r.demographic_value))
    assert sum(n for group in totals.values() for n, _ in group) == sum(r[4] or 0 for r in rows)
    want = set()
    for (day, creative, category), group in totals.items():
        ranked = sorted(group, reverse=True)
        want |= {(day, creative, category, value) for _, value in ranked[:2]}
        if category == "company":
            want |= {(day, creative, "company_expanded", value) for _, value in ranked[:4]}
    out = demographics.top_n_report_frame(df, n=2, expanded_n=4).collect()
    assert len(out) == len(want)
    assert {(r.days_since_epoch, r.creative_id, r.demographic_category, r.demographic_value) for r in out} == want


def test_null_metrics_sum_to_zero(spark):
    df = _demo(spark, [(18810, 31, "title", "Baker", None)])
    r = demographics.group_totals_frame(df).collect()[0]
    assert r["impressions"] == 0 and r["clicks"] == 0


ENG_SCHEMA = (
    "account_urn string, header struct<member_id:bigint, surface:string>, objective string, date_partition string, "
    "landing_page_clicks bigint, total_engagements bigint, other_engagements bigint, likes bigint, comment_likes bigint, "
    "comments bigint, shares bigint, follows bigint, received_at timestamp"
)


def _eng(spark, rows):
    """Rows of (member, objective, date, likes) for one made-up account."""
    ts = dt.datetime(2021, 8, 1)
    out = [
        ("acct-1", (m, "web"), obj, f"{d}-05", 0, 0, 0, v, 0, 0, 0, 0, ts)
        for m, obj, d, v in rows
    ]
    return spark.createDataFrame(out, ENG_SCHEMA)


SNAP_SCHEMA = "account_id bigint, member_id bigint, period date, segment int"


def _snaps(spark, rows):
    base = dt.date(2021, 1, 4)
    data = [(a, m, base + dt.timedelta(days=7 * w), s) for a, m, w, s in rows]
    df = spark.createDataFrame(data, SNAP_SCHEMA)
    for metric in ("impressions", "landing_page_clicks"):
        df = df.withColumn(metric, F.lit(0).cast("bigint"))
    return df


def test_transitions_need_adjacent_weeks(spark):
    # Made-up stage histories: pair (1, 1) misses week 2, pair (1, 2) is repeated.
    rows = [(1, 1, 0, 0), (1, 1, 1, 2), (1, 1, 3, 2), (1, 2, 0, 1), (1, 2, 0, 1), (1, 2, 1, 1), (1, 3, 0, None), (1, 3, 1, 4)]
    moves = transitions.transitions_frame(_snaps(spark, rows)).collect()
    got = sorted((r["member_id"], r["src"], r["dst"]) for r in moves)
    assert got == [(1, 0, 2), (2, 1, 1)]


def test_eventual_labels(spark):
    rows = [(1, 1, 0, 0), (1, 1, 2, 1), (1, 1, 5, 0)]
    got = transitions.eventual_labels_frame(_snaps(spark, rows), [0, 1]).collect()
    by = {(r["period"], r["dst"]): r["reached"] for r in got}
    base = dt.date(2021, 1, 4)
    assert by[(base, 0)] == 1 and by[(base, 1)] == 1
    assert by[(base + dt.timedelta(days=14), 1)] == 0 and by[(base + dt.timedelta(days=14), 0)] == 1
    assert by[(base + dt.timedelta(days=35), 0)] == 0


def test_profile_ties_keep_metric_order(spark):
    df = spark.createDataFrame([(0, [0.0, 2.0, 2.0, 5.0] + [0.0] * 10, "v1")], "segment int, center array<double>, model_version string")
    got = [(r["rank"], r["metric"]) for r in segment_profiles_frame(df).orderBy("rank").collect()]
    assert got == [(1, "conversions"), (2, "landing_page_clicks"), (3, "other_engagements")]


def test_drop_last_removes_largest_key(spark):
    df = spark.createDataFrame([(0, 5), (3, 1), (1, 2)], "segment int, rows int")
    assert sorted(r["segment"] for r in drop_last(df, "segment").collect()) == [0, 1]


def test_approx_distinct_members_within_tolerance(spark, sf001):
    from funnelcast.plans import engagement

    got = {(r["account_urn"], r["month"]): r["members"] for r in engagement.approx_distinct_members(spark, sf001).collect()}
    facts = spark.read.parquet(f"{sf001}/engagement_daily.parquet")
    exact = (
        facts.where(F.col("header.member_id").isNotNull())
        .select("account_urn", F.trunc(F.try_to_date(F.substring("date_partition", 1, 10), "yyyy-MM-dd"), "month").alias("month"), "header.member_id")
        .where(F.col("date_partition").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"))
        .where(F.col("month").isNotNull())
        .groupBy("account_urn", "month")
        .agg(F.countDistinct("member_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        est = got[(r["account_urn"], r["month"])]
        n = r["n"]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def test_validation_stores_every_row_once(spark, sf001, tmp_out):
    from funnelcast.plans import engagement

    facts = spark.read.parquet(f"{sf001}/engagement_daily.parquet")
    path = os.path.join(tmp_out, "validated")
    engagement.write_validated(facts, path)
    stored = spark.read.parquet(path).withColumn("quarantined", F.col("quarantined").cast("boolean"))
    counts = {r["quarantined"]: r["count"] for r in stored.groupBy("quarantined").count().collect()}
    assert counts[True] + counts[False] == facts.count()
    assert stored.where(F.col("quarantined") & (F.size("reasons") == 0)).count() == 0
    assert counts[True] == engagement.quarantine_frame(facts).count()


def test_validation_stores_a_quarantine_without_failing_rows(spark, sf001, tmp_out):
    from funnelcast.plans import engagement

    facts = spark.read.parquet(f"{sf001}/engagement_daily.parquet")
    passing = facts.where(F.size(engagement.failed_checks()) == 0)
    engagement.write_validated(passing, f"{tmp_out}/passing")
    assert spark.read.parquet(f"{tmp_out}/passing/quarantined=true").count() == 0
    assert spark.read.parquet(f"{tmp_out}/passing/quarantined=false").count() == passing.count()
