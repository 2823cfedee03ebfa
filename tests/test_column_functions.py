"""Column expressions and period windows on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt

from funnelcast.functions import (
    cap,
    is_partition_hour,
    partition_date,
    power_transform,
    relu,
)


def test_partition_parsing_never_raises(spark):
    # Made-up malformed partition values like those found in raw logs.
    vals = ["2021-07-01-05", "2021-02-30-07", "2021-06-31-25", "2020-11-05T09:00", "20210314", "", None, "2021-07-01-24"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = df.select(partition_date("p").alias("d"), is_partition_hour("p").alias("ok")).collect()
    assert [r["d"] for r in got] == [dt.date(2021, 7, 1), None, None, dt.date(2020, 11, 5), None, None, None, dt.date(2021, 7, 1)]
    assert [r["ok"] for r in got] == [True, False, False, False, False, False, False, False]


def test_numeric_expressions(spark):
    df = spark.createDataFrame([(150.0,), (4.0,), (0.0,), (-1.0,), (None,)], "x double")
    got = df.select(
        cap("x").alias("c"), relu("x").alias("r"), power_transform("x", "reciprocal").alias("inv"), power_transform("x", "log").alias("lg")
    ).collect()
    assert [r["c"] for r in got] == [100.0, 4.0, 0.0, -1.0, None]
    assert [r["r"] for r in got] == [150.0, 4.0, 0.0, 0.0, None]
    assert got[1]["inv"] == 0.25 and got[2]["inv"] is None
    assert got[2]["lg"] is None


def test_period_rollup_windows(spark):
    from funnelcast.plans.segments import period_rollup

    # Made-up daily rows: one pair with one impression per day over three weeks.
    start = dt.date(2021, 7, 1)
    rows = [(1, 1, (start + dt.timedelta(days=i)).isoformat(), 1) for i in range(21)]
    df = spark.createDataFrame(rows, "account_id bigint, member_id bigint, date_partition string, impressions bigint")
    as_of = dt.date(2021, 7, 21)
    weekly = period_rollup(df, as_of, 7, 7, 14, metrics=("impressions",)).collect()
    assert sorted((r["period_end"], r["impressions"]) for r in weekly) == [
        (dt.date(2021, 7, 7), 7),
        (dt.date(2021, 7, 14), 7),
        (dt.date(2021, 7, 21), 7),
    ]
    daily_every_week = period_rollup(df, as_of, 1, 7, 14, metrics=("impressions",)).collect()
    assert sorted(r["impressions"] for r in daily_every_week) == [1, 1, 1]
    monthly = period_rollup(df, as_of, 30, 7, 14, metrics=("impressions",)).collect()
    assert sorted((r["period_end"], r["impressions"]) for r in monthly) == [
        (dt.date(2021, 7, 7), 7),
        (dt.date(2021, 7, 14), 14),
        (dt.date(2021, 7, 21), 21),
    ]
