"""Stage forecasts from moves counted by hand (made-up snapshots)."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelcast.constants import AD_METRICS
from funnelcast.plans.transitions import population_forecast, stage_population_forecast

SCHEMA = "account_id long, member_id long, period date, segment int, " + ", ".join(f"{m} long" for m in AD_METRICS)


def test_shares_of_moves_carry_the_latest_week_on(spark):
    first, second = dt.date(2021, 1, 4), dt.date(2021, 1, 11)
    weeks = {first: [0, 0, 0, 0, 1], second: [0, 1, 1, 1, None], dt.date(2020, 12, 1): [5]}
    rows = [(1, m, day, stage, *[0] * 14) for day, stages in weeks.items() for m, stage in enumerate(stages)]
    got = {(r.weeks_ahead, r.segment): r for r in population_forecast(spark.createDataFrame(rows + rows[:2], SCHEMA), 2).collect()}
    assert {k: r.members for k, r in got.items()} == pytest.approx(
        {(0, 0): 1, (0, 1): 3, (0, 5): 0, (1, 0): 0.25, (1, 1): 3.75, (1, 5): 0, (2, 0): 0.0625, (2, 1): 3.9375, (2, 5): 0}
    )
    assert got[2, 5].period == dt.date(2021, 1, 25)


def test_no_members_appear_or_vanish(spark, sf001):
    got = stage_population_forecast(spark, sf001).toPandas()
    totals = got.groupby("weeks_ahead")["members"].sum()
    assert len(totals) == 53 and totals.max() == pytest.approx(totals.min()) and totals[0] > 0
    assert population_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
