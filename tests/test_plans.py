"""Physical plan shapes the jobs rely on at scale, read from ``explain``."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from funnelcast.plans import demographics, engagement, segments, transitions


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning\([^)]*\)|rangepartitioning\([^)]*\)|SinglePartition)", plan)


def test_transition_reports_shuffle_once_by_pair_before_windows(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/segment_snapshots.parquet")
    plan = _plan(transitions.transitions_frame(snaps))
    exchanges = _exchanges(plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("hashpartitioning(account_id"), exchanges


def test_top_n_limits_groups_before_the_shuffle(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/demographic_daily.parquet")
    plan = _plan(demographics.top_n_report_frame(facts))
    assert plan.count(", Partial") == 1 and "WindowGroupLimit" in plan
    assert plan.count("Location: InMemoryFileIndex") == 1


def test_stage_lift_reads_the_table_once(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/segment_snapshots.parquet")
    assert _plan(segments.stage_metric_lift_frame(snaps)).count("Location: InMemoryFileIndex") == 1


def _task_counts(df) -> list[int]:
    """Tasks of each shuffle that groups rows by key."""
    return [int(n) for n in re.findall(r"Arguments: hashpartitioning\([^)]*, (\d+)\)", _plan(df))]


def test_clean_rows_are_compared_in_tasks_that_follow_the_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(engagement, "TASK_ROWS", 1_000)
    facts = spark.read.parquet(f"{sf001}/engagement_daily.parquet")
    assert _task_counts(engagement.clean_rows(facts)) == [-(-facts.count() // 1_000)]


def test_rolling_windows_are_summed_in_tasks_that_follow_the_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(segments, "TASK_WINDOW_ROWS", 500)
    stats = spark.read.parquet(f"{sf001}/ad_stats_daily.parquet")
    rolled = segments.period_rollup(stats, dt.date(2021, 7, 31), length_days=30, step_days=7, horizon_days=357)
    assert _task_counts(rolled) == [-(-stats.count() // 100)]
