"""Streaming jobs survive stops, restarts and replayed batches without losing or double-applying rows."""

from __future__ import annotations

import glob
import os

from funnelcast.session import new_work_dir, read_table
from funnelcast.streaming.hourly import read_hourly_totals, run_hourly_stream
from funnelcast.streaming.hourly import classify_rows, hourly_partials, hourly_totals
from funnelcast.streaming.jobs import stage_landing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _split_landing(spark, df, order_col, work):
    """Stage the table as 4 files, then expose them to the stream two at a time."""
    stage_landing(df, order_col, f"{work}/all", n_files=4)
    files = sorted(glob.glob(f"{work}/all/part-*.parquet"))
    landing = f"{work}/landing"
    os.makedirs(landing)
    return files, landing


def _drop_last_commit(checkpoint: str) -> None:
    """Simulate a crash after a batch's output was written but before Spark recorded it as done."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_hourly_stream_replay_does_not_double_count(spark, data_root):
    facts = read_table(spark, os.path.join(data_root, "sf0.01"), "engagement_daily")
    work = new_work_dir(spark, "hourly-restart")[len("file:"):]
    files, landing = _split_landing(spark, facts, "received_at", work)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run_hourly_stream(spark, landing, facts.schema, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    first = _rows(read_hourly_totals(spark, f"{work}/out"))
    _drop_last_commit(f"{work}/cp")
    run_hourly_stream(spark, landing, facts.schema, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    assert _rows(read_hourly_totals(spark, f"{work}/out")) == first
    assert first == _rows(hourly_totals(hourly_partials(classify_rows(facts))))


def test_closed_hours_are_final(spark, data_root):
    from pyspark.sql import functions as F

    from funnelcast.streaming.hourly import closed_hourly_totals

    facts = read_table(spark, os.path.join(data_root, "sf0.01"), "engagement_daily")
    work = new_work_dir(spark, "hourly-closed")[len("file:"):]
    files, landing = _split_landing(spark, facts, "received_at", work)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run_hourly_stream(spark, landing, facts.schema, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    closed = closed_hourly_totals(spark, f"{work}/out")
    everything = read_hourly_totals(spark, f"{work}/out")
    latest = facts.agg(F.max("received_at")).collect()[0][0]
    assert closed.count() <= everything.count()
    bad = closed.where(F.timestamp_add("DAY", F.lit(7), F.timestamp_add("HOUR", F.lit(1), F.col("hour_start"))) >= F.lit(latest))
    assert bad.count() == 0
    e = everything.select(F.col("hour_start").alias("h"), F.col("objective").alias("o"))
    cond = (F.col("hour_start") == F.col("h")) & F.col("objective").eqNullSafe(F.col("o"))
    assert closed.join(e, cond, "left_anti").count() == 0
