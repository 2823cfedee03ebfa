"""Readers and writers: round trips, pushdown, dynamic overwrite, compaction and tables that grow by batches."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import os

from pyspark.sql import functions as F

from funnelcast.plans.engagement import engagement_clean_load
from funnelcast.plans.requests import request_log_dedup
from funnelcast.plans.segments import snapshot_store_upsert
from funnelcast.sources import (
    compact_files,
    read_batches,
    scan_date_range,
    scan_glob,
    scan_report_csv,
    write_batch,
    write_clustered,
    write_csv,
    write_partitioned,
    write_snapshot,
)
from funnelcast.sources.sinks import NULL_MARK, model_roundtrip


def test_date_range_scan_pushes_filters_and_prunes_columns(spark, sf001):
    df = scan_date_range(
        spark, f"{sf001}/ad_stats_daily.parquet", "2021-07-01", "2021-07-31", ["account_id", "impressions"], end_inclusive=True
    )
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date_partition,2021-07-01)" in plan
    assert "LessThanOrEqual(date_partition,2021-07-31)" in plan
    assert "ReadSchema: struct<account_id:bigint,date_partition:string,impressions:bigint>" in plan
    days = {r["date_partition"] for r in scan_date_range(spark, f"{sf001}/ad_stats_daily.parquet", "2021-07-01", "2021-07-03").select("date_partition").distinct().collect()}
    assert days == {"2021-07-01", "2021-07-02"}


def test_report_csv_with_bom_crlf_padding_and_dashes(spark, tmp_out):
    # A made-up spreadsheet export with a byte-order mark, CRLF line ends and an empty last column.
    path = os.path.join(tmp_out, "sheet.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿key, Post-View Conversions ,likes,\r\n")
        fh.write("3-0, 12 ,-,\r\n")
        fh.write("1-2,  7,4,\r\n")
    df = scan_report_csv(spark, path)
    assert df.columns == ["key", "post_view_conversions", "likes"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1-2", "7", "4"), ("3-0", "12", None)]


def test_csv_round_trip_keeps_nulls(spark, tmp_out):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3)], "id int, s string, v bigint")
    write_csv(df, os.path.join(tmp_out, "out"), sep="|", n_files=1)
    back = spark.read.option("header", True).option("sep", "|").schema(df.schema).csv(os.path.join(tmp_out, "out"))
    assert sorted(back.collect()) == sorted(df.collect())
    assert len([f for f in os.listdir(os.path.join(tmp_out, "out")) if f.startswith("part-")]) == 1


def test_partitioned_write_replaces_only_rerun_slices(spark, tmp_out):
    path = os.path.join(tmp_out, "parts")
    first = spark.createDataFrame([("m1", "2021-01", 1), ("m1", "2021-02", 2), ("m2", "2021-01", 3)], "metric string, month string, v int")
    write_partitioned(first, path, ["metric", "month"])
    rerun = spark.createDataFrame([("m1", "2021-02", 20)], "metric string, month string, v int")
    write_partitioned(rerun, path, ["metric", "month"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("metric", "month", "v").collect())
    assert got == [("m1", "2021-01", 1), ("m1", "2021-02", 20), ("m2", "2021-01", 3)]


def test_snapshot_glob_and_compaction(spark, tmp_out):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "account_id bigint, v bigint")
    for day in ("2021-07-01", "2021-07-02"):
        write_snapshot(df, os.path.join(tmp_out, "snaps"), day)
    both = scan_glob(spark, os.path.join(tmp_out, "snaps", "run_date=*"), basePath=os.path.join(tmp_out, "snaps"))
    assert both.count() == 6 and "run_date" in both.columns
    rows_in, rows_out = compact_files(both, os.path.join(tmp_out, "compact"), 1, drop=["account_id"])
    assert rows_in == rows_out == 6
    assert write_csv(both, os.path.join(tmp_out, "export")) == 6
    assert write_csv(both.where("account_id < 0"), os.path.join(tmp_out, "empty")) == 0


def test_clustered_write_splits_by_account_and_sorts(spark, tmp_out):
    df = spark.createDataFrame([(a, c) for a in range(5) for c in (3, 1, 2)], "account_id bigint, creative_id bigint")
    path = os.path.join(tmp_out, "clustered")
    write_clustered(df, path, 2, by=["account_id"], sort_by=["account_id", "creative_id"])
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    assert len(files) <= 2
    accounts_per_file = [set(r["account_id"] for r in spark.read.parquet(os.path.join(path, f)).collect()) for f in files]
    assert sum(len(a) for a in accounts_per_file) == 5
    for f in files:
        vals = [(r["account_id"], r["creative_id"]) for r in spark.read.parquet(os.path.join(path, f)).collect()]
        assert vals == sorted(vals)


def test_text_exports_keep_empty_and_padded_values_apart(spark, tmp_out):
    rows = [(" acct-1", 1), ("acct-1", 2), ("", 3), (None, 4), ('a|"b"', 5)]
    df = spark.createDataFrame(rows, "urn string, id int")
    write_csv(df, f"{tmp_out}/out", sep="|")
    reader = spark.read.option("header", True).option("sep", "|").option("nullValue", NULL_MARK)
    back = reader.schema(df.schema).csv(f"{tmp_out}/out")
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_a_batch_written_again_replaces_itself(spark, tmp_out):
    day, table = dt.date(2021, 3, 1), f"{tmp_out}/table"
    schema = spark.createDataFrame([], "day date, id long, score int").schema

    def write(rows, batch):
        write_batch(spark.createDataFrame(rows, schema), table, batch, ["day"])

    def stored():
        return sorted((tuple(r) for r in read_batches(spark, table, schema).collect()), key=str)

    assert stored() == []
    write([(day, 1, 5), (None, 2, 7)], 0)
    before = {name: os.path.getmtime(name) for name in glob.glob(f"{table}/batch=0/**/*.parquet", recursive=True)}
    write([(day, 1, 6), (day, 3, None)], 1)
    write([(day, 1, 6), (day, 3, None)], 1)
    assert stored() == sorted([(day, 1, 5), (None, 2, 7), (day, 1, 6), (day, 3, None)], key=str)
    assert before == {name: os.path.getmtime(name) for name in before}


def test_loading_the_same_rows_twice_adds_none(spark, tmp_out, sf0001):
    for job in (engagement_clean_load, request_log_dedup, snapshot_store_upsert):
        root = f"{tmp_out}/{job.__name__}"
        first = job(spark, sf0001, root).count()
        assert job(spark, sf0001, root).count() == first > 0
        assert job(spark, sf0001, root, 1).count() == first


def test_model_round_trip(spark, tmp_out):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    df = spark.createDataFrame([([0.0, 0.0],), ([0.1, 0.0],), ([5.0, 5.0],), ([5.1, 5.0],)], "x array<double>").select(
        array_to_vector("x").alias("features")
    )
    model = KMeans(k=2, seed=1).fit(df)
    back = model_roundtrip(model, os.path.join(tmp_out, "kmeans"))
    assert sorted(map(tuple, back.clusterCenters())) == sorted(map(tuple, model.clusterCenters()))


def test_orc_map_round_trip_and_sql_view(spark, tmp_out, sf001):
    from funnelcast.sources import scan_orc, sql_view

    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    path = os.path.join(tmp_out, "log.orc")
    log.write.mode("overwrite").orc(path)
    back = scan_orc(spark, path)
    assert back.schema["request_context"].dataType.simpleString() == "map<string,string>"
    def as_rows(df):
        return sorted((r["request_id"], r["logged_at"], sorted((r["request_context"] or {}).items()), r["request_context"] is None) for r in df.collect())

    assert as_rows(back) == as_rows(log)
    n = sql_view(back, "requests_view", "SELECT count(DISTINCT request_id) AS n FROM requests_view").collect()[0]["n"]
    assert n == log.select("request_id").distinct().count()
