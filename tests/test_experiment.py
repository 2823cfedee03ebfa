"""Pricing-experiment statistics checked against independent NumPy/pandas computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from funnelcast.operators.ranking import exact_quantiles, global_row_number


def _trials(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, "price_trials.parquet"))


def test_global_row_number_has_no_gaps(spark):
    # Made-up values with many repeats of one key, spread over several partitions.
    pdf = pd.DataFrame({"k": [5] * 300 + list(range(200)), "id": range(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = global_row_number(df, ["k", "id"], partitions=5).toPandas().sort_values("row_num")
    assert got.row_num.tolist() == list(range(1, 501))
    expected = pdf.sort_values(["k", "id"]).id.tolist()
    assert got.id.tolist() == expected


def test_rank_within_groups_splits_a_hot_group(spark):
    from pyspark.sql import functions as F

    from funnelcast.operators.ranking import rank_within_groups

    # Made-up groups: group "hot" holds most rows, with tied scores broken by value.
    rows = [("hot", i % 50, f"v{i:04d}") for i in range(900)] + [("cold", i, f"w{i}") for i in range(30)] + [(None, 1, "n")]
    df = spark.createDataFrame(rows, "g string, score int, value string")
    got = rank_within_groups(df, ["g"], [F.col("score").desc(), F.col("value").desc()], "r", partitions=6).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "score", "value"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g", "score", "value"], ascending=[True, False, False])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    got["g"] = got["g"].fillna("<null>")
    merged = got.merge(pdf, on=["g", "score", "value"], suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged.r == merged.r_exp).all()


def test_quantiles_with_one_dominant_value(spark):
    values = [5.0] * 5000 + [float(i) for i in range(300)] + [None] * 7
    n, got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "price double"), "price", (0, 0.01, 0.25, 0.97, 1))
    known = np.array([v for v in values if v is not None])
    assert n == len(known)
    assert got == pytest.approx(np.quantile(known, (0, 0.01, 0.25, 0.97, 1)))
    assert exact_quantiles(spark.createDataFrame([], "price double"), "price", (0.5,)) == (0, [None])
