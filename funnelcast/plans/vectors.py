"""Scoring stored vectors with fixed tensor maths.

The affine map ``x W + b`` and the rectifier run as native higher-order
functions over each row's array, so scoring is a narrow, codegen-friendly
projection over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.functions.numeric import affine_pattern, relu_array
from funnelcast.session import read_table

# The weight column of the affine exercise repeats 2, 3 along the vector; the bias is 4.
AFFINE_WEIGHT_PATTERN = (2.0, 3.0)
AFFINE_BIAS = 4.0


def vector_affine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sum_i x_i W_i + b`` per stored vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vectors.select("vec_id", affine_pattern("embedding", AFFINE_WEIGHT_PATTERN, AFFINE_BIAS).alias("score"))


def vector_relu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elementwise rectifier of each stored vector, as doubles."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vectors.select("vec_id", relu_array(F.col("embedding")).alias("relu"))
