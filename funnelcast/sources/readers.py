"""Readers: date-range scans, text exports and multi-folder tables.

All readers return lazy DataFrames, so filters and column lists given here
reach the file scan (partition pruning, pushed filters, pruned read schema).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_date_range(
    spark: SparkSession,
    path: str,
    start: str,
    end: str,
    columns: Sequence[str] | None = None,
    date_column: str = "date_partition",
    end_inclusive: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Read chosen columns of rows whose partition text lies in a date range.

    Partition strings compare as text, which orders ``yyyy-MM-dd`` and
    ``yyyy-MM-dd-HH`` values correctly; the comparison is pushed to the scan
    (and prunes folders when the column is a partition column).
    """
    df = spark.read.format(fmt).load(path)
    c = F.col(date_column)
    cond = (c >= start) & ((c <= end) if end_inclusive else (c < end))
    df = df.where(cond)
    return df.select(*columns) if columns else df


def scan_orc(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read ORC files, map columns included."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.orc(path)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | None = None) -> DataFrame:
    """Read delimited text with a header line; pass a schema to avoid inference."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def clean_header(name: str) -> str:
    """Column name from a spreadsheet header cell: no BOM, padding or punctuation."""
    n = name.replace("﻿", "").strip().strip('"').strip().lower()
    out = "".join(ch if ch.isalnum() else "_" for ch in n).strip("_")
    return out or "unnamed"


def scan_report_csv(
    spark: SparkSession,
    path: str,
    null_value: str = "-",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a spreadsheet export: BOM, CRLF line ends, padded cells, dash for null.

    Cells are trimmed by the reader; header names are cleaned into plain
    column names, and an unnamed trailing column is dropped when empty.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.csv(path)
    raw = df.columns
    # Header cells that are empty get Spark's positional names (_c0, _c1, ...).
    unnamed = {c for i, c in enumerate(raw) if c == f"_c{i}" or not c.strip()}
    names = [clean_header(c) for c in raw]
    seen: dict[str, int] = {}
    unique = []
    for n in names:
        k = seen.get(n, 0)
        unique.append(n if k == 0 else f"{n}_{k}")
        seen[n] = k + 1
    renamed = df.toDF(*unique)
    empty_unnamed = [u for c, u in zip(raw, unique) if c in unnamed]
    return renamed.drop(*empty_unnamed) if empty_unnamed else renamed


def scan_glob(
    spark: SparkSession,
    pattern: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read many period folders through one path pattern as one table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(pattern)


def sql_view(df: DataFrame, name: str, sql: str, **parameters: object) -> DataFrame:
    """Register ``df`` as a temporary view and run a query over it, with its ``:name`` parameters bound as values."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=parameters)


def scan_dates(spark: SparkSession, path: str, dates: DataFrame, date_column: str) -> DataFrame:
    """Rows of a table partitioned by ``date_column`` whose date is in the column of that name of ``dates``.

    The dates are read while the query runs, and only their folders are.  Spark prunes by a
    joined table only where that table is filtered, so null dates are left out by comparison.
    """
    wanted = dates.select(date_column).where(F.col(date_column) > F.lit("0001-01-01").cast("date")).distinct()
    return spark.read.parquet(path).join(F.broadcast(wanted), date_column, "left_semi")
