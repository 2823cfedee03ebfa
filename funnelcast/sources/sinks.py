"""Writers: delimited exports, dated snapshots, partitioned and clustered tables.

Writers that replace data do so per partition (dynamic overwrite) so that a
rerun of one slice leaves the others untouched, which also makes retried
tasks and rerun jobs idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


#: Makes Spark's reader tell quoted empty strings from empty fields, which by default are both null.
NULL_MARK = "\\N"


def write_csv(df: DataFrame, path: str, sep: str = ",", n_files: int | None = None) -> int:
    """Overwrite a delimited text folder with a header line; returns the rows, counted while they are written.

    ``n_files`` fixes the file count; otherwise the plan's partitioning decides.
    Spaces around values stay.  A null is an empty field and an empty string two quotes;
    read with ``NULL_MARK`` as ``nullValue`` to keep them apart.
    """
    out = df.repartition(n_files) if n_files else df
    written = Observation()
    (
        out.observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return written.get.get("rows", 0)


def write_snapshot(
    df: DataFrame,
    path: str,
    date: dt.date | str | None = None,
    fmt: str = "parquet",
    date_column: str = "run_date",
) -> str:
    """Store a date-stamped aggregate under ``<path>/<date_column>=<date>``.

    Avro needs the external spark-avro module; any installed format name can
    be passed through.  Returns the folder written.
    """
    folder = path if date is None else f"{path}/{date_column}={date}"
    df.write.mode("overwrite").format(fmt).save(folder)
    return folder


def clustered_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Without this every task writes a file into every partition folder it
    touches (tasks x folders small files).  The ``rebalance`` hint shuffles
    by the partition columns and lets adaptive execution split a large
    folder's rows over several tasks and merge small ones, so files come
    out near the advisory partition size whatever the skew.
    """
    return df.hint("rebalance", *keys)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet", clustered: bool = False) -> None:
    """Write partitioned by ``keys``, replacing only the partitions present in ``df``.

    ``clustered`` says that the caller has dealt the rows of each partition to few tasks already.
    """
    (
        (df if clustered else clustered_for_write(df, keys))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(fmt)
        .save(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def write_batch(df: DataFrame, path: str, batch: int = 0, keys: Sequence[str] = ()) -> None:
    """Write one batch of a table that grows by batches, split further by ``keys``.

    A batch that is written again, after a failure or by a repeated load, takes the place of
    its first attempt; other batches are neither read nor touched.
    """
    write_partitioned(df.withColumn("batch", F.lit(batch).cast("long")), path, ["batch", *keys])


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches of a table written by ``write_batch``, none if it was never written.

    Rows that several batches hold are repeated; the caller groups them by its keys.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    columns = schema.fieldNames()
    return spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path).select(*columns)


def write_clustered(
    df: DataFrame,
    path: str,
    n_files: int | None,
    by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write files split by ``by``, each sorted by ``sort_by``.

    With ``n_files`` that many are split by hash.  Without it the data decides the count and
    ranges of ``by`` are split, so the rows of one common first key can fill several files.
    """
    columns = [F.col(c) for c in by]
    out = df.repartition(n_files, *columns) if n_files else df.repartitionByRange(*columns)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").format(fmt).save(path)


def compact_files(
    df: DataFrame,
    dst: str,
    n_files: int | None = None,
    drop: Sequence[str] = (),
    fmt: str = "csv",
    sep: str = "|",
    row_bytes: int = 200,
    target_bytes: int = 256 * 1024 * 1024,
    rows_in: int | None = None,
) -> tuple[int, int]:
    """Rewrite a table into fewer files without the ``drop`` columns.

    Without ``n_files`` the count follows the data: about ``target_bytes``
    per file at ``row_bytes`` per row, so a large table is not squeezed
    through one task.  Returns ``(rows_in, rows_out)``, counted from the
    source (unless the caller knows ``rows_in``) and from the written copy, as a load check.
    """
    if rows_in is None:
        rows_in = df.count()
    files = n_files or max(1, -(-rows_in * row_bytes // target_bytes))
    out = df.drop(*drop).coalesce(files)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("sep", sep)
    writer.save(dst)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("sep", sep)
    rows_out = reader.load(dst).count()
    return rows_in, rows_out


def model_roundtrip(model, path: str):
    """Save a fitted model (or pipeline model) and load it back for scoring."""
    model.write().overwrite().save(path)
    return type(model).load(path)
