"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelcast.session import ship_package

#: A word is a run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Lower-cases A-Z in UTF-8 bytes and leaves every other byte alone.
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: Texts held as Python objects at once.
ROWS_AT_A_TIME = 1000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, with A-Z lower-cased (null: none)."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()


def id_bucket(column: Column, buckets: int) -> Column:
    """Stable bucket of an id: CRC-32 of its decimal text, modulo ``buckets`` (null id: as empty text)."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % F.lit(buckets)


def per_text(
    df: DataFrame, keep: list[str], function: Callable[[list[str | None]], dict[str, Any]], schema: str
) -> DataFrame:
    """One output row per input row: the ``keep`` columns as they are, and what ``function`` makes of ``text``.

    ``function`` gets the texts of one Arrow batch and returns a list or array per column of ``schema``.
    """
    out = df.select(*keep).schema
    for field in StructType.fromDDL(schema):
        out = out.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(out)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(at, ROWS_AT_A_TIME)
                made = function(batch.column(len(keep)).to_pylist())
                columns = batch.columns[: len(keep)]
                columns += [pa.array(made[f.name], type=f.type) for f in list(target)[len(keep) :]]
                yield pa.RecordBatch.from_arrays(columns, names=target.names)

    ship_package(df.sparkSession)
    return df.select(*keep, F.col("text").cast("string").alias("text to read")).mapInArrow(run, out)


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One of the text tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
