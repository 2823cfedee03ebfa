"""Session helpers: shared work folders and size-checked small tables.

Jobs that write intermediate or final tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
path, so every executor sees them and a lost executor can re-read them.
"""

from __future__ import annotations

import os
import uuid
import zipfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.constants import EXPANDED_TOP_N


def build_session(master: str = "local[*]", app_name: str = "funnelcast", **conf: str) -> SparkSession:
    """Session with the settings the jobs rely on: UTC, ANSI, adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", str(EXPANDED_TOP_N + 1))
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Raises when neither ``spark.checkpoint.dir`` nor a context checkpoint
    folder is configured: writing job output to a local temporary folder would
    break on a cluster.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def right_sized(
    df: DataFrame, rows: int, row_bytes: int, target_bytes: int = 128 * 1024 * 1024, min_partitions: int | None = None
) -> DataFrame:
    """Coalesce a materialised table to about ``target_bytes`` per partition.

    Iterative fits launch one job per iteration, so needlessly tiny
    partitions only add scheduling cost; the count never drops below the
    cluster's default parallelism, so CPU-heavy fits still use every core.
    """
    floor = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    wanted = max(floor, -(-rows * row_bytes // target_bytes))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


def spread_by(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int) -> DataFrame:
    """Shuffle a table by ``keys`` into tasks of about ``task_rows`` of its ``rows``.

    Aggregates and windows over these keys, or over more keys, then need no further shuffle.
    They hold their groups in memory, so a larger table gets more tasks, not larger ones.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows)), *keys)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table whose size has a known bound, failing loudly beyond it."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to bring it to the driver")
    return rows


def small_table(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Materialise a small table once and mark it for broadcast.

    The table is collected under a row bound and rebuilt as a local relation,
    so the broadcast is of a checked size.  Beyond the bound this raises
    instead of silently broadcasting a large table.
    """
    rows = collect_bounded(df, max_rows, what)
    spark = df.sparkSession
    return F.broadcast(spark.createDataFrame(rows, df.schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs with pandas UDFs pickle functions that refer to package modules.
    When the package is not installed on the executors, a zip of it is
    written to the shared folder and added with ``addPyFile`` (what
    ``--py-files`` does at submit time).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_dir(spark)}/_python/funnelcast-{uuid.uuid4().hex[:8]}.zip"
    local = target[len("file:") :] if target.startswith("file:") else target
    if "://" in local:
        # Not a mounted folder: the package is expected on the executors already
        # (installed, or submitted with --py-files).
        _SHIPPED.add(app)
        return
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(app)
