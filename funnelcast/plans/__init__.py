"""End-to-end jobs, one module per workload.

Each job has a DataFrame-level function (``*_frame`` or a named builder) and
a function of ``(spark, data_dir)`` that reads the input tables stored as
``<data_dir>/<table>.parquet`` and returns the job's lazy result.  Where a
job's result can be stated in SQL, a ``<job>.sql`` file beside the module
gives an independent reference over the same tables (views named after the
tables), used by the test suite.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs for query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
