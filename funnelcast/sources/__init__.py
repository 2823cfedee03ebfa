"""Readers and writers."""

from funnelcast.sources.readers import (
    clean_header,
    scan_csv,
    scan_date_range,
    scan_dates,
    scan_glob,
    scan_orc,
    scan_report_csv,
    sql_view,
)
from funnelcast.sources.sinks import (
    compact_files,
    model_roundtrip,
    read_batches,
    write_batch,
    write_clustered,
    write_csv,
    write_partitioned,
    write_snapshot,
)

__all__ = [
    "clean_header",
    "compact_files",
    "model_roundtrip",
    "read_batches",
    "scan_csv",
    "scan_date_range",
    "scan_dates",
    "scan_glob",
    "scan_orc",
    "scan_report_csv",
    "sql_view",
    "write_batch",
    "write_clustered",
    "write_csv",
    "write_partitioned",
    "write_snapshot",
]
