"""funnelcast: engagement and marketing-funnel analytics as Spark DataFrame jobs.

The package turns date-partitioned advertising facts into exposure-recency
features, weekly funnel-stage snapshots, stage-transition reports, top-N
demographic reports and factorial experiment statistics.  Every job is a
function from DataFrames (or a data folder) to a lazy DataFrame, so Catalyst
plans it and the caller's action runs it on the cluster.

Sub-packages:

- ``functions``: column expressions (dates, labels, bands, vector maths).
- ``sources``: readers and writers (date-range scans, report CSVs, snapshots,
  partitioned and clustered sinks, keyed upserts).
- ``operators``: reusable table operators (aggregations, ranking, reshaping,
  statistics, model fitting helpers).
- ``plans``: the end-to-end jobs, one module per workload.
- ``streaming``: incremental versions of the anchor, hourly and key-census jobs.
"""

from funnelcast.constants import AD_METRICS, ENGAGEMENT_METRICS, RECENCY_BANDS

__all__ = ["AD_METRICS", "ENGAGEMENT_METRICS", "RECENCY_BANDS"]
