"""Column expressions used across the jobs."""

from funnelcast.functions.dates import (
    age_days,
    days_ago,
    is_partition_hour,
    month_start,
    parse_date,
    partition_date,
    partition_hour,
    partition_hour_start,
    period_start,
)
from funnelcast.functions.numeric import (
    affine,
    affine_pattern,
    band_flags,
    band_index,
    binarize,
    cap,
    in_band,
    positive,
    power_transform,
    relu,
    relu_array,
    row_max,
    scale_to_range,
)

__all__ = [
    "affine",
    "affine_pattern",
    "age_days",
    "band_flags",
    "band_index",
    "binarize",
    "cap",
    "days_ago",
    "in_band",
    "is_partition_hour",
    "month_start",
    "parse_date",
    "partition_date",
    "partition_hour",
    "partition_hour_start",
    "period_start",
    "positive",
    "power_transform",
    "relu",
    "relu_array",
    "row_max",
    "scale_to_range",
]
