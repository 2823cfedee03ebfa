"""Column lists and fixed parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

# The fourteen additive ad statistics, in the order used by every vector,
# centroid and importance sheet.
AD_METRICS: tuple[str, ...] = (
    "impressions",
    "landing_page_clicks",
    "other_engagements",
    "conversions",
    "post_view_conversions",
    "post_click_conversions",
    "likes",
    "comment_likes",
    "comments",
    "shares",
    "follows",
    "lead_form_opens",
    "leads",
    "company_page_clicks",
)

# The eight engagement counters of the hourly engagement facts.
ENGAGEMENT_METRICS: tuple[str, ...] = (
    "landing_page_clicks",
    "total_engagements",
    "other_engagements",
    "likes",
    "comment_likes",
    "comments",
    "shares",
    "follows",
)

# Campaign objectives studied by the exposure job and the column prefix each
# one gets in the feature table.
OBJECTIVE_PREFIXES: tuple[tuple[str, str], ...] = (
    ("BRAND_AWARENESS", "awareness"),
    ("WEBSITE_VISIT", "visit"),
)

# Recency bands in days before the anchor, inclusive on both ends.  The first
# band has no lower bound: every row dated on or after the anchor lands in it.
RECENCY_BANDS: tuple[tuple[int | None, int], ...] = (
    (None, 1),
    (2, 3),
    (4, 7),
    (8, 30),
    (31, 60),
    (61, 90),
    (91, 120),
    (121, 150),
    (151, 180),
    (181, 210),
    (211, 240),
    (241, 270),
    (271, 300),
    (301, 330),
    (331, 360),
)


def band_name(band: tuple[int | None, int]) -> str:
    """Column suffix of a band, such as ``0_1`` or ``31_60``."""
    lo, hi = band
    return f"{0 if lo is None else lo}_{hi}"


BAND_NAMES: tuple[str, ...] = tuple(band_name(b) for b in RECENCY_BANDS)

# Feature window of the exposure study: [start, end).  Pairs that never
# engaged get the exclusive end as their anchor.
EXPOSURE_START = dt.date(2020, 8, 1)
EXPOSURE_END = dt.date(2021, 8, 1)

# Weekly periods of the ad-statistics year start on this day.
PERIOD_ORIGIN = dt.date(2020, 8, 1)

# Training month of the segment model (inclusive dates).
TRAINING_START = dt.date(2021, 7, 2)
TRAINING_END = dt.date(2021, 7, 31)

# Top-N report depths and the category that gets a deeper cut.
TOP_N = 100
EXPANDED_TOP_N = 10000
EXPANDED_CATEGORY = "company"
EXPANDED_CATEGORY_NAME = "company_expanded"

# Collapsed fields of the top-N report and their sentinel values.
UNKNOWN_LOCATION = "UNKNOWN"
NO_CONVERSION = -1

# Factors and blocks of the pricing experiment.
PRICE_FACTORS: tuple[str, ...] = ("user_rating", "disk_size", "ram", "speed")
PRICE_BLOCKS: tuple[str, ...] = ("spec_block", "company_block")

# Fewest cases of each label a per-transition model needs.
MIN_LABEL_SUPPORT = 20
