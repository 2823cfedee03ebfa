"""Date expressions over partition strings.

Partition values arrive as text (``yyyy-MM-dd`` or ``yyyy-MM-dd-HH``) and some
are malformed.  ANSI mode makes ``to_date`` raise on bad text, so every parser
here is a ``try_`` form guarded by a shape check: a bad value gives null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.functions.common import as_col

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HOUR_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless it names a real calendar day."""
    c = as_col(text)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def partition_date(text: Column | str) -> Column:
    """Date named by the first ten characters of a partition string, else null."""
    return parse_date(F.substring(as_col(text), 1, 10))


def is_partition_hour(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd-HH`` with a real day and hour 00-23."""
    c = as_col(text)
    hour = F.substring(c, 12, 2).cast("int")
    return F.coalesce(
        c.rlike(_HOUR_SHAPE) & parse_date(F.substring(c, 1, 10)).isNotNull() & (hour <= 23),
        F.lit(False),
    )


def partition_hour(text: Column | str) -> Column:
    """Hour (0-23) of a valid ``yyyy-MM-dd-HH`` partition, else null."""
    c = as_col(text)
    return F.when(is_partition_hour(c), F.substring(c, 12, 2).cast("int"))


def partition_hour_start(text: Column | str) -> Column:
    """Start of the partition hour as a UTC timestamp, null for invalid text."""
    c = as_col(text)
    day = partition_date(c)
    return F.when(
        is_partition_hour(c),
        F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + partition_hour(c) * 3600),
    )


def age_days(anchor: Column | str, day: Column | str) -> Column:
    """Signed whole days from ``day`` to ``anchor`` (positive when ``day`` is earlier)."""
    return F.datediff(as_col(anchor), as_col(day))


def days_ago(as_of: dt.date | str, n: int) -> Column:
    """The date ``n`` days before ``as_of``, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_sub(F.lit(str(as_of)).cast("date"), n), "yyyy-MM-dd")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(as_col(day), "month")


def period_start(day: Column | str, origin: dt.date, length_days: int = 7) -> Column:
    """Start of the fixed-length period holding ``day``, counting from ``origin``."""
    o = F.lit(origin.isoformat()).cast("date")
    offset = F.floor(F.datediff(as_col(day), o) / F.lit(length_days)).cast("int")
    return F.date_add(o, offset * F.lit(length_days))
