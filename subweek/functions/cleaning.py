"""Column expressions that normalise the dirty fields of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subscriber statuses a snapshot may carry, after trimming and upper-casing.
KNOWN_STATUSES = ("ACTIVE", "SUSPENDED", "INACTIVE", "TERMINATED")


def clean_msisdn(c="msisdn") -> Column:
    """Phone number with surrounding spaces removed; empty text becomes NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t != "", t)


def clean_pack_type(c="pack_type") -> Column:
    """Pack type trimmed and upper-cased; empty becomes NULL (``' data'`` -> ``DATA``)."""
    t = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(t != "", t)


def clean_status(c="status") -> Column:
    """Snapshot status trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def activity_date(ts="event_ts") -> Column:
    """Local calendar date of an event time (times carry no zone)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)
