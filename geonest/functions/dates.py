"""Calendar dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
