"""Helpers for timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would use the session time zone and shift times that fall in a DST gap."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
