"""Helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which shifts hours that fall in a daylight saving gap."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )
