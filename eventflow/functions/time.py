"""Calendar helpers that do not depend on the session time zone.

Message and upload times are instants; days and hours are always taken in
UTC, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR * 1_000_000))
    return F.timestamp_seconds(hours * F.lit(_HOUR))


def epoch_bucket(ts: Column | str, seconds: int) -> Column:
    """Index of the fixed-width time bucket holding a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000))
