"""Calendar arithmetic in UTC.

Meter timestamps have no time zone or daylight saving, so they are stored as UTC instants. These
expressions operate on epoch seconds and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_day(ts: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.floor(F.unix_seconds(ts) / DAY).cast("int")


def date_of(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def hour_of(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), DAY) / HOUR).cast("int")


def timestamp_from_date(date: Column | str, seconds: Column | int = 0) -> Column:
    """Return the timestamp ``seconds`` after midnight UTC on ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY + seconds)


def floor_time(ts: Column | str, width: int, origin: Column | int = 0) -> Column:
    """Floor a timestamp to a bucket of ``width`` seconds, aligned to epoch second ``origin``."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds - origin, width))
