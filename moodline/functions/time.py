"""UTC calendar buckets that do not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
helpers work on epoch microseconds, so an hour or day is always a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts`` (a timestamp)."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(us / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts`` (a timestamp)."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))
