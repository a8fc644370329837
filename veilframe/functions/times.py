"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps in the tables are instants.  Truncating them to an hour or a day with
``date_trunc`` or ``to_date`` would use ``spark.sql.session.timeZone``; these helpers
work on epoch microseconds instead, so reports are in UTC on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    return F.timestamp_seconds(secs)


def delay_seconds(received="received_at", emitted="emitted_at") -> Column:
    """Fractional seconds from ``emitted`` to ``received``."""
    return ((F.unix_micros(_col(received)) - F.unix_micros(_col(emitted)))
            / F.lit(float(MICROS_PER_SECOND)))


def utc_stamp(ts) -> Column:
    """``yyyyMMddTHHmmssZ`` of an instant in UTC."""
    wall = F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyyMMdd'T'HHmmss'Z'")


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 (no ANSI division error)."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
