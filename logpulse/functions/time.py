"""Time expressions that do not depend on the session time zone.

Window labels and day boundaries are defined in UTC. Formatting a
``timestamp`` with ``date_format`` would use the session zone, so these
helpers work from epoch seconds instead and give the same text on any
cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of window bounds in the stored peak record.
LABEL_PATTERN = "yyyyMMdd-HHmmss"

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_label(ts: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd-HHmmss`` in UTC."""
    secs = F.unix_seconds(ts)
    second_of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%s-%02d%02d%02d",
        F.date_format(utc_date(ts), "yyyyMMdd"),
        F.floor(second_of_day / 3600).cast("int"),
        F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )


def seconds(value: int | str) -> int:
    """Accept a window length as whole seconds or as text such as '15 seconds'."""
    if isinstance(value, int):
        return value
    amount, _, unit = str(value).strip().partition(" ")
    factor = {"": 1, "second": 1, "seconds": 1, "minute": 60, "minutes": 60,
              "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}[unit.strip()]
    return int(amount) * factor
