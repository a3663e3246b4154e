"""Calendar helpers used to check an exported calendar against the real one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name_upper(d: Column) -> Column:
    """English weekday name of a date, upper-cased: 2025-08-01 gives 'FRIDAY'."""
    return F.upper(F.date_format(d, "EEEE"))


def quarter_of(d: Column) -> Column:
    """Calendar quarter (1-4) of a date."""
    return F.quarter(d)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time, whatever the session or process time zone.

    A zone-aware value is first expressed in UTC.
    """
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
