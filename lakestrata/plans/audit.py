"""Access audit log queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions import ntz_literal


def recent_events(audit: DataFrame, as_of: dt.datetime, window: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Events of the ``window`` before ``as_of`` that were received by ``as_of``.

    An event that happened in the window but arrived later is not yet visible.
    The bounds are literals, so Parquet row groups outside them are skipped.
    """
    start, end = ntz_literal(as_of - window), ntz_literal(as_of)
    return audit.filter(
        (F.col("event_time") >= start)
        & (F.col("event_time") <= end)
        & (F.col("received_at") <= end)
    ).select("event_id", "event_time", "action_name", "user_name")
