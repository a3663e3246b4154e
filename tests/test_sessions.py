"""Work sessions over a stream of late audit events, against a plain walk over all events."""

import datetime as dt
import random

from lakestrata.session import scratch_dir
from lakestrata.sources.exports import EXPORT_SCHEMAS
from lakestrata.streaming import sessions

START = dt.datetime(2025, 10, 26, 0, 0)


def expected(events):
    found, last = [], {}
    for _, time, _, _, user, thing, status in sorted(events, key=lambda e: (e[4], e[1])):
        if user not in last or time - last[user][2] > dt.timedelta(minutes=30):
            last[user] = [user, time, time, 0, 0, set()]
            found.append(last[user])
        session = last[user]
        session[2] = time
        session[3] += 1
        session[4] += (status or 0) >= 400
        session[5] |= {thing} - {None}
    return sorted((*s[:5], len(s[5])) for s in found)


def test_late_events_join_sessions(spark):
    work, pick = scratch_dir(spark, "sessions"), random.Random(4)
    assert sessions.work_sessions(spark, f"{work}/counts").count() == 0
    # Made-up events; some follow each other by exactly 30 minutes.
    events = [(k, START + dt.timedelta(minutes=pick.randrange(0, 4000, 10), microseconds=pick.choice([0, 0, 1])), START, "read", pick.choice(["ann", "bob", "Bob"]), pick.choice(["t1", "t2", None]), pick.choice([200, 403, None])) for k in range(400)]
    pick.shuffle(events)
    for k in range(4):
        spark.createDataFrame(events[k * 100 : k * 100 + 100], EXPORT_SCHEMAS["audit_log"]).coalesce(1).write.mode("append").parquet(f"{work}/log")
        sessions.start_session_counts(spark, f"{work}/log", f"{work}/counts", f"{work}/checkpoint").awaitTermination()
        found = sessions.work_sessions(spark, f"{work}/counts")
        assert sorted(map(tuple, found.collect())) == expected(events[: k * 100 + 100])
    # A batch that runs again after a stop replaces its own counts.
    sessions.event_counts(spark.createDataFrame(events[300:], EXPORT_SCHEMAS["audit_log"])).write.mode("overwrite").parquet(f"{work}/counts/batch_id=3")
    assert sorted(map(tuple, sessions.work_sessions(spark, f"{work}/counts").collect())) == expected(events)
