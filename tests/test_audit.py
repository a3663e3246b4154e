import datetime as dt

from lakestrata.plans import audit

SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, action_name string, user_name string, "
    "object_name string, status_code int"
)
NOW = dt.datetime(2025, 9, 1, 12, 0)


def test_window_bounds_and_late_arrivals(spark):
    # Audit events made up for the test.
    m = dt.timedelta(minutes=1)
    rows = [
        (1, NOW - 15 * m, NOW - 14 * m, "a", "u", None, 200),   # on the lower bound: kept
        (2, NOW - 16 * m, NOW - 15 * m, "a", "u", None, 200),   # too old
        (3, NOW - 5 * m, NOW + 2 * m, "a", "u", None, 200),     # happened in the window, not yet received
        (4, NOW, NOW, "a", "u", "t", 403),                      # on the upper bound: kept
        (5, NOW + m, NOW + m, "a", "u", None, 200),             # in the future
    ]
    got = audit.recent_events(spark.createDataFrame(rows, SCHEMA), NOW).collect()
    assert sorted(r.event_id for r in got) == [1, 4]
    assert got[0].__fields__ == ["event_id", "event_time", "action_name", "user_name"]
    wider = audit.recent_events(spark.createDataFrame(rows, SCHEMA), NOW + 5 * m, dt.timedelta(hours=1))
    assert sorted(r.event_id for r in wider.collect()) == [1, 2, 3, 4, 5]
