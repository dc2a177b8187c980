"""Station-page range resolution and window filters."""

from __future__ import annotations

import datetime as dt
import os

from dockflow.operators import windows
from dockflow.operators.windows import TimeRange, downsample_step, resolve_range

NOW = dt.datetime(2024, 3, 18, 12, 30, 45)


def test_no_bounds_is_the_last_day():
    assert resolve_range(NOW) == TimeRange(NOW, 24)


def test_end_in_the_future_is_the_last_day():
    assert resolve_range(NOW, "2024-03-17 00:00", "2024-03-19 00:00") == TimeRange(NOW, 24)


def test_end_alone_is_the_day_before_it_cut_to_the_minute():
    assert resolve_range(NOW, None, "2024-03-10 08:15:59") == TimeRange(dt.datetime(2024, 3, 10, 8, 15), 24)


def test_equal_bounds_are_a_day():
    assert resolve_range(NOW, "2024-03-10 08:15:10", "2024-03-10 08:15:50").hours == 24


def test_whole_hours_either_order_capped():
    assert resolve_range(NOW, "2024-03-10 00:00", "2024-03-11 05:59").hours == 29
    assert resolve_range(NOW, "2024-03-11 05:59", "2024-03-10 00:00").hours == 29
    assert resolve_range(NOW, "2024-01-01 00:00", "2024-03-10 00:00").hours == 336


def test_under_an_hour_is_empty():
    rng = resolve_range(NOW, "2024-03-10 00:00", "2024-03-10 00:40")
    assert rng.hours == 0 and rng.start == rng.end


def test_blank_bound_is_now():
    assert resolve_range(NOW, "", "2024-03-18 10:30") == TimeRange(dt.datetime(2024, 3, 18, 10, 30), 2)


def test_downsample_step_follows_range_length():
    assert [downsample_step(h) for h in (6, 12, 13, 36, 37, 72, 73, 336)] == [1, 1, 2, 2, 3, 3, 5, 5]


def test_range_filter_is_strict(spark):
    from dockflow.operators.windows import range_window

    rng = TimeRange(dt.datetime(2024, 3, 18, 12, 0), 1)
    rows = [(dt.datetime(2024, 3, 18, 11, 0),), (dt.datetime(2024, 3, 18, 11, 30),), (dt.datetime(2024, 3, 18, 12, 0),)]
    df = spark.createDataFrame(rows, "stamp timestamp")
    assert [r[0] for r in range_window(df, rng).collect()] == [dt.datetime(2024, 3, 18, 11, 30)]


def test_window_literals_do_not_depend_on_the_process_zone(spark):
    import time

    from dockflow.operators.windows import trailing_window

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 3, 10, 4, 0),)], "stamp timestamp")
    before = trailing_window(df, "2024-03-10 05:00:00", 2).count()
    saved = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        # Building the same window under another zone gives the same rows.
        again = trailing_window(df, "2024-03-10 05:00:00", 2).count()
    finally:
        os.environ["TZ"] = saved or "UTC"
        time.tzset()
    assert before == again == 1


def test_request_ranges_follow_the_page_rules(spark):
    now = dt.datetime(2024, 3, 5, 12, 30, 9, tzinfo=dt.timezone.utc)
    bounds = [None, "", "  ", "2024-03-05", "2024-03-05 10:15", "2024-03-05 10:15:40", "2024-03-05 11:14", "2023-01-01", "2024-03-06"]
    pairs = [(s, e) for s in bounds for e in bounds]
    unread = [("undefined", None), (None, "2024-02-31"), ("2024-03-05T10", "2024-03-05")]
    table = spark.createDataFrame([(i, now, s, e) for i, (s, e) in enumerate(pairs + unread)], "request_id long, requested_at timestamp, starttime string, endtime string")
    found = {r.request_id: (r.end, r.hours) for r in windows.request_ranges(table).selectExpr("request_id", "cast(range_end as string) as end", "hours").collect()}
    for i, (s, e) in enumerate(pairs):
        want = windows.resolve_range("2024-03-05 12:30:09", s if s is None else s.strip(), e if e is None else e.strip())
        assert found[i] == (str(want.end), want.hours), (s, e)
    assert all(found[len(pairs) + k] == (None, None) for k in range(3))
