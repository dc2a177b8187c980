"""Time windows and station filters.

Window bounds are resolved on the driver into literals, so Catalyst folds
them, pushes them into the Parquet scan as min/max filters and, on the fact
store, prunes ``stamp_date`` partitions.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import date_lit, wall_lit

DEFAULT_RANGE_HOURS = 24
MAX_RANGE_HOURS = 336


class TimeRange(NamedTuple):
    """A station-page range: ``end - hours < t < end``, both bounds strict."""

    end: dt.datetime
    hours: int

    @property
    def start(self) -> dt.datetime:
        return self.end - dt.timedelta(hours=self.hours)


def to_wall_time(value) -> dt.datetime | None:
    """A wall time from a datetime, a date or 'yyyy-MM-dd[ HH:mm[:ss]]' text.

    Blank text and None give None.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if not text:
        return None
    return dt.datetime.fromisoformat(text)


def _cut_to_minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def resolve_range(now, start=None, end=None) -> TimeRange:
    """Resolve the optional start and end of a station-page range.

    - Neither bound, or an end after ``now``: the 24 hours before ``now``.
    - The end is cut to the minute.
    - An end alone, or a start equal to the end (to the minute): the 24 hours
      before the end.
    - Otherwise the whole hours between start and end (either order), at most
      336. Less than one hour gives an empty range, as the dashboards do.
    - A blank bound is ``now``.
    """
    now = to_wall_time(now)
    if now is None:
        raise ValueError("now is required")
    start_given = start is not None
    end_given = end is not None
    if not start_given and not end_given:
        return TimeRange(now, DEFAULT_RANGE_HOURS)
    s = to_wall_time(start) or now
    e = to_wall_time(end) or now
    if e > now:
        return TimeRange(now, DEFAULT_RANGE_HOURS)
    range_end = _cut_to_minute(e)
    if not start_given or _cut_to_minute(s) == range_end:
        return TimeRange(range_end, DEFAULT_RANGE_HOURS)
    seconds = abs((e - s).total_seconds())
    hours = min(MAX_RANGE_HOURS, int(seconds // 3600))
    return TimeRange(range_end, hours)


def request_ranges(requests: DataFrame) -> DataFrame:
    """The range each station-page request reads, by the rules of ``resolve_range``.

    ``requests`` has request_id, requested_at (its "now") and the bounds as
    text, starttime and endtime: a date with or without a time of day. Null
    is not given, blank is now; any other text gives null range_end and hours.
    """
    now = F.col("requested_at")

    def bound(name: str) -> Column:
        read = F.when(F.col(name).rlike(r"^\d{4}-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?$"), F.col(name).try_cast("timestamp"))
        return F.when(F.trim(name) == "", now).otherwise(read)

    read = requests.withColumns({"s": bound("starttime"), "e": F.when(F.col("endtime").isNull(), now).otherwise(bound("endtime"))})
    unread = (F.col("starttime").isNotNull() & F.col("s").isNull()) | F.col("e").isNull()
    recent = (F.col("starttime").isNull() & F.col("endtime").isNull()) | (F.col("e") > now)
    minute = F.date_trunc("minute", "e")
    between = F.floor(F.abs(F.unix_seconds("e") - F.unix_seconds("s")) / 3600)
    hours = F.when(recent | F.col("s").isNull() | (F.date_trunc("minute", "s") == minute), DEFAULT_RANGE_HOURS).otherwise(F.least(between, F.lit(MAX_RANGE_HOURS)))
    return read.select("request_id", F.when(~unread, F.when(recent, now).otherwise(minute)).alias("range_end"), F.when(~unread, hours).cast("int").alias("hours"))


# Date partition column of each time column in the store. Rides are dealt by
# end date in a table of their own: one may end days after it starts.
DATE_PARTITIONS = {"stamp": "stamp_date", "starttime": "start_date", "endtime": "end_date"}


def _date_bounds(df: DataFrame, low: dt.datetime | None, high: dt.datetime | None,
                 col: str = "stamp") -> DataFrame:
    """Add date-partition bounds when the frame is a partitioned store table."""
    part = DATE_PARTITIONS.get(col)
    if part is None or part not in df.columns:
        return df
    if low is not None:
        df = df.where(F.col(part) >= date_lit(low.date()))
    if high is not None:
        df = df.where(F.col(part) <= date_lit(high.date()))
    return df


def trailing_window(df: DataFrame, now, hours: float, col: str = "stamp") -> DataFrame:
    """Rows with ``col > now - hours``: strict, with no upper bound."""
    low = to_wall_time(now) - dt.timedelta(hours=hours)
    return _date_bounds(df, low, None, col).where(F.col(col) > wall_lit(low))


def trailing_days(df: DataFrame, now, days: int, col: str = "stamp") -> DataFrame:
    """Rows with ``col > now - days``: strict, with no upper bound."""
    low = to_wall_time(now) - dt.timedelta(days=days)
    return _date_bounds(df, low, None, col).where(F.col(col) > wall_lit(low))


def range_window(df: DataFrame, rng: TimeRange, col: str = "stamp") -> DataFrame:
    """Rows with ``rng.start < col < rng.end``."""
    low, high = rng.start, rng.end
    return _date_bounds(df, low, high, col).where((F.col(col) > wall_lit(low)) & (F.col(col) < wall_lit(high)))


def for_stations(df: DataFrame, llids=None, col: str = "llid") -> DataFrame:
    """Keep rows of the given stations.

    ``llids`` is None (every station), an iterable of keys, or a DataFrame
    with an ``llid`` column (joined as a left semi join, so a long list never
    becomes a giant ``IN`` expression).
    """
    if llids is None:
        return df
    if isinstance(llids, DataFrame):
        wanted = llids.select(F.col("llid").cast("long").alias("__llid")).distinct()
        return df.join(wanted, F.col(col) == F.col("__llid"), "left_semi")
    keys = sorted({int(k) for k in llids if k is not None})
    return df.where(F.col(col).isin(keys))


def downsample_step(hours: float) -> int:
    """Step the station page suggests for a range: 2 above 12 hours, 3 above
    36, 5 above 72, else 1 (keep everything)."""
    if hours > 72:
        return 5
    if hours > 36:
        return 3
    if hours > 12:
        return 2
    return 1


def downsample(df: DataFrame, every: int, col: str = "datetime") -> DataFrame:
    """Rows whose minute divides by ``every`` (1 keeps everything)."""
    if every < 1:
        raise ValueError("every must be a positive integer")
    return df.where(F.minute(F.col(col)) % every == 0)
