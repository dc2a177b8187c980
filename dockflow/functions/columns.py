"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats a feed's executionTime (and an entry's lastCommunicationTime) may
# use: 12-hour with AM/PM marker (case-insensitive), then 24-hour.
FEED_TIME_FORMATS = ("yyyy-MM-dd hh:mm:ss a", "yyyy-MM-dd HH:mm:ss")

STATUS_IN_SERVICE = 1
STATUS_PLANNED = 2
STATUS_NOT_IN_SERVICE = 3


WALL_TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def wall_lit(t) -> Column:
    """A timestamp literal for wall time ``t`` (a datetime).

    Built from text, so Spark reads it in the session zone whatever the
    Python process's zone is; Catalyst folds the cast into a literal that
    is pushed into scans.
    """
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_lit(d) -> Column:
    """A date literal for ``d`` (a date), independent of the process's zone."""
    return F.lit(d.isoformat()).cast("date")


def wall_text(c: Column) -> Column:
    """A timestamp as wall-time text, to bring it to Python zone-free."""
    return F.date_format(c, WALL_TIME_TEXT)


def parse_feed_time(text: Column, formats=FEED_TIME_FORMATS) -> Column:
    """Wall-time stamp from feed text, trying each format; null if none fits."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def to_int(text: Column) -> Column:
    """Integer from a JSON leaf kept as text; quoted digits count, else null."""
    return text.try_cast("int")


def station_key(latitude: Column, longitude: Column) -> Column:
    """The ``llid`` of a position: its 0.001-degree cell.

    Digits of round(latitude * 1000) followed by the digits of
    round(-longitude * 1000), rounding half away from zero on the decimal
    value. Null when a coordinate is missing, the latitude is negative or the
    longitude positive (the key has no room for a sign).
    """
    lat = latitude.cast("decimal(38,18)")
    lon = longitude.cast("decimal(38,18)")
    lat_part = F.round(lat * 1000, 0).cast("long").cast("string")
    lon_part = F.round(-lon * 1000, 0).cast("long").cast("string")
    keyable = lat.isNotNull() & lon.isNotNull() & (lat >= 0) & (lon <= 0)
    return F.when(keyable, F.concat(lat_part, lon_part).try_cast("long"))


def null_docks(total: Column, available_docks: Column, available_bikes: Column) -> Column:
    """Docks neither free nor holding a bike; negatives pass through."""
    return total - available_docks - available_bikes


def full_flag(status_key: Column, available_docks: Column) -> Column:
    """1 for an in-service station with no free dock, else 0 (never null)."""
    return F.when((status_key == STATUS_IN_SERVICE) & (available_docks == 0), 1).otherwise(0)


def empty_flag(status_key: Column, available_bikes: Column) -> Column:
    """1 for an in-service station with no bike, else 0 (never null)."""
    return F.when((status_key == STATUS_IN_SERVICE) & (available_bikes == 0), 1).otherwise(0)


def round_mean_2(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half away from zero to 2 decimals.

    Done in integers, so the result is exact for any count:
    sign(s) * ((200*|s| + n) div (2n)) / 100. Null when ``count`` is 0.
    """
    s = total.cast("long")
    n = count.cast("long")
    scaled = F.signum(s).cast("long") * F.call_function("div", F.abs(s) * 200 + n, n * 2)
    return F.when(n > 0, scaled / F.lit(100.0))


def file_slug(name: Column) -> Column:
    """A file-safe name: every character outside A-Z a-z 0-9 _ - becomes _."""
    return F.regexp_replace(name, r"[^A-Za-z0-9_\-]", "_")


def series_title(name: Column) -> Column:
    """Chart title of a series name: its first underscore becomes a space."""
    return F.regexp_replace(name, r"^([^_]*)_", "$1 ")


def plain_number(value: Column) -> Column:
    """Shortest decimal text of a number: 29.00 gives 29, 6.50 gives 6.5."""
    text = F.call_function("format_number", value.cast("decimal(38,10)"), F.lit("0.##########"))
    return F.when(value.isNull(), None).otherwise(text)
