"""Column expressions shared by the operators."""

from dockflow.functions.columns import (
    FEED_TIME_FORMATS,
    STATUS_IN_SERVICE,
    STATUS_NOT_IN_SERVICE,
    STATUS_PLANNED,
    empty_flag,
    file_slug,
    full_flag,
    null_docks,
    parse_feed_time,
    plain_number,
    round_mean_2,
    series_title,
    station_key,
    to_int,
    date_lit,
    wall_lit,
    wall_text,
)

__all__ = [
    "FEED_TIME_FORMATS",
    "STATUS_IN_SERVICE",
    "STATUS_NOT_IN_SERVICE",
    "STATUS_PLANNED",
    "empty_flag",
    "file_slug",
    "full_flag",
    "null_docks",
    "parse_feed_time",
    "plain_number",
    "round_mean_2",
    "series_title",
    "station_key",
    "to_int",
    "date_lit",
    "wall_lit",
    "wall_text",
]
