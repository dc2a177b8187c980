"""Whole pages: everything one dashboard, station page or map view shows.

A page is returned as ``(section, record)`` rows: the section it belongs to
and one result row as a JSON object (nulls kept, times as
'yyyy-MM-dd HH:mm:ss'), so one DataFrame can carry results of different
shapes and be written or served as one document.

Results that several sections share (the station overview, the system
series) are small, bounded by the station count and the snapshots in the
window; they are checkpointed once so the sections do not recompute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import board as board_ops
from dockflow.operators import overview as overview_ops
from dockflow.operators import series as series_ops
from dockflow.operators import station as station_ops
from dockflow.operators import system as system_ops
from dockflow.operators import trips as trips_ops
from dockflow.plans import jobs
from dockflow.operators.windows import for_stations, to_wall_time, trailing_window
from dockflow.session import shared_dir

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def page(sections: dict[str, DataFrame]) -> DataFrame:
    """Union result frames of any shape as ``(section, record)`` rows."""
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), _JSON_OPTIONS).alias("record"))
        for name, df in sections.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_page_job(spark: SparkSession, src: str, now=None, hours: float = jobs.HISTORY_HOURS) -> DataFrame:
    """The system dashboard for one window: ranked lists, counts, idle, series."""
    status = jobs.status_table(spark, src)
    shared_dir(spark)
    now = to_wall_time(now) or jobs.status_clock(spark, src, status)
    overview = overview_ops.station_overview(status, jobs.stations_table(spark, src), now, hours).checkpoint(eager=True)
    ranked = overview_ops.rank_by_activity(overview)
    report = jobs.report_table(spark, src)
    if report is None:
        report = system_ops.status_report(trailing_window(status, now, hours))
    activity = system_ops.system_activity(report, now, hours).checkpoint(eager=True)
    series = series_ops.system_series(activity)
    return page(
        {
            "stations_by_status": overview_ops.stations_by_status(ranked),
            "status_counts": overview_ops.status_counts(overview),
            "idle_station_count": overview_ops.idle_station_count(overview),
            "station_idle_list": overview_ops.station_idle_list(overview),
            "system_series": series,
            "system_series_extent": series_ops.system_series_extent(series),
            "system_series_last": series_ops.system_series_last(series),
        }
    )


def station_page_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None,
                     days: int = jobs.PATTERN_DAYS) -> DataFrame:
    """The station page: header, availability, typical week and hourly trips.

    The trips come from the same range as the availability series. Both
    series are stored once, and every section that shows them reads that.
    """
    status = jobs.status_table(spark, src)
    shared_dir(spark)
    now = to_wall_time(now) or jobs.status_clock(spark, src, status)
    rng = jobs.station_range(now, start, end)
    activity_series = series_ops.station_activity_series(station_ops.station_activity(status, rng, llids).checkpoint())
    pattern = station_ops.station_pattern(status, now, llids, days).checkpoint()
    pattern_series = series_ops.station_pattern_series(pattern)
    return page(
        {
            "station_meta": station_ops.station_meta(jobs.capacity_table(spark, src), jobs.stations_table(spark, src), llids),
            "station_activity_series": activity_series,
            "station_pattern": pattern,
            "station_trips": trips_ops.station_trips(jobs.trips_table(spark, src), rng, llids, arrivals=jobs.arrivals_table(spark, src)),
            "station_series_extent": series_ops.station_series_extent(activity_series, pattern_series),
            "station_series_last": series_ops.station_series_last(activity_series, pattern_series),
        }
    )


def map_page_job(spark: SparkSession, src: str, llids=None) -> DataFrame:
    """The live map: latest board with fullness bins and styling.

    Also the keyed refresh of the previous snapshot's board by the latest,
    new stations included, as a map open across the two would show it.
    With ``llids``, a ``selected`` section holds the styling and pop-up
    notes of those stations, whose pop-ups the map opens.
    """
    status = jobs.status_table(spark, src)
    stations = jobs.stations_table(spark, src)
    report = jobs.report_table(spark, src)
    before, after = jobs.two_latest_stamps(report if report is not None else status)
    latest = board_ops.board_fullness(board_ops.station_board(status, stations, after))
    previous = board_ops.station_board(status, stations, before)
    layer = board_ops.map_layer(latest)
    sections = {
        "board": latest,
        "map_layer": layer,
        "refresh": board_ops.refresh_board(previous, board_ops.station_board(status, stations, after), True),
    }
    if llids is not None:
        sections["selected"] = for_stations(layer, llids, col="id")
    return page(sections)
