"""Runnable jobs over a folder of tables.

Each job takes ``(spark, src)`` where ``src`` holds ``station_status``,
``stations``, ``trips`` and ``feed_files`` as ``<name>.parquet``, or is the
root of a fact store (see ``dockflow.sources.store``), plus optional
parameters, and returns a DataFrame. On a store, windows prune date
partitions and the stored status report stands in for scans of the facts. Jobs that write (exports,
ingest, compaction) write under a fresh folder in the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

The clock: a job given no ``now`` runs "as of" its data, at the start of
the minute after the newest record of the table it reads. A replayed or
historical store therefore answers as it would have at the time, and a
live store answers as of its latest snapshot.

Default windows are the widest the dashboards use, so a job over a store
covers its history: four weeks back for system and station-list views
(the look-back of the weekly pattern), and the longest station-page range
(336 hours) for station series and trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import board as board_ops
from dockflow.operators import feed as feed_ops
from dockflow.operators import forecast as forecast_ops
from dockflow.operators import moved as moved_ops
from dockflow.operators import outages as outage_ops
from dockflow.operators import overview as overview_ops
from dockflow.operators import series as series_ops
from dockflow.operators import station as station_ops
from dockflow.operators import system as system_ops
from dockflow.operators import trips as trips_ops
from dockflow.operators import walks as walk_ops
from dockflow.operators.windows import (
    MAX_RANGE_HOURS,
    TimeRange,
    downsample,
    downsample_step,
    request_ranges,
    resolve_range,
    to_wall_time,
    trailing_window,
)
from dockflow.plans.ingest import ingest_batch
from dockflow.plans.repair import repair_store
from dockflow.functions import wall_lit, wall_text
from dockflow.session import new_run_dir, shared_dir, table_path, use_wall_clock, wall_times
from dockflow.sources import export, store
from dockflow.schemas import TRIPS
from dockflow.sources.tables import load_table

HISTORY_HOURS = 28 * 24
PATTERN_DAYS = 28


# --- clock and inputs -------------------------------------------------------

def as_of(df: DataFrame, col: str) -> dt.datetime:
    """Start of the minute after the newest ``col``; the wall clock if empty."""
    newest = wall_times(df.agg(wall_text(F.max(col))).first())[0]
    if newest is None:
        return dt.datetime.now().replace(second=0, microsecond=0)
    return newest.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_store(spark: SparkSession, src: str) -> bool:
    """True when ``src`` is a fact store rather than a folder of ``<name>.parquet``."""
    return not _exists(spark, f"{src}/station_status.parquet") and _exists(spark, f"{src}/station_status")


def status_table(spark: SparkSession, src: str) -> DataFrame:
    """The facts: the store's date-partitioned table, or ``station_status.parquet``."""
    use_wall_clock(spark)
    if is_store(spark, src):
        return store.read_facts(spark, src)
    return load_table(spark, src, "station_status")


def stations_table(spark: SparkSession, src: str) -> DataFrame:
    if is_store(spark, src):
        return store.read_stations(spark, src)
    return load_table(spark, src, "stations")


def report_table(spark: SparkSession, src: str) -> DataFrame | None:
    """The stored status report of a fact store; None for a plain folder."""
    use_wall_clock(spark)
    return store.read_report(spark, src) if is_store(spark, src) else None


def status_clock(spark: SparkSession, src: str, status: DataFrame) -> dt.datetime:
    """The as-of clock of the facts, from the stored report when there is one.

    The report holds one row per stored snapshot, so on a store the clock
    never scans the facts.
    """
    report = report_table(spark, src)
    return as_of(report if report is not None else status, "stamp")


def trips_table(spark: SparkSession, src: str) -> DataFrame:
    """Trips: ``trips.parquet``, or a store's ``trips`` partitioned by start date."""
    use_wall_clock(spark)
    if not _exists(spark, f"{src}/trips.parquet") and _exists(spark, f"{src}/trips"):
        return store.read_trips(spark, src)
    return load_table(spark, src, "trips")


def arrivals_table(spark: SparkSession, src: str) -> DataFrame:
    """Ends of trips: a store's ``arrivals`` partitioned by end date, or the trips themselves."""
    trips = trips_table(spark, src)
    arrivals = store.read_arrivals(spark, src) if "start_date" in trips.columns else None
    return trips if arrivals is None else arrivals


def capacity_table(spark: SparkSession, src: str) -> DataFrame:
    """The latest capacity of each station: a store's table of them, or all facts."""
    capacities = store.read_capacities(spark, src) if is_store(spark, src) else None
    return status_table(spark, src) if capacities is None else capacities


def feed_table(spark: SparkSession, src: str) -> DataFrame:
    use_wall_clock(spark)
    return load_table(spark, src, "feed_files")


def station_range(now: dt.datetime, start=None, end=None) -> TimeRange:
    """The range a station job reads; by default the longest the page allows."""
    if start is None and end is None:
        start, end = now - dt.timedelta(hours=MAX_RANGE_HOURS), now
    return resolve_range(now, start, end)


def resolve_range_job(spark: SparkSession, src: str) -> DataFrame:
    """The range that each station-page request reads."""
    use_wall_clock(spark)
    return request_ranges(spark.read.parquet(table_path(src, "page_requests")))


# --- system dashboard ---------------------------------------------------------

def status_report_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Roll the stored facts up per snapshot and store them as status_report."""
    report = system_ops.status_report(status_table(spark, src))
    out = out or new_run_dir(spark, "status_report")
    store.append_report(report, out)
    return store.read_report(spark, out).drop("stamp_date")


def snapshot_counts_job(spark: SparkSession, src: str) -> DataFrame:
    """Stored fact rows per snapshot stamp."""
    return system_ops.snapshot_counts(status_table(spark, src))


def system_activity_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """System-wide series of a trailing window, rolled up from the facts."""
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    report = report_table(spark, src)
    if report is None:
        report = system_ops.status_report(trailing_window(status, now, hours))
    return system_ops.system_activity(report, now, hours)


def system_activity_json_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """The system series written as JSON records, read back."""
    activity = system_activity_job(spark, src, now, hours)
    path = new_run_dir(spark, "system_activity_json")
    export.write_json_records(activity, path)
    return export.read_json_records(spark, path, activity.schema)


def system_activity_csv_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """The system series as one CSV file ``station-activity-overview.csv``."""
    activity = system_activity_job(spark, src, now, hours)
    folder = new_run_dir(spark, "system_activity_csv")
    path = export.write_csv_file(activity, folder, "station-activity-overview.csv")
    return export.read_csv_file(spark, path, activity.schema)


def system_series_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Long chart series of the system metrics with their chart group."""
    return series_ops.system_series(system_activity_job(spark, src, now, hours))


def system_series_extent_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Axis ranges of the two system charts."""
    return series_ops.system_series_extent(system_series_job(spark, src, now, hours))


def system_series_last_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Latest value and label of each system series."""
    return series_ops.system_series_last(system_series_job(spark, src, now, hours))


# --- station list -------------------------------------------------------------

def station_overview_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Per registered station: free-dock range and worst status in the window."""
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    return overview_ops.station_overview(status, stations_table(spark, src), now, hours)


def rank_by_activity_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Stations from quietest to busiest."""
    return overview_ops.rank_by_activity(station_overview_job(spark, src, now, hours))


def status_counts_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Stations in service, planned and not in service."""
    return overview_ops.status_counts(station_overview_job(spark, src, now, hours))


def idle_station_count_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """In-service stations whose free docks never changed."""
    return overview_ops.idle_station_count(station_overview_job(spark, src, now, hours))


def stations_by_status_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """The ranked list split into active, planned and inactive stations."""
    return overview_ops.stations_by_status(rank_by_activity_job(spark, src, now, hours))


def station_idle_list_job(spark: SparkSession, src: str, now=None, hours: float = HISTORY_HOURS) -> DataFrame:
    """Idle flag and list label per station."""
    return overview_ops.station_idle_list(station_overview_job(spark, src, now, hours))


def station_outages_job(spark: SparkSession, src: str) -> DataFrame:
    """Every spell in which a station was empty, full or out of service."""
    return outage_ops.station_outages(status_table(spark, src), stations_table(spark, src))


def walk_to_next_job(spark: SparkSession, src: str) -> DataFrame:
    """How far riders walk from stations without bikes or docks to the nearest one with some."""
    status = status_table(spark, src)
    shared_dir(spark)
    return walk_ops.walk_to_next(status, stations_table(spark, src))


def bikes_moved_job(spark: SparkSession, src: str) -> DataFrame:
    """Bikes that staff brought to and took from each station per day."""
    status = status_table(spark, src)
    shared_dir(spark)
    return moved_ops.bikes_moved(status, trips_table(spark, src))


def bikes_forecast_job(spark: SparkSession, src: str, split=None, model: str | None = None) -> DataFrame:
    """Bikes held and forecast at each snapshot from ``split`` on (by default a week before the newest).

    The model learns from the snapshots before ``split`` and is stored in the
    new folder ``model``, by default one in the shared work folder.
    """
    levels = forecast_ops.station_levels(status_table(spark, src))
    if split is None:
        newest = wall_times(status_table(spark, src).agg(wall_text(F.max("stamp"))).first())[0]
        split = (newest or dt.datetime.now()) - dt.timedelta(days=7)
    at = wall_lit(to_wall_time(split))
    model = model or new_run_dir(spark, "forecast")
    forecast_ops.save_forecast(forecast_ops.fit_forecast(levels.where(F.col("stamp") < at)), model)
    return forecast_ops.forecast_bikes(forecast_ops.load_forecast(spark, model), levels.where(F.col("stamp") >= at))


# --- station page ---------------------------------------------------------------

def station_activity_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Raw availability series of stations over a station-page range."""
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    return station_ops.station_activity(status, station_range(now, start, end), llids)


def station_activity_downsampled_job(spark: SparkSession, src: str, now=None, start=None, end=None,
                                     llids=None, every: int | None = None) -> DataFrame:
    """Station series keeping snapshots whose minute divides by ``every``.

    Without ``every``, the step the page suggests for the range's length.
    """
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    rng = station_range(now, start, end)
    step = every or downsample_step(rng.hours)
    return downsample(station_ops.station_activity(status, rng, llids), step)


def station_activity_json_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Station series written as JSON records, read back."""
    activity = station_activity_job(spark, src, now, start, end, llids)
    path = new_run_dir(spark, "station_activity_json")
    export.write_json_records(activity, path)
    return export.read_json_records(spark, path, activity.schema)


def station_activity_csv_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """One CSV file per station named after it, read back with slug and llid."""
    activity = station_activity_job(spark, src, now, start, end, llids)
    stations = stations_table(spark, src)
    folder = new_run_dir(spark, "station_activity_csv")
    return export.write_station_csv(activity, stations, folder, ["datetime"])


def station_activity_series_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Station series as long chart series."""
    return series_ops.station_activity_series(station_activity_job(spark, src, now, start, end, llids))


def station_meta_job(spark: SparkSession, src: str, llids=None) -> DataFrame:
    """Registered name and current capacity of stations with facts."""
    return station_ops.station_meta(capacity_table(spark, src), stations_table(spark, src), llids)


def station_name_job(spark: SparkSession, src: str, llids=None) -> DataFrame:
    """Registered names of stations; by default of every registered one."""
    stations = stations_table(spark, src)
    return station_ops.station_name(spark, stations, stations.select("llid") if llids is None else llids)


def station_pattern_job(spark: SparkSession, src: str, now=None, llids=None, days: int = PATTERN_DAYS) -> DataFrame:
    """Typical week of stations."""
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    return station_ops.station_pattern(status, now, llids, days)


def station_pattern_json_job(spark: SparkSession, src: str, now=None, llids=None, days: int = PATTERN_DAYS) -> DataFrame:
    """Typical week written as JSON records by station and label, read back."""
    pattern = station_pattern_job(spark, src, now, llids, days).orderBy("llid", "datetime")
    path = new_run_dir(spark, "station_pattern_json")
    export.write_json_records(pattern, path)
    return export.read_json_records(spark, path, pattern.schema)


def station_pattern_series_job(spark: SparkSession, src: str, now=None, llids=None, days: int = PATTERN_DAYS) -> DataFrame:
    """Typical week as long chart series."""
    return series_ops.station_pattern_series(station_pattern_job(spark, src, now, llids, days))


def station_chart_series(spark, src, now, start, end, llids, days):
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    activity = station_ops.station_activity(status, station_range(now, start, end), llids)
    pattern = station_ops.station_pattern(status, now, llids, days)
    return (
        series_ops.station_activity_series(activity),
        series_ops.station_pattern_series(pattern),
    )


def station_series_extent_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None,
                              days: int = PATTERN_DAYS) -> DataFrame:
    """Axis ranges of the station charts per station."""
    return series_ops.station_series_extent(*station_chart_series(spark, src, now, start, end, llids, days))


def station_series_last_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None,
                            days: int = PATTERN_DAYS) -> DataFrame:
    """Latest value and label of each station chart series."""
    return series_ops.station_series_last(*station_chart_series(spark, src, now, start, end, llids, days))


# --- trips ------------------------------------------------------------------------

def trip_inputs(spark, src, now, start, end):
    trips = trips_table(spark, src)
    now = to_wall_time(now) or as_of(trips, "starttime")
    return trips, station_range(now, start, end)


def trip_matrix_job(spark: SparkSession, src: str) -> DataFrame:
    """Rides between every two stations, with their share and typical duration."""
    return trips_ops.trip_matrix(trips_table(spark, src), stations_table(spark, src))


def valid_trips_job(spark: SparkSession, src: str) -> DataFrame:
    """Trips with a usable rider type."""
    return trips_ops.valid_trips(trips_table(spark, src)).select(*TRIPS.fieldNames())


def trips_in_range_job(spark: SparkSession, src: str, now=None, start=None, end=None) -> DataFrame:
    """Trips starting inside a station-page range."""
    trips, rng = trip_inputs(spark, src, now, start, end)
    return trips_ops.trips_in_range(trips, rng).select(*TRIPS.fieldNames())


def hourly_departures_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Valid trips started per station and hour."""
    trips, rng = trip_inputs(spark, src, now, start, end)
    return trips_ops.hourly_departures(trips, rng, llids)


def hourly_arrivals_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Valid trips ended per station and hour."""
    trips, rng = trip_inputs(spark, src, now, start, end)
    return trips_ops.hourly_arrivals(arrivals_table(spark, src), rng, llids)


def station_trips_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Departures and arrivals side by side, hours with both."""
    trips, rng = trip_inputs(spark, src, now, start, end)
    return trips_ops.station_trips(trips, rng, llids, "inner", arrivals_table(spark, src))


def station_trips_full_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Departures and arrivals side by side, hours with either."""
    trips, rng = trip_inputs(spark, src, now, start, end)
    return trips_ops.station_trips(trips, rng, llids, "full", arrivals_table(spark, src))


def station_trips_json_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Hourly trips written as JSON records by station and hour, read back."""
    rows = station_trips_job(spark, src, now, start, end, llids).orderBy("llid", "datetime")
    path = new_run_dir(spark, "station_trips_json")
    export.write_json_records(rows, path)
    return export.read_json_records(spark, path, rows.schema)


def station_trips_csv_job(spark: SparkSession, src: str, now=None, start=None, end=None, llids=None) -> DataFrame:
    """Hourly trips as one CSV file per station, read back with slug and llid."""
    rows = station_trips_job(spark, src, now, start, end, llids)
    stations = stations_table(spark, src)
    folder = new_run_dir(spark, "station_trips_csv")
    return export.write_station_csv(rows, stations, folder, ["datetime"])


# --- map ----------------------------------------------------------------------------

def station_locations_job(spark: SparkSession, src: str) -> DataFrame:
    """The latest station board."""
    return board_ops.station_locations(
        status_table(spark, src), stations_table(spark, src), report_table(spark, src)
    )


def station_locations_json_job(spark: SparkSession, src: str) -> DataFrame:
    """The latest board written as JSON records, read back."""
    board = station_locations_job(spark, src)
    path = new_run_dir(spark, "station_locations_json")
    export.write_json_records(board, path)
    return export.read_json_records(spark, path, board.schema)


def board_fullness_job(spark: SparkSession, src: str) -> DataFrame:
    """The latest board with fullness share and bin."""
    return board_ops.board_fullness(station_locations_job(spark, src))


def map_layer_job(spark: SparkSession, src: str) -> DataFrame:
    """Map styling of the latest board."""
    return board_ops.map_layer(board_fullness_job(spark, src))


def two_latest_stamps(status: DataFrame):
    """The newest two distinct stamps (older, newer) from the stamp column."""
    top = status.select("stamp").distinct().orderBy(F.col("stamp").desc()).limit(2)
    stamps = [wall_times(r)[0] for r in top.select(wall_text(F.col("stamp"))).collect()]
    if not stamps:
        return None, None
    return (stamps[-1], stamps[0])


def refreshed_board(spark, src, before, after, include_new):
    status = status_table(spark, src)
    stations = stations_table(spark, src)
    if before is None or after is None:
        report = report_table(spark, src)
        previous, latest = two_latest_stamps(report if report is not None else status)
        before, after = before or previous, after or latest
    previous = board_ops.station_board(status, stations, to_wall_time(before))
    current = board_ops.station_board(status, stations, to_wall_time(after))
    return board_ops.refresh_board(previous, current, include_new)


def refresh_board_job(spark: SparkSession, src: str, before=None, after=None) -> DataFrame:
    """Board at ``before`` updated from the board at ``after``; new ids ignored.

    By default the board of the previous snapshot refreshed by the latest.
    """
    return refreshed_board(spark, src, before, after, False)


def refresh_board_with_new_job(spark: SparkSession, src: str, before=None, after=None) -> DataFrame:
    """Board at ``before`` updated from the board at ``after``, new ids added."""
    return refreshed_board(spark, src, before, after, True)


# --- ingest and store ------------------------------------------------------------------

def decode_feed_job(spark: SparkSession, src: str) -> DataFrame:
    """Valid feed files with their stamp and entry count."""
    return feed_ops.decode_feed(feed_table(spark, src))


def feed_entries_job(spark: SparkSession, src: str) -> DataFrame:
    """Every entry of every valid feed file, keyed and typed."""
    return feed_ops.feed_entries(feed_table(spark, src))


def quarantine_feed_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Rejected files and unkeyable entries, appended to a quarantine folder."""
    rows = feed_ops.quarantine_feed(feed_ops.parse_feed(feed_table(spark, src)))
    out = out or new_run_dir(spark, "quarantine")
    store.append_quarantine(rows, out)
    return store.read_quarantine(spark, out).drop("landed_date")


def new_snapshots_job(spark: SparkSession, src: str) -> DataFrame:
    """Landed snapshots not stored yet, one file per stamp."""
    parsed = feed_ops.parse_feed(feed_table(spark, src))
    stored = status_table(spark, src).select("stamp")
    return feed_ops.new_snapshots(parsed, stored).select("file_name", "stamp")


def register_stations_job(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """Stations first seen in the new snapshots, appended to the store's stations."""
    root = root or migrate_store(spark, src)
    return ingest_batch(spark, feed_table(spark, src), root).stations


def migrate_store(spark: SparkSession, src: str, root: str | None = None) -> str:
    """Create a store from a folder's station_status and stations tables."""
    root = root or new_run_dir(spark, "store")
    store.create_store(spark, root, status_table(spark, src), stations_table(spark, src))
    return root


def ingest_feed_job(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """Load the landed feed files into a store; returns the facts appended."""
    root = root or migrate_store(spark, src)
    return ingest_batch(spark, feed_table(spark, src), root).facts


def repair_store_job(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """Mend stored snapshots from the landed feed files; returns all facts of the store."""
    root = root or migrate_store(spark, src)
    repair_store(spark, feed_table(spark, src), root)
    return store.read_facts(spark, root).drop("stamp_date")


def load_store_job(spark: SparkSession, src: str, root: str | None = None) -> DataFrame:
    """The facts stored partitioned by ``stamp_date``, read back."""
    root = root or migrate_store(spark, src)
    return store.read_facts(spark, root)


def compact_store_job(spark: SparkSession, src: str, now=None, root: str | None = None) -> DataFrame:
    """Rewrite the closed dates of a store, then read it back."""
    status = status_table(spark, src)
    now = to_wall_time(now) or status_clock(spark, src, status)
    root = root or migrate_store(spark, src)
    store.compact_store(spark, root, now)
    return store.read_facts(spark, root)
