"""Reference SQL for the jobs in ``dockflow.plans.jobs``, for DuckDB.

Each constant states, in plain SQL over the input tables registered as
views (``station_status``, ``stations``, ``trips``, ``feed_files``), what
the job of the same name returns with its default parameters. The tests
run both and compare the results; the SQL is a specification, not an
execution path.

Stamps are read as wall time with ``AT TIME ZONE 'UTC'``, matching the
jobs' session zone, and the clock is the start of the minute after the
newest record, as the jobs' ``as_of``.
"""

from __future__ import annotations

# Shared fragments ---------------------------------------------------------

_FACTS = """facts AS (
  SELECT llid, availableDocks, totalDocks, statusValue, statusKey, availableBikes,
         lastCommunicationTime AT TIME ZONE 'UTC' AS lastCommunicationTime,
         stamp AT TIME ZONE 'UTC' AS stamp
  FROM station_status),
clock AS (SELECT date_trunc('minute', max(stamp)) + INTERVAL 1 MINUTE AS now FROM facts)"""

_REPORT = """report AS (
  SELECT stamp, CAST(1 AS BIGINT) AS geo_id,
    CAST(SUM(CASE WHEN statusKey = 1 THEN availableBikes END) AS BIGINT) AS availBikes,
    CAST(SUM(CASE WHEN statusKey = 1 THEN availableDocks END) AS BIGINT) AS availDocks,
    CAST(SUM(CASE WHEN statusKey = 1 THEN totalDocks - availableDocks - availableBikes END) AS BIGINT) AS nullDocks,
    CAST(SUM(CASE WHEN statusKey = 1 THEN totalDocks END) AS BIGINT) AS totalDocks,
    CAST(COUNT(CASE WHEN statusKey = 1 AND availableDocks = 0 THEN 1 END) AS BIGINT) AS fullStations,
    CAST(COUNT(CASE WHEN statusKey = 1 AND availableBikes = 0 THEN 1 END) AS BIGINT) AS emptyStations,
    CAST(COUNT(CASE WHEN statusKey = 2 THEN 1 END) AS BIGINT) AS plannedStations,
    CAST(COUNT(CASE WHEN statusKey = 3 THEN 1 END) AS BIGINT) AS inactiveStations
  FROM facts GROUP BY stamp)"""

_ACTIVITY = """activity AS (
  SELECT stamp AS datetime, totalDocks AS Total_Docks, availDocks AS Available_Docks,
         availBikes AS Available_Bikes, nullDocks AS Null_Docks, fullStations AS Full_Stations,
         plannedStations AS Planned_Stations, emptyStations AS Empty_Stations,
         inactiveStations AS Inactive_Stations
  FROM report, clock WHERE stamp > now - INTERVAL 672 HOUR)"""

_SERIES = """series AS (
  SELECT datetime, name, number,
         CASE WHEN name IN ('Full_Stations', 'Planned_Stations', 'Empty_Stations', 'Inactive_Stations')
              THEN 'stations' ELSE 'docks_bikes' END AS series_group
  FROM (
    SELECT datetime, 'Total_Docks' AS name, COALESCE(Total_Docks, 0) AS number FROM activity
    UNION ALL SELECT datetime, 'Available_Docks', COALESCE(Available_Docks, 0) FROM activity
    UNION ALL SELECT datetime, 'Available_Bikes', COALESCE(Available_Bikes, 0) FROM activity
    UNION ALL SELECT datetime, 'Null_Docks', COALESCE(Null_Docks, 0) FROM activity
    UNION ALL SELECT datetime, 'Full_Stations', COALESCE(Full_Stations, 0) FROM activity
    UNION ALL SELECT datetime, 'Planned_Stations', COALESCE(Planned_Stations, 0) FROM activity
    UNION ALL SELECT datetime, 'Empty_Stations', COALESCE(Empty_Stations, 0) FROM activity
    UNION ALL SELECT datetime, 'Inactive_Stations', COALESCE(Inactive_Stations, 0) FROM activity))"""

_OVERVIEW = """overview AS (
  SELECT f.llid AS id, s.stationName,
         MIN(f.availableDocks) AS minDocks, MAX(f.availableDocks) AS maxDocks,
         MAX(f.availableDocks) - MIN(f.availableDocks) AS diffDocks, MAX(f.statusKey) AS status
  FROM facts f JOIN stations s ON f.llid = s.llid, clock
  WHERE f.stamp > now - INTERVAL 672 HOUR
  GROUP BY f.llid, s.stationName),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY diffDocks ASC NULLS FIRST, id ASC) AS INTEGER) AS rank, *
  FROM overview)"""

_STATION_ACTIVITY = """station_activity AS (
  SELECT llid, stamp AS datetime, availableDocks AS Available_Docks, availableBikes AS Available_Bikes,
         totalDocks - availableDocks - availableBikes AS Null_Docks
  FROM facts, clock
  WHERE llid IS NOT NULL AND stamp > now - INTERVAL 336 HOUR AND stamp < now)"""

_PATTERN = """sunday AS (
  SELECT CAST(now AS DATE) - CAST(dayofweek(CAST(now AS DATE)) AS INTEGER) AS s FROM clock),
slots AS (
  SELECT llid, CAST(isodow(stamp) - 1 AS INTEGER) AS weekday, CAST(hour(stamp) AS INTEGER) AS hour,
         CAST(CASE WHEN minute(stamp) < 30 THEN 0 ELSE 30 END AS INTEGER) AS minute,
         CAST(SUM(availableDocks) AS BIGINT) AS sd, COUNT(availableDocks) AS cd,
         CAST(SUM(availableBikes) AS BIGINT) AS sb, COUNT(availableBikes) AS cb,
         CAST(SUM(totalDocks - availableBikes - availableDocks) AS BIGINT) AS sn,
         COUNT(totalDocks - availableBikes - availableDocks) AS cn
  FROM facts, clock
  WHERE llid IS NOT NULL AND stamp > now - INTERVAL 28 DAY
  GROUP BY 1, 2, 3, 4),
pattern AS (
  SELECT llid,
    strftime(s - weekday, '%Y-%m-%d') || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ':'
      || lpad(CAST(minute AS VARCHAR), 2, '0') AS datetime,
    weekday, hour, minute,
    CASE WHEN cd > 0 THEN sign(sd) * ((200 * abs(sd) + cd) // (2 * cd)) / 100.0 END AS avgDocks,
    CASE WHEN cb > 0 THEN sign(sb) * ((200 * abs(sb) + cb) // (2 * cb)) / 100.0 END AS avgBikes,
    CASE WHEN cn > 0 THEN sign(sn) * ((200 * abs(sn) + cn) // (2 * cn)) / 100.0 END AS avgNullDocks
  FROM slots, sunday)"""

_TRIPS = """t AS (
  SELECT startid, endid, starttime AT TIME ZONE 'UTC' AS starttime,
         endtime AT TIME ZONE 'UTC' AS endtime, usertype
  FROM trips),
tclock AS (SELECT date_trunc('minute', max(starttime)) + INTERVAL 1 MINUTE AS now FROM t),
valid AS (SELECT * FROM t WHERE usertype IS NOT NULL AND rtrim(usertype) <> ''),
departures AS (
  SELECT startid AS llid, date_trunc('hour', starttime) AS datetime, COUNT(*) AS starts
  FROM valid, tclock
  WHERE startid IS NOT NULL AND starttime > now - INTERVAL 336 HOUR AND starttime < now
  GROUP BY 1, 2),
arrivals AS (
  SELECT endid AS llid, date_trunc('hour', endtime) AS datetime, COUNT(*) AS ends
  FROM valid, tclock
  WHERE endid IS NOT NULL AND endtime > now - INTERVAL 336 HOUR AND endtime < now
  GROUP BY 1, 2),
both_sides AS (
  SELECT d.llid, d.datetime, d.starts, a.ends
  FROM departures d JOIN arrivals a ON d.llid = a.llid AND d.datetime = a.datetime)"""

_SLUG = "regexp_replace(stationName, '[^A-Za-z0-9_-]', '_', 'g')"

_BOARD = """latest AS (SELECT max(stamp) AS stamp FROM facts),
board AS (
  SELECT f.llid AS id, s.stationName, s.latitude AS lat, s.longitude AS lon,
         f.availableDocks, f.availableBikes, f.totalDocks,
         CASE WHEN f.statusKey = 1 AND f.availableDocks = 0 THEN 1 ELSE 0 END AS fullFlag,
         CASE WHEN f.statusKey = 1 AND f.availableBikes = 0 THEN 1 ELSE 0 END AS emptyFlag,
         f.statusValue
  FROM facts f JOIN stations s ON f.llid = s.llid JOIN latest l ON f.stamp = l.stamp),
fullness AS (
  SELECT *,
    CASE WHEN totalDocks IS NOT NULL AND totalDocks <> 0 AND availableBikes IS NOT NULL
         THEN availableBikes / totalDocks END AS fullness,
    CASE WHEN totalDocks IS NOT NULL AND totalDocks <> 0 AND availableBikes IS NOT NULL
         THEN CAST(greatest(0, least(6, floor(7.0 * availableBikes / totalDocks))) AS INTEGER) END AS bin
  FROM board)"""


def _refresh(full: bool) -> str:
    join = "FULL OUTER JOIN" if full else "LEFT JOIN"
    return f"""WITH {_FACTS},
stamps AS (SELECT DISTINCT stamp FROM facts),
pick AS (
  SELECT (SELECT max(stamp) FROM stamps) AS after,
         (SELECT max(stamp) FROM stamps WHERE stamp < (SELECT max(stamp) FROM stamps)) AS before),
boards AS (
  SELECT CASE WHEN f.stamp = p.before THEN 'old' ELSE 'new' END AS side,
         f.llid AS id, s.stationName, s.latitude AS lat, s.longitude AS lon,
         f.availableDocks, f.availableBikes, f.totalDocks,
         CASE WHEN f.statusKey = 1 AND f.availableDocks = 0 THEN 1 ELSE 0 END AS fullFlag,
         CASE WHEN f.statusKey = 1 AND f.availableBikes = 0 THEN 1 ELSE 0 END AS emptyFlag,
         f.statusValue
  FROM facts f JOIN stations s ON f.llid = s.llid, pick p
  WHERE f.stamp = p.before OR f.stamp = p.after),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY side, id ORDER BY totalDocks DESC NULLS LAST,
      availableBikes DESC NULLS LAST, availableDocks DESC NULLS LAST, statusValue ASC NULLS FIRST) AS n
    FROM boards) WHERE n = 1),
o AS (SELECT * FROM dedup WHERE side = 'old'),
n AS (SELECT * FROM dedup WHERE side = 'new')
SELECT COALESCE(n.id, o.id) AS id,
  CASE WHEN n.id IS NOT NULL THEN n.stationName ELSE o.stationName END AS stationName,
  CASE WHEN n.id IS NOT NULL THEN n.lat ELSE o.lat END AS lat,
  CASE WHEN n.id IS NOT NULL THEN n.lon ELSE o.lon END AS lon,
  CASE WHEN n.id IS NOT NULL THEN n.availableDocks ELSE o.availableDocks END AS availableDocks,
  CASE WHEN n.id IS NOT NULL THEN n.availableBikes ELSE o.availableBikes END AS availableBikes,
  CASE WHEN n.id IS NOT NULL THEN n.totalDocks ELSE o.totalDocks END AS totalDocks,
  CASE WHEN n.id IS NOT NULL THEN n.fullFlag ELSE o.fullFlag END AS fullFlag,
  CASE WHEN n.id IS NOT NULL THEN n.emptyFlag ELSE o.emptyFlag END AS emptyFlag,
  CASE WHEN n.id IS NOT NULL THEN n.statusValue ELSE o.statusValue END AS statusValue,
  CASE WHEN n.id IS NOT NULL AND o.id IS NOT NULL THEN 'updated'
       WHEN n.id IS NOT NULL THEN 'new' ELSE 'kept' END AS state
FROM o {join} n ON o.id = n.id"""


_FEED = """parsed AS (
  SELECT file_name, body, landed_at AT TIME ZONE 'UTC' AS landed_at,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS is_object
  FROM feed_files),
checked AS (
  SELECT *,
    CASE WHEN is_object = 1 THEN json_extract_string(body, '$.executionTime') END AS et,
    CASE WHEN is_object = 1 AND json_type(body, '$.stationBeanList') = 'ARRAY'
         THEN CAST(json_array_length(body, '$.stationBeanList') AS INTEGER) END AS entries
  FROM parsed),
decoded AS (
  SELECT *,
    COALESCE(try_strptime(et, '%Y-%m-%d %I:%M:%S %p'), try_strptime(et, '%Y-%m-%d %H:%M:%S')) AS stamp
  FROM checked),
valid_files AS (
  SELECT file_name, landed_at, body, stamp, entries FROM decoded
  WHERE is_object = 1 AND et IS NOT NULL AND entries IS NOT NULL AND stamp IS NOT NULL),
entries AS (
  SELECT v.file_name, v.landed_at, v.stamp, CAST(e.key AS INTEGER) AS pos, e.value AS entry,
    TRY_CAST(json_extract_string(e.value, '$.latitude') AS DECIMAL(38, 18)) AS lat,
    TRY_CAST(json_extract_string(e.value, '$.longitude') AS DECIMAL(38, 18)) AS lon
  FROM valid_files v, json_each(v.body, '$.stationBeanList') e),
keyed AS (
  SELECT *,
    CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat >= 0 AND lon <= 0
         THEN TRY_CAST(CAST(CAST(round(lat * 1000) AS BIGINT) AS VARCHAR)
                       || CAST(CAST(round(-lon * 1000) AS BIGINT) AS VARCHAR) AS BIGINT) END AS llid,
    TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(entry, '$.availableDocks') AS INTEGER) AS availableDocks,
    TRY_CAST(json_extract_string(entry, '$.totalDocks') AS INTEGER) AS totalDocks,
    json_extract_string(entry, '$.statusValue') AS statusValue,
    TRY_CAST(json_extract_string(entry, '$.statusKey') AS INTEGER) AS statusKey,
    TRY_CAST(json_extract_string(entry, '$.availableBikes') AS INTEGER) AS availableBikes,
    COALESCE(try_strptime(json_extract_string(entry, '$.lastCommunicationTime'), '%Y-%m-%d %I:%M:%S %p'),
             try_strptime(json_extract_string(entry, '$.lastCommunicationTime'), '%Y-%m-%d %H:%M:%S'))
      AS lastCommunicationTime
  FROM entries),
stored_stamps AS (SELECT DISTINCT stamp AT TIME ZONE 'UTC' AS stamp FROM station_status)"""

_NEW_BY_NAME = """new_files AS (
  SELECT min(file_name) AS file_name, stamp FROM valid_files
  WHERE entries > 0 AND stamp NOT IN (SELECT stamp FROM stored_stamps)
  GROUP BY stamp)"""

_NEW_FACTS = """new_facts AS (
  SELECT k.llid, k.availableDocks, k.totalDocks, k.statusValue, k.statusKey, k.availableBikes,
         k.lastCommunicationTime, k.stamp
  FROM keyed k JOIN new_files n ON k.file_name = n.file_name
  WHERE k.llid IS NOT NULL)"""

_FACT_COLUMNS = (
    "llid, availableDocks, totalDocks, statusValue, statusKey, availableBikes, lastCommunicationTime, stamp"
)

# Queries -------------------------------------------------------------------------

STATUS_REPORT = f"WITH {_FACTS}, {_REPORT} SELECT * FROM report"

SNAPSHOT_COUNTS = f'WITH {_FACTS} SELECT stamp, COUNT(*) AS "rows" FROM facts GROUP BY stamp'

SYSTEM_ACTIVITY = f"WITH {_FACTS}, {_REPORT}, {_ACTIVITY} SELECT * FROM activity ORDER BY datetime"

SYSTEM_SERIES = f"WITH {_FACTS}, {_REPORT}, {_ACTIVITY}, {_SERIES} SELECT * FROM series"

SYSTEM_SERIES_EXTENT = f"""WITH {_FACTS}, {_REPORT}, {_ACTIVITY}, {_SERIES}
SELECT series_group, min(datetime) AS first, max(datetime) AS last,
       min(number) AS low, max(number) AS high,
       CASE WHEN series_group = 'docks_bikes' THEN min(number) - 250 ELSE min(number) END AS axis_low,
       max(number) AS axis_high
FROM series GROUP BY series_group"""

SYSTEM_SERIES_LAST = f"""WITH {_FACTS}, {_REPORT}, {_ACTIVITY}, {_SERIES},
last AS (SELECT name, series_group, max(datetime) AS datetime, arg_max(number, datetime) AS number
         FROM series GROUP BY name, series_group)
SELECT name, series_group, datetime, number,
       regexp_replace(name, '^([^_]*)_', '\\1 ') || ': ' || CAST(number AS VARCHAR) AS label
FROM last"""

STATION_OVERVIEW = f"WITH {_FACTS}, {_OVERVIEW} SELECT id, stationName, minDocks, maxDocks, diffDocks, status FROM overview"

RANK_BY_ACTIVITY = f"WITH {_FACTS}, {_OVERVIEW} SELECT * FROM ranked"

STATUS_COUNTS = f"""WITH {_FACTS}, {_OVERVIEW}
SELECT v.k AS status, CAST(COUNT(o.id) AS BIGINT) AS stations
FROM (VALUES (1), (2), (3)) v(k) LEFT JOIN overview o ON o.status = v.k
GROUP BY v.k"""

IDLE_STATION_COUNT = f"""WITH {_FACTS}, {_OVERVIEW}
SELECT CAST(COUNT(CASE WHEN status = 1 AND (diffDocks <= 0 OR diffDocks IS NULL) THEN 1 END) AS BIGINT) AS idle
FROM overview"""

STATIONS_BY_STATUS = f"""WITH {_FACTS}, {_OVERVIEW}
SELECT CASE status WHEN 1 THEN 'active' WHEN 2 THEN 'planned' WHEN 3 THEN 'inactive' END AS list, *
FROM ranked WHERE status IN (1, 2, 3)"""

STATION_IDLE_LIST = f"""WITH {_FACTS}, {_OVERVIEW}
SELECT id, stationName, NOT COALESCE(diffDocks > 0, false) AS idle,
       COALESCE(stationName, '') || ' (' || COALESCE(CAST(maxDocks AS VARCHAR), '') || ', '
         || COALESCE(CAST(minDocks AS VARCHAR), '') || ')' AS label
FROM overview"""

STATION_ACTIVITY = f"WITH {_FACTS}, {_STATION_ACTIVITY} SELECT * FROM station_activity ORDER BY llid, datetime"

STATION_ACTIVITY_DOWNSAMPLED = f"""WITH {_FACTS}, {_STATION_ACTIVITY}
SELECT * FROM station_activity WHERE minute(datetime) % 5 = 0 ORDER BY llid, datetime"""

STATION_ACTIVITY_SERIES = f"""WITH {_FACTS}, {_STATION_ACTIVITY}
SELECT llid, datetime, 'Available_Docks' AS name, COALESCE(Available_Docks, 0) AS number FROM station_activity
UNION ALL SELECT llid, datetime, 'Available_Bikes', COALESCE(Available_Bikes, 0) FROM station_activity
UNION ALL SELECT llid, datetime, 'Null_Docks', COALESCE(Null_Docks, 0) FROM station_activity"""

STATION_ACTIVITY_CSV = f"""WITH {_FACTS}, {_STATION_ACTIVITY}
SELECT {_SLUG} AS slug, a.llid, a.datetime, a.Available_Docks, a.Available_Bikes, a.Null_Docks
FROM station_activity a LEFT JOIN stations s ON a.llid = s.llid"""

STATION_META = f"""WITH {_FACTS}
SELECT f.llid, s.stationName,
       first(f.totalDocks ORDER BY f.stamp DESC, f.totalDocks DESC NULLS LAST) AS totalDocks
FROM facts f JOIN stations s ON f.llid = s.llid
GROUP BY f.llid, s.stationName"""

STATION_NAME = "SELECT llid, stationName FROM stations"

STATION_PATTERN = f"WITH {_FACTS}, {_PATTERN} SELECT * FROM pattern"

STATION_PATTERN_SERIES = f"""WITH {_FACTS}, {_PATTERN}
SELECT llid, datetime, 'avgDocks' AS name, COALESCE(avgDocks, 0) AS number FROM pattern
UNION ALL SELECT llid, datetime, 'avgBikes', COALESCE(avgBikes, 0) FROM pattern
UNION ALL SELECT llid, datetime, 'avgNullDocks', COALESCE(avgNullDocks, 0) FROM pattern"""

_STATION_POINTS = f"""{_STATION_ACTIVITY}, {_PATTERN},
points AS (
  SELECT llid, 'activity' AS chart, name, datetime AS time, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS text,
         CAST(number AS DOUBLE) AS number
  FROM (
    SELECT llid, datetime, 'Available_Docks' AS name, COALESCE(Available_Docks, 0) AS number FROM station_activity
    UNION ALL SELECT llid, datetime, 'Available_Bikes', COALESCE(Available_Bikes, 0) FROM station_activity
    UNION ALL SELECT llid, datetime, 'Null_Docks', COALESCE(Null_Docks, 0) FROM station_activity)
  UNION ALL
  SELECT llid, 'pattern', name, strptime(datetime, '%Y-%m-%d %H:%M'), datetime, CAST(number AS DOUBLE)
  FROM (
    SELECT llid, datetime, 'avgDocks' AS name, COALESCE(avgDocks, 0) AS number FROM pattern
    UNION ALL SELECT llid, datetime, 'avgBikes', COALESCE(avgBikes, 0) FROM pattern
    UNION ALL SELECT llid, datetime, 'avgNullDocks', COALESCE(avgNullDocks, 0) FROM pattern))"""

STATION_SERIES_EXTENT = f"""WITH {_FACTS}, {_STATION_POINTS}
SELECT llid, chart, min(time) AS first, max(time) AS last, min(number) AS low, max(number) AS high,
       CAST(0 AS DOUBLE) AS axis_low, max(number) AS axis_high
FROM points GROUP BY llid, chart"""

STATION_SERIES_LAST = f"""WITH {_FACTS}, {_STATION_POINTS},
last AS (
  SELECT llid, chart, name, arg_max(text, struct_pack(t := time, n := number)) AS datetime,
         max(struct_pack(t := time, n := number)).n AS number
  FROM points GROUP BY llid, chart, name)
SELECT llid, chart, name, datetime, number,
       regexp_replace(name, '^([^_]*)_', '\\1 ') || ': '
         || CASE WHEN number = floor(number) THEN CAST(CAST(number AS BIGINT) AS VARCHAR)
                 ELSE rtrim(rtrim(printf('%.10f', number), '0'), '.') END AS label
FROM last"""

VALID_TRIPS = f"WITH {_TRIPS} SELECT * FROM valid"

TRIPS_IN_RANGE = f"""WITH {_TRIPS}
SELECT t.* FROM t, tclock WHERE starttime > now - INTERVAL 336 HOUR AND starttime < now"""

HOURLY_DEPARTURES = f"WITH {_TRIPS} SELECT * FROM departures"

HOURLY_ARRIVALS = f"WITH {_TRIPS} SELECT * FROM arrivals"

STATION_TRIPS = f"WITH {_TRIPS} SELECT * FROM both_sides ORDER BY llid, datetime"

STATION_TRIPS_FULL = f"""WITH {_TRIPS}
SELECT COALESCE(d.llid, a.llid) AS llid, COALESCE(d.datetime, a.datetime) AS datetime,
       COALESCE(d.starts, 0) AS starts, COALESCE(a.ends, 0) AS ends
FROM departures d FULL OUTER JOIN arrivals a ON d.llid = a.llid AND d.datetime = a.datetime"""

STATION_TRIPS_CSV = f"""WITH {_TRIPS}
SELECT {_SLUG} AS slug, b.llid, b.datetime, b.starts, b.ends
FROM both_sides b LEFT JOIN stations s ON b.llid = s.llid"""

STATION_LOCATIONS = f"WITH {_FACTS}, {_BOARD} SELECT * FROM board"

BOARD_FULLNESS = f"WITH {_FACTS}, {_BOARD} SELECT * FROM fullness"

MAP_LAYER = f"""WITH {_FACTS}, {_BOARD},
styled AS (
  SELECT *, CASE WHEN bin IS NOT NULL THEN
      ['#bcbddc', '#9e9ac8', '#807dba', '#6a51a3', '#54278f', '#3f007d', '#2c0057'][bin + 1] END AS colour
  FROM fullness)
SELECT id, stationName, statusValue, bin,
  CASE WHEN fullFlag = 1 THEN '#023858' WHEN emptyFlag = 1 THEN '#FF0000'
       WHEN statusValue = 'Planned' THEN '#0033dd' ELSE colour END AS outline,
  CASE WHEN statusValue = 'Not In Service' THEN '#ff0000' WHEN statusValue = 'Planned' THEN 'transparent'
       ELSE colour END AS fill,
  CASE WHEN statusValue = 'Planned' THEN 75.0 ELSE totalDocks * CAST(4.05 AS DOUBLE) END AS radius,
  CAST(CASE WHEN statusValue = 'Planned' THEN 2.25 WHEN fullFlag = 1 OR emptyFlag = 1 THEN 1.0 ELSE 0.88 END
    AS DOUBLE) AS weight,
  list_filter([
    CASE WHEN statusValue = 'Not In Service' THEN 'Station out of service'
         WHEN statusValue = 'Planned' THEN 'Planned station' END,
    CASE WHEN fullFlag = 1 THEN 'Station is full' END,
    CASE WHEN emptyFlag = 1 THEN 'Station is empty' END], lambda x: x IS NOT NULL) AS notes
FROM styled"""

REFRESH_BOARD = _refresh(False)

REFRESH_BOARD_WITH_NEW = _refresh(True)

DECODE_FEED = f"WITH {_FEED} SELECT file_name, stamp, entries FROM valid_files"

FEED_ENTRIES = f"""WITH {_FEED}
SELECT file_name, pos, stamp, llid, id, availableDocks, totalDocks, statusValue, statusKey,
       availableBikes, lastCommunicationTime
FROM keyed"""

NEW_SNAPSHOTS = f"WITH {_FEED}, {_NEW_BY_NAME} SELECT file_name, stamp FROM new_files"

INGEST_FEED = f"WITH {_FEED}, {_NEW_BY_NAME}, {_NEW_FACTS} SELECT {_FACT_COLUMNS} FROM new_facts"

REGISTER_STATIONS = f"""WITH {_FEED}, {_NEW_BY_NAME},
sightings AS (
  SELECT k.*, json_extract_string(k.entry, '$.altitude') AS altitude_text
  FROM keyed k JOIN new_files n ON k.file_name = n.file_name
  WHERE k.llid IS NOT NULL AND k.llid NOT IN (SELECT llid FROM stations)),
first_seen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY llid ORDER BY stamp, pos) AS n FROM sightings)
  WHERE n = 1)
SELECT llid, id,
  json_extract_string(entry, '$.stationName') AS stationName,
  CAST(lat AS DOUBLE) AS latitude, CAST(lon AS DOUBLE) AS longitude,
  json_extract_string(entry, '$.stAddress1') AS stAddress1,
  json_extract_string(entry, '$.stAddress2') AS stAddress2,
  json_extract_string(entry, '$.city') AS city,
  json_extract_string(entry, '$.postalCode') AS postalCode,
  json_extract_string(entry, '$.location') AS location,
  CASE WHEN altitude_text IS NULL OR trim(altitude_text) = '' THEN 0
       WHEN TRY_CAST(trim(altitude_text) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(altitude_text) AS DECIMAL(38, 10)))
       THEN TRY_CAST(TRY_CAST(trim(altitude_text) AS DECIMAL(38, 10)) AS INTEGER) END AS altitude,
  json_extract_string(entry, '$.landMark') AS landMark,
  CAST(NULL AS INTEGER) AS communityboard, CAST(NULL AS INTEGER) AS council,
  stamp AS inserted
FROM first_seen"""

LOAD_STORE = f"""WITH {_FACTS}
SELECT f.*, CAST(NULL AS INTEGER) AS station_id, CAST(stamp AS DATE) AS stamp_date FROM facts f"""

COMPACT_STORE = LOAD_STORE

QUARANTINE_FEED = f"""WITH {_FEED}
SELECT file_name, CAST(NULL AS INTEGER) AS pos,
  CASE WHEN is_object = 0 THEN 'bad_json' WHEN et IS NULL THEN 'no_stamp'
       WHEN entries IS NULL THEN 'no_list' ELSE 'bad_stamp' END AS reason,
  body AS payload
FROM decoded
WHERE NOT (is_object = 1 AND et IS NOT NULL AND entries IS NOT NULL AND stamp IS NOT NULL)
UNION ALL
SELECT file_name, pos, 'unkeyable' AS reason, CAST(entry AS VARCHAR) AS payload
FROM keyed WHERE llid IS NULL"""

TRIP_MATRIX = f"""WITH {_TRIPS},
pairs AS (
  SELECT startid, endid, COUNT(*) AS trips,
         MEDIAN(CASE WHEN endtime >= starttime THEN CAST(epoch_us(endtime) - epoch_us(starttime) AS DOUBLE) END) / 6e7 AS median_minutes
  FROM valid WHERE endid IS NOT NULL GROUP BY startid, endid)
SELECT startid, endid, a.stationName AS startName, b.stationName AS endName, trips,
       CAST(trips AS DOUBLE) / SUM(trips) OVER (PARTITION BY startid) AS share, median_minutes
FROM pairs LEFT JOIN stations a ON a.llid = startid LEFT JOIN stations b ON b.llid = endid"""

STATION_OUTAGES = f"""WITH {_FACTS},
kinds AS (
  SELECT llid, stamp, 'empty' AS kind, COALESCE(statusKey = 1 AND availableBikes = 0, FALSE) AS shown FROM facts
  UNION ALL SELECT llid, stamp, 'full', COALESCE(statusKey = 1 AND availableDocks = 0, FALSE) FROM facts
  UNION ALL SELECT llid, stamp, 'out', COALESCE(statusKey = 3, FALSE) FROM facts),
states AS (SELECT llid, kind, stamp, MIN(shown) AS holds FROM kinds WHERE llid IS NOT NULL GROUP BY llid, kind, stamp),
starts AS (
  SELECT llid, kind, stamp AS started FROM (
    SELECT *, LAG(holds, 1, FALSE) OVER (PARTITION BY llid, kind ORDER BY stamp) AS held FROM states)
  WHERE holds AND NOT held),
spells AS (
  SELECT s.*, (SELECT MIN(stamp) FROM states e
               WHERE e.llid = s.llid AND e.kind = s.kind AND e.stamp > s.started AND NOT e.holds) AS ended
  FROM starts s)
SELECT p.llid, n.stationName, p.kind, p.started, p.ended,
       (SELECT COUNT(*) FROM states e WHERE e.llid = p.llid AND e.kind = p.kind
          AND e.stamp >= p.started AND (p.ended IS NULL OR e.stamp < p.ended)) AS snapshots,
       (epoch_us(p.ended) - epoch_us(p.started)) / 6e7 AS minutes
FROM spells p LEFT JOIN stations n ON n.llid = p.llid"""

WALK_TO_NEXT = f"""WITH {_FACTS},
needs AS (
  SELECT llid, stamp, 'bike' AS need, availableBikes AS count FROM facts WHERE statusKey = 1
  UNION ALL SELECT llid, stamp, 'dock', availableDocks FROM facts WHERE statusKey = 1),
states AS (
  SELECT llid, stamp, need, MIN(COALESCE(count = 0, FALSE)) AS lacks, COALESCE(MAX(count) > 0, FALSE) AS offers
  FROM needs WHERE llid IN (SELECT llid FROM stations) GROUP BY llid, stamp, need),
walks AS (
  SELECT a.llid, a.need, a.stamp,
         MIN(2 * 6371000 * asin(sqrt(pow(sin(radians(t.latitude - f.latitude) / 2), 2)
           + cos(radians(f.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - f.longitude) / 2), 2)))) AS metres
  FROM states a JOIN stations f ON f.llid = a.llid
  LEFT JOIN states b ON b.stamp = a.stamp AND b.need = a.need AND b.offers
  LEFT JOIN stations t ON t.llid = b.llid
  WHERE a.lacks GROUP BY a.llid, a.need, a.stamp)
SELECT llid, need, COUNT(*) AS snapshots, COUNT(*) - COUNT(metres) AS stranded, AVG(metres) AS avg_metres, MAX(metres) AS max_metres
FROM walks GROUP BY llid, need"""

BIKES_MOVED = f"""WITH {_FACTS},
readings AS (
  SELECT llid, stamp, MIN(availableBikes) AS bikes FROM facts WHERE statusKey = 1 AND llid IS NOT NULL
  GROUP BY llid, stamp HAVING COUNT(DISTINCT availableBikes) = 1),
pairs AS (
  SELECT * FROM (
    SELECT llid, stamp, bikes - LAG(bikes) OVER w AS change, LAG(stamp) OVER w AS earlier
    FROM readings WINDOW w AS (PARTITION BY llid ORDER BY stamp))
  WHERE earlier IS NOT NULL),
rides AS (SELECT * FROM trips WHERE rtrim(usertype) <> ''),
started AS (
  SELECT p.llid, p.stamp, COUNT(*) AS n FROM pairs p JOIN rides t
  ON t.startid = p.llid AND t.starttime AT TIME ZONE 'UTC' > p.earlier AND t.starttime AT TIME ZONE 'UTC' <= p.stamp GROUP BY ALL),
ended AS (
  SELECT p.llid, p.stamp, COUNT(*) AS n FROM pairs p JOIN rides t
  ON t.endid = p.llid AND t.endtime AT TIME ZONE 'UTC' > p.earlier AND t.endtime AT TIME ZONE 'UTC' <= p.stamp GROUP BY ALL),
told AS (
  SELECT p.llid, p.stamp, change, COALESCE(s.n, 0) AS starts, COALESCE(e.n, 0) AS ends, change + COALESCE(s.n, 0) - COALESCE(e.n, 0) AS moved
  FROM pairs p LEFT JOIN started s ON s.llid = p.llid AND s.stamp = p.stamp LEFT JOIN ended e ON e.llid = p.llid AND e.stamp = p.stamp)
SELECT llid, CAST(stamp AS DATE) AS date, CAST(SUM(change) AS BIGINT) AS change, CAST(SUM(starts) AS BIGINT) AS starts,
       CAST(SUM(ends) AS BIGINT) AS ends, CAST(SUM(greatest(moved, 0)) AS BIGINT) AS added, CAST(SUM(greatest(-moved, 0)) AS BIGINT) AS removed
FROM told GROUP BY ALL"""

REPAIR_STORE = f"""WITH {_FACTS}, {_FEED},
sources AS (SELECT stamp, MIN(file_name) AS file_name FROM keyed WHERE llid IS NOT NULL GROUP BY stamp),
wanted AS (SELECT k.* FROM keyed k JOIN sources USING (stamp, file_name) WHERE k.llid IS NOT NULL),
stored_counts AS (SELECT stamp, llid, COUNT(*) AS n FROM facts WHERE llid IS NOT NULL GROUP BY ALL),
wanted_counts AS (SELECT stamp, llid, COUNT(*) AS n FROM wanted GROUP BY ALL),
damaged AS (
  SELECT DISTINCT stamp FROM stored_counts s FULL JOIN wanted_counts w USING (stamp, llid)
  WHERE s.n IS DISTINCT FROM w.n AND stamp IN (SELECT stamp FROM sources) AND stamp IN (SELECT stamp FROM facts))
SELECT {_FACT_COLUMNS}, station_id FROM (
  SELECT f.*, CAST(NULL AS INTEGER) AS station_id FROM facts f WHERE stamp NOT IN (SELECT stamp FROM damaged)
  UNION ALL SELECT {_FACT_COLUMNS}, NULL FROM wanted WHERE stamp IN (SELECT stamp FROM damaged))"""
