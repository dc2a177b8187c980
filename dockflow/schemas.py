"""Declared schemas of the stored tables and of one feed entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATION_STATUS = T.StructType(
    [
        T.StructField("llid", T.LongType()),
        T.StructField("availableDocks", T.IntegerType()),
        T.StructField("totalDocks", T.IntegerType()),
        T.StructField("statusValue", T.StringType()),
        T.StructField("statusKey", T.IntegerType()),
        T.StructField("availableBikes", T.IntegerType()),
        T.StructField("lastCommunicationTime", T.TimestampType()),
        T.StructField("stamp", T.TimestampType()),
        T.StructField("station_id", T.IntegerType()),
    ]
)

FACT_COLUMNS = [
    "llid",
    "availableDocks",
    "totalDocks",
    "statusValue",
    "statusKey",
    "availableBikes",
    "lastCommunicationTime",
    "stamp",
]

STATIONS = T.StructType(
    [
        T.StructField("llid", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("stationName", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stAddress1", T.StringType()),
        T.StructField("stAddress2", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postalCode", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("landMark", T.StringType()),
        T.StructField("communityboard", T.IntegerType()),
        T.StructField("council", T.IntegerType()),
        T.StructField("inserted", T.TimestampType()),
    ]
)

STATUS_REPORT = T.StructType(
    [
        T.StructField("stamp", T.TimestampType()),
        T.StructField("geo_id", T.LongType()),
        T.StructField("availBikes", T.LongType()),
        T.StructField("availDocks", T.LongType()),
        T.StructField("nullDocks", T.LongType()),
        T.StructField("totalDocks", T.LongType()),
        T.StructField("fullStations", T.LongType()),
        T.StructField("emptyStations", T.LongType()),
        T.StructField("plannedStations", T.LongType()),
        T.StructField("inactiveStations", T.LongType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("startid", T.LongType()),
        T.StructField("endid", T.LongType()),
        T.StructField("starttime", T.TimestampType()),
        T.StructField("endtime", T.TimestampType()),
        T.StructField("usertype", T.StringType()),
    ]
)

FEED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Declared but never read or written by the dashboards; kept so a store
# migrated from the original database keeps its full set of tables.
BIKESHARE_POINTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_avatar_url", T.StringType()),
        T.StructField("user_profile_url", T.StringType()),
        T.StructField("user_zip", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("work_here", T.BooleanType()),
        T.StructField("posted_date", T.TimestampType()),
        T.StructField("hide", T.BooleanType()),
        T.StructField("phase", T.IntegerType()),
    ]
)

NEIGHBORHOOD_MAP = T.StructType(
    [
        T.StructField("flickr_neighborhood", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
    ]
)

TABLES = {
    "station_status": STATION_STATUS,
    "stations": STATIONS,
    "status_report": STATUS_REPORT,
    "trips": TRIPS,
    "feed_files": FEED_FILES,
    "bikeshare_points": BIKESHARE_POINTS,
    "neighborhood_map": NEIGHBORHOOD_MAP,
}

# One station entry of a feed document. Coordinates are parsed straight
# from the JSON text as decimals, so keys round the number as written and
# never a binary double. Every other leaf is kept as text and cast later:
# feeds send "" for missing numbers and sometimes quote them.
_ENTRY_TEXT_FIELDS = [
    "id",
    "stationName",
    "availableDocks",
    "totalDocks",
    "statusValue",
    "statusKey",
    "availableBikes",
    "stAddress1",
    "stAddress2",
    "city",
    "postalCode",
    "location",
    "altitude",
    "testStation",
    "lastCommunicationTime",
    "landMark",
]
COORDINATE = T.DecimalType(38, 18)
FEED_ENTRY = T.StructType(
    [T.StructField(name, T.StringType()) for name in [*_ENTRY_TEXT_FIELDS, "latitude", "longitude"]]
)

# Envelope of a feed document: the stamp and each station entry as text. A
# list that is absent, null or not an array parses as null; entries are parsed
# one by one, so one that is not an object costs no other.
FEED_ENVELOPE = T.StructType(
    [
        T.StructField("executionTime", T.StringType()),
        T.StructField("stationBeanList", T.ArrayType(T.StringType())),
    ]
)

# The station list as raw JSON text per entry, for quarantine payloads.
FEED_ENTRY_TEXTS = T.StructType([T.StructField("stationBeanList", T.ArrayType(T.StringType()))])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` projected onto ``schema``: columns in order, cast, absent ones null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
