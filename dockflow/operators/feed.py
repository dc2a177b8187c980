"""Decoding landed feed documents into keyed, typed station entries.

A feed document is one JSON object ``{"executionTime": ..., "stationBeanList":
[...]}`` listing every station. Input frames have ``file_name``, ``body`` and
``landed_at``; whether they came from a landing folder or a table does not
matter.

All parsing uses Spark's JSON functions, so it runs in the JVM per file and
entry; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import parse_feed_time, station_key, to_int
from dockflow.schemas import COORDINATE, FACT_COLUMNS, FEED_ENTRY, FEED_ENTRY_TEXTS, FEED_ENVELOPE

# Quarantine reasons, in the order they are tested.
BAD_JSON = "bad_json"
NO_STAMP = "no_stamp"
NO_LIST = "no_list"
BAD_STAMP = "bad_stamp"
UNKEYABLE = "unkeyable"

# With a mode given, the optimizer doesn't split one parse into one for each field.
PARSE_WHOLE = {"mode": "PERMISSIVE"}


def _as_columns(df: DataFrame, parsed: Column) -> DataFrame:
    """Add the fields of a struct as columns, computed once.

    The optimizer copies an expression to wherever its column is used, but
    never through a generator.
    """
    return df.select("*", F.inline_outer(F.array(parsed)))


def _read_envelope(raw: DataFrame) -> DataFrame:
    """Add ``reason``, ``stamp``, ``entries`` and the entries as text, ``stationBeanList``, to each landed file."""
    whole = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    is_object = F.when(whole, F.json_object_keys(F.col("body"))).isNotNull()
    opened = _as_columns(_as_columns(raw, F.from_json(F.col("body"), FEED_ENVELOPE, PARSE_WHOLE)), F.struct(is_object.alias("is_object")))
    stamp = parse_feed_time(F.col("executionTime"))
    reason = (
        F.when(~F.col("is_object"), BAD_JSON)
        .when(F.col("executionTime").isNull(), NO_STAMP)
        .when(F.col("stationBeanList").isNull(), NO_LIST)
        .when(stamp.isNull(), BAD_STAMP)
    )
    checked = opened.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        *raw.columns,
        "reason",
        F.when(valid, stamp).alias("stamp"),
        F.when(valid, F.size("stationBeanList")).cast("int").alias("entries"),
        F.when(valid, F.col("stationBeanList")).alias("stationBeanList"),
    )


def parse_feed(raw: DataFrame) -> DataFrame:
    """Add validation results to each landed file.

    Adds ``stamp`` (the snapshot's wall-time stamp), ``entries`` (length of
    the station list), ``station_list`` (the entries, parsed) and ``reason``
    (why the file is rejected; null when valid). A file is valid when its
    body is a JSON object whose executionTime reads in one of the accepted
    formats and whose stationBeanList is an array. An entry of the list that
    is not an object stays in it as null. Cut-off documents and text after
    the object are caught by reading the body as the one item of an array.
    """
    entries = F.transform("stationBeanList", lambda e: F.from_json(e, FEED_ENTRY, PARSE_WHOLE))
    return _as_columns(_read_envelope(raw), F.struct(entries.alias("station_list"))).drop("stationBeanList")


def decode_feed(raw: DataFrame) -> DataFrame:
    """Valid files with their snapshot stamp and number of entries."""
    return _read_envelope(raw).where(F.col("reason").isNull()).select("file_name", "stamp", "entries")


def _entry_fields(e: Column) -> list[Column]:
    latitude, longitude = (e.getField(name).try_cast(COORDINATE) for name in ("latitude", "longitude"))
    return [
        latitude.alias("latitude_decimal"),
        longitude.alias("longitude_decimal"),
        station_key(latitude, longitude).alias("llid"),
        e.getField("id").try_cast("long").alias("id"),
        to_int(e.getField("availableDocks")).alias("availableDocks"),
        to_int(e.getField("totalDocks")).alias("totalDocks"),
        e.getField("statusValue").alias("statusValue"),
        to_int(e.getField("statusKey")).alias("statusKey"),
        to_int(e.getField("availableBikes")).alias("availableBikes"),
        parse_feed_time(e.getField("lastCommunicationTime")).alias("lastCommunicationTime"),
        e.getField("stationName").alias("stationName"),
        e.getField("stAddress1").alias("stAddress1"),
        e.getField("stAddress2").alias("stAddress2"),
        e.getField("city").alias("city"),
        e.getField("postalCode").alias("postalCode"),
        e.getField("location").alias("location"),
        e.getField("altitude").alias("altitude_text"),
        e.getField("landMark").alias("landMark"),
    ]


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One keyed, typed row per station entry of every valid file.

    ``pos`` is the 0-based list position; ``llid`` is null for entries that
    cannot be keyed. Keeps the file's ``file_name``, ``stamp`` and
    ``landed_at`` and all entry fields needed for facts and station rows.
    """
    valid = parsed.where(F.col("reason").isNull())
    exploded = valid.select(
        "file_name", "stamp", "landed_at", F.posexplode(F.col("station_list")).alias("pos", "e")
    )
    return exploded.select(
        "file_name", "stamp", "landed_at", F.col("pos").cast("int").alias("pos"), *_entry_fields(F.col("e"))
    )


def feed_entries(raw: DataFrame) -> DataFrame:
    """Every entry of every valid file, new or not, keyed and typed."""
    return explode_entries(parse_feed(raw)).select(
        "file_name",
        "pos",
        "stamp",
        "llid",
        "id",
        "availableDocks",
        "totalDocks",
        "statusValue",
        "statusKey",
        "availableBikes",
        "lastCommunicationTime",
    )


def entry_facts(entries: DataFrame) -> DataFrame:
    """The stored fact columns of keyable entries."""
    return entries.where(F.col("llid").isNotNull()).select(*FACT_COLUMNS)


def _unkeyable(e: Column) -> Column:
    return station_key(*(e.getField(name).try_cast(COORDINATE) for name in ("latitude", "longitude"))).isNull()


def has_unkeyable_entry(station_list: Column) -> Column:
    """True when some entry of a parsed station list cannot be keyed."""
    return F.exists(station_list, lambda e: e.isNull() | _unkeyable(e))


def quarantine_feed(parsed: DataFrame) -> DataFrame:
    """Rejected files and unkeyable entries, with a reason and the payload.

    File rows carry the whole body and a null ``pos``; entry rows carry the
    entry's JSON object and its list position. ``landed_at`` is the file's.
    Only files holding an unkeyable entry have their list read again as
    text, for the payloads.
    """
    files = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", F.lit(None).cast("int").alias("pos"), "reason", F.col("body").alias("payload"), "landed_at"
    )
    flagged = parsed.where(F.col("reason").isNull() & has_unkeyable_entry(F.col("station_list")))
    zipped = F.arrays_zip(
        F.col("station_list").alias("e"),
        F.from_json(F.col("body"), FEED_ENTRY_TEXTS, PARSE_WHOLE).getField("stationBeanList").alias("text"),
    )
    entries = flagged.select("file_name", "landed_at", F.posexplode(zipped).alias("pos", "z"))
    unkeyable = entries.where(F.col("z.e").isNull() | _unkeyable(F.col("z.e"))).select(
        "file_name", F.col("pos").cast("int").alias("pos"), F.lit(UNKEYABLE).alias("reason"),
        F.col("z.text").alias("payload"), "landed_at",
    )
    return files.unionByName(unkeyable)


def first_file_per_stamp(parsed: DataFrame, by_arrival: bool = False) -> DataFrame:
    """The one file that stands for each snapshot stamp.

    Only valid files with a non-empty list take part. The first by file name
    wins (``by_arrival``: the earliest landed, then the smaller name). One
    partial aggregate per stamp, so repeated copies collapse before the
    shuffle.
    """
    candidates = parsed.where(F.col("reason").isNull() & (F.col("entries") > 0))
    order = F.struct("landed_at", "file_name") if by_arrival else F.struct("file_name")
    first = candidates.groupBy("stamp").agg(
        F.min_by(F.struct("file_name", "landed_at"), order).alias("f")
    )
    return first.select(F.col("f.file_name").alias("file_name"), "stamp", F.col("f.landed_at").alias("landed_at"))


def new_snapshots(parsed: DataFrame, stored_stamps: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Files whose snapshot is not stored yet, one per stamp.

    A stamp already present in ``stored_stamps`` drops the whole snapshot,
    whatever its contents.
    """
    first = first_file_per_stamp(parsed, by_arrival)
    stored = stored_stamps.select("stamp").distinct()
    return first.join(stored, "stamp", "left_anti").select("file_name", "stamp", "landed_at")


def station_rows(entries: DataFrame) -> DataFrame:
    """Station-table rows from keyed entries (all text fields as given)."""
    altitude_text = F.col("altitude_text")
    altitude_number = F.trim(altitude_text).try_cast("decimal(38,10)")
    altitude = (
        F.when(altitude_text.isNull() | (F.trim(altitude_text) == ""), F.lit(0))
        .when(altitude_number == F.floor(altitude_number), altitude_number.try_cast("int"))
    )
    return entries.select(
        "llid",
        "id",
        "stationName",
        F.col("latitude_decimal").cast("double").alias("latitude"),
        F.col("longitude_decimal").cast("double").alias("longitude"),
        "stAddress1",
        "stAddress2",
        "city",
        "postalCode",
        "location",
        altitude.cast("int").alias("altitude"),
        "landMark",
        F.lit(None).cast("int").alias("communityboard"),
        F.lit(None).cast("int").alias("council"),
        F.col("stamp").alias("inserted"),
        "pos",
    )


def register_stations(entries: DataFrame, stations: DataFrame) -> DataFrame:
    """Station rows for keys first seen in ``entries`` and absent from ``stations``.

    Each new key takes its first sighting: earliest stamp, then lowest list
    position. Existing rows never change; a station sharing a registered
    cell is not added, one that moved cell is added under its new key.
    """
    rows = station_rows(entries.where(F.col("llid").isNotNull()))
    value_cols = [c for c in rows.columns if c not in ("llid", "pos")]
    first = rows.groupBy("llid").agg(
        F.min_by(F.struct(*value_cols), F.struct("inserted", "pos")).alias("s")
    )
    known = stations.select("llid")
    new = first.join(known, "llid", "left_anti")
    return new.select("llid", *[F.col(f"s.{c}").alias(c) for c in value_cols])
