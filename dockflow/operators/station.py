"""The station page: activity series, header, name lookup, weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.functions import date_lit, null_docks, round_mean_2
from dockflow.operators.windows import TimeRange, for_stations, range_window, to_wall_time, trailing_days

ACTIVITY_METRICS = ["Available_Docks", "Available_Bikes", "Null_Docks"]
PATTERN_METRICS = ["avgDocks", "avgBikes", "avgNullDocks"]


def station_activity(status: DataFrame, rng: TimeRange, llids=None) -> DataFrame:
    """Raw availability of stations at each stored snapshot in ``rng``.

    Every status counts; repeated facts and stations sharing a cell give
    several rows at one time. The global sort range-partitions on
    ``(llid, datetime)``, so even a station holding most rows is split
    across tasks by time.
    """
    facts = for_stations(range_window(status, rng).where(F.col("llid").isNotNull()), llids)
    docks, bikes, total = F.col("availableDocks"), F.col("availableBikes"), F.col("totalDocks")
    return facts.select(
        "llid",
        F.col("stamp").alias("datetime"),
        docks.alias("Available_Docks"),
        bikes.alias("Available_Bikes"),
        null_docks(total, docks, bikes).cast("int").alias("Null_Docks"),
    ).orderBy("llid", "datetime")


def latest_capacity(status: DataFrame, llids=None) -> DataFrame:
    """Capacity of each station with facts, and the stamp of the latest fact, which tells it.

    Facts sharing that stamp give the greatest capacity (a null loses to any value).
    """
    facts = for_stations(status.where(F.col("llid").isNotNull()), llids)
    # Two hash aggregates: taking the greatest pair at once would sort every fact.
    newest = facts.groupBy("llid").agg(F.max("stamp").alias("stamp"))
    # A merge join holds one slice of the facts at a time; small files could make Spark broadcast all of them.
    return facts.join(newest.hint("merge"), ["llid", "stamp"]).groupBy("llid", "stamp").agg(F.max("totalDocks").alias("totalDocks"))


def station_meta(status: DataFrame, stations: DataFrame, llids=None) -> DataFrame:
    """Registered name and current capacity of stations with facts.

    ``status`` holds the facts, or what ``latest_capacity`` made of them.
    """
    names = stations.select("llid", "stationName")
    return latest_capacity(status, llids).join(names, "llid", "inner").select(
        "llid", "stationName", F.col("totalDocks").cast("int").alias("totalDocks")
    )


def station_name(spark: SparkSession, stations: DataFrame, llids) -> DataFrame:
    """Registered name of each distinct requested llid; null if unknown.

    ``llids`` is a list of keys or a DataFrame with an ``llid`` column.
    """
    if isinstance(llids, DataFrame):
        wanted = llids.select(F.col("llid").cast("long")).where(F.col("llid").isNotNull()).distinct()
    else:
        keys = sorted({int(k) for k in llids if k is not None})
        schema = T.StructType([T.StructField("llid", T.LongType())])
        wanted = spark.createDataFrame([(k,) for k in keys], schema)
    names = stations.select("llid", "stationName")
    return wanted.join(names, "llid", "left").select("llid", "stationName")


def with_station_name(df: DataFrame, stations: DataFrame, col: str = "llid") -> DataFrame:
    """``df`` with the registered ``stationName`` of its ``col``; null if unknown."""
    names = stations.select(F.col("llid").alias("__llid"), "stationName")
    return df.join(names, F.col(col) == F.col("__llid"), "left").drop("__llid")


def latest_sunday(now) -> dt.date:
    """The latest Sunday on or before ``now``'s date."""
    day = to_wall_time(now).date()
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def station_pattern(status: DataFrame, now, llids=None, days: int = 28) -> DataFrame:
    """Typical week: mean docks, bikes and null docks per weekday half hour.

    Slots are weekday (Monday 0), hour and minute 0 or 30 over the facts of
    the last ``days`` days. The ``datetime`` label is the latest Sunday
    minus the weekday, which mirrors the week (Monday's data carries
    Sunday's date, Tuesday's Saturday's); true weekday, hour and minute
    columns sit beside it. Means are rounded half away from zero from the exact mean.
    """
    facts = for_stations(trailing_days(status, now, days).where(F.col("llid").isNotNull()), llids)
    docks, bikes, total = F.col("availableDocks"), F.col("availableBikes"), F.col("totalDocks")
    slotted = facts.select(
        "llid",
        F.weekday("stamp").alias("weekday"),
        F.hour("stamp").alias("hour"),
        F.when(F.minute("stamp") < 30, 0).otherwise(30).alias("minute"),
        docks.alias("d"),
        bikes.alias("b"),
        (total - bikes - docks).alias("n"),
    )
    agg = slotted.groupBy("llid", "weekday", "hour", "minute").agg(
        F.sum("d").alias("sd"), F.count("d").alias("cd"),
        F.sum("b").alias("sb"), F.count("b").alias("cb"),
        F.sum("n").alias("sn"), F.count("n").alias("cn"),
    )
    sunday = date_lit(latest_sunday(now))
    label = F.concat(
        F.date_format(F.date_sub(sunday, F.col("weekday")), "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad(F.col("hour").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.col("minute").cast("string"), 2, "0"),
    )
    return agg.select(
        "llid",
        label.alias("datetime"),
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        F.col("minute").cast("int").alias("minute"),
        round_mean_2(F.col("sd"), F.col("cd")).alias("avgDocks"),
        round_mean_2(F.col("sb"), F.col("cb")).alias("avgBikes"),
        round_mean_2(F.col("sn"), F.col("cn")).alias("avgNullDocks"),
    )
