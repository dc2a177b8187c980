"""Bikes that staff brought to and took from stations, as far as rides don't explain the change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.trips import valid_trips


def station_readings(status: DataFrame) -> DataFrame:
    """Snapshots (llid, stamp, bikes) at which a station in service shows one number of bikes."""
    shown = status.where("statusKey = 1 and llid is not null and availableBikes is not null")
    counts = shown.groupBy("llid", "stamp").agg(F.min("availableBikes").alias("bikes"), F.max("availableBikes").alias("most"))
    return counts.where("bikes = most").drop("most")


def next_readings(rides: DataFrame, readings: DataFrame) -> DataFrame:
    """Add to each of ``rides`` (llid, at, ...) the station's first reading at or after it, as ``stamp``.

    Rides and readings are put in one order, day by day, so that a busy
    station's rides are spread over its days. Rides after a day's last
    reading take the first one of a later day.
    """
    both = rides.withColumn("reading", F.lit(None).cast("timestamp")).unionByName(readings.select("llid", F.col("stamp").alias("at"), F.col("stamp").alias("reading")), allowMissingColumns=True)
    both = both.withColumn("day", F.to_date("at"))
    latest_first = Window.partitionBy("llid", "day").orderBy(F.col("at").desc(), F.col("reading").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("same_day", F.last("reading", ignorenulls=True).over(latest_first)).where("reading is null").drop("reading")

    days = both.groupBy("llid", "day").agg(F.min("reading").alias("first_reading"))
    later_days = Window.partitionBy("llid").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    onward = days.select("llid", "day", F.last("first_reading", ignorenulls=True).over(later_days).alias("later_day"))
    return placed.join(onward, ["llid", "day"]).withColumn("stamp", F.coalesce("same_day", "later_day")).drop("day", "same_day", "later_day")


def bikes_moved(status: DataFrame, trips: DataFrame) -> DataFrame:
    """Per station and date: change of docked bikes, rides started and ended, and bikes added and removed by staff.

    Between two successive readings of a station, what the change and the
    rides leave over was moved. Each stretch counts for the date it ends on.
    Only valid trips count, repeated ones each; repeated facts change nothing.
    """
    readings = station_readings(status).checkpoint()
    earlier = Window.partitionBy("llid").orderBy("stamp")
    stretches = readings.withColumn("change", F.col("bikes") - F.lag("bikes").over(earlier)).where("change is not null")

    rides = valid_trips(trips)
    ends = lambda key, time, starts: rides.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(key).alias("llid"), F.col(time).alias("at")).agg(F.count("*").alias("rides")).withColumn("starts", F.lit(starts))
    placed = next_readings(ends("startid", "starttime", True).unionByName(ends("endid", "endtime", False)), readings)
    counted = placed.groupBy("llid", "stamp").agg(*(F.sum(F.when(F.col("starts") == side, F.col("rides")).otherwise(0)).alias(name) for name, side in {"starts": True, "ends": False}.items()))

    told = stretches.join(counted, ["llid", "stamp"], "left").fillna(0, ["starts", "ends"])
    moved = F.col("change") + F.col("starts") - F.col("ends")
    told = told.withColumns({"added": F.greatest(moved, F.lit(0)), "removed": F.greatest(-moved, F.lit(0))})
    return told.groupBy("llid", F.to_date("stamp").alias("date")).agg(*(F.sum(c).cast("long").alias(c) for c in ("change", "starts", "ends", "added", "removed")))
