"""Forecast how many bikes stations will hold, from a model that is fitted once and stored.

The model is a table with one row per station, kind of day (working day or
weekend) and hour: the station's median at such times, drawn towards its median
at that hour of all days where only few snapshots are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEADY = 12
"""So many snapshots count as much as all other days together."""


def _slot(stamp: Column) -> list[Column]:
    return [(F.dayofweek(stamp).isin(1, 7)).alias("weekend"), F.hour(stamp).alias("hour")]


def station_levels(status: DataFrame) -> DataFrame:
    """Mean bikes (llid, stamp, bikes) of each station in service at each snapshot."""
    known = status.where("statusKey = 1 and llid is not null and availableBikes is not null")
    return known.groupBy("llid", "stamp").agg(F.avg("availableBikes").alias("bikes"))


def fit_forecast(levels: DataFrame) -> DataFrame:
    """The model of ``levels`` (llid, stamp, bikes), for every station and all its 48 slots.

    A slot without snapshots takes the hour's median, or that of all the
    station's snapshots. An empty table gives an empty model.
    """
    # Equal levels are counted first, so a median costs one row per distinct level.
    counted = levels.groupBy("llid", *_slot(F.col("stamp")), "bikes").agg(F.count("*").alias("uses"))
    median = F.percentile("bikes", F.lit(0.5), F.col("uses"))
    by_slot = counted.groupBy("llid", "weekend", "hour").agg(median.alias("slot_bikes"), F.sum("uses").alias("uses"))
    by_hour = counted.groupBy("llid", "hour").agg(median.alias("hour_bikes"))
    overall = counted.groupBy("llid").agg(median.alias("all_bikes"))
    slots = overall.withColumn("weekend", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    usual = F.coalesce("hour_bikes", "all_bikes")
    weight = F.coalesce("uses", F.lit(0)) / (F.coalesce("uses", F.lit(0)) + STEADY)
    expected = weight * F.coalesce("slot_bikes", F.lit(0)) + (1 - weight) * usual
    return slots.join(by_hour, ["llid", "hour"], "left").join(by_slot, ["llid", "weekend", "hour"], "left").select("llid", "weekend", "hour", expected.alias("predicted"))


def save_forecast(model: DataFrame, path: str) -> None:
    """Store a model in a new folder."""
    model.repartitionByRange("llid").sortWithinPartitions("llid", "weekend", "hour").write.parquet(path)


def load_forecast(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("llid long, weekend boolean, hour int, predicted double").parquet(path)


def forecast_bikes(model: DataFrame, times: DataFrame) -> DataFrame:
    """Add ``predicted`` to each of ``times`` (llid, stamp, ...) whose station the model knows."""
    slots = times.select("*", *_slot(F.col("stamp")))
    return slots.join(model, ["llid", "weekend", "hour"]).select(*times.columns, "predicted")
