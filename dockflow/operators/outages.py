"""Spells in which stations were empty, full or out of service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = {
    "empty": "statusKey = 1 and availableBikes = 0",
    "full": "statusKey = 1 and availableDocks = 0",
    "out": "statusKey = 3",
}


def station_outages(status: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station, kind of outage and spell, with its start, end and length.

    A kind holds at a snapshot if every fact the station has there shows it.
    A spell lasts until the station's next snapshot without it; its end and
    length are null while it goes on. Repeated facts change nothing.
    """
    holds = [F.bool_and(F.coalesce(F.expr(rule), F.lit(False))).alias(kind) for kind, rule in KINDS.items()]
    snapshots = status.where(F.col("llid").isNotNull()).groupBy("llid", "stamp").agg(*holds)

    in_time = Window.partitionBy("llid").orderBy("stamp")
    # Snapshots of one spell have equally many snapshots without it before them.
    runs = [F.count_if(~F.col(kind)).over(in_time).alias(f"{kind}_run") for kind in KINDS]
    placed = snapshots.select("llid", "stamp", *KINDS, F.lead("stamp").over(in_time).alias("next_stamp"), *runs)
    kinds = F.array(*(F.when(F.col(kind), F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_run").alias("run"))) for kind in KINDS))
    held = placed.select("llid", "stamp", "next_stamp", F.inline(F.array_compact(kinds)))
    spells = held.groupBy("llid", "kind", "run").agg(
        F.min("stamp").alias("started"), F.max_by("next_stamp", "stamp").alias("ended"), F.count(F.lit(1)).alias("snapshots")
    )
    minutes = (F.unix_micros("ended") - F.unix_micros("started")) / 60_000_000
    named = spells.join(stations.select("llid", "stationName"), "llid", "left")
    return named.select("llid", "stationName", "kind", "started", "ended", "snapshots", minutes.alias("minutes"))
