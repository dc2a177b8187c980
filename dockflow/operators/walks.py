"""How far riders walk from a station that can't serve them to the nearest one that can."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000
FIRST_LOOK = 8
"""So many nearest stations are looked at first; each further look takes eight times as many."""


def nearest_stations(stations: DataFrame, origins: DataFrame, nearer: int, count: int) -> DataFrame:
    """The stations after the ``nearer`` nearest ones to each of ``origins`` (llid), up to ``count`` of them, as (llid, other, metres).

    All positions go to every task: 24 bytes per registered station of a city.
    """
    places = stations.select("llid", "latitude", "longitude").dropna().dropDuplicates(["llid"]).toPandas()
    llids, latitude, longitude = places["llid"].to_numpy(), *np.radians(places[["latitude", "longitude"]].to_numpy(float).T)

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for llid in frame["llid"]:
                own = np.flatnonzero(llids == llid)
                if not len(own):
                    continue
                half = np.sin((latitude - latitude[own]) / 2) ** 2 + np.cos(latitude) * np.cos(latitude[own]) * np.sin((longitude - longitude[own]) / 2) ** 2
                metres = 2 * EARTH_METRES * np.arcsin(np.sqrt(np.minimum(half, 1)))
                metres[own] = -1
                order = np.argsort(metres, kind="stable")[1 + nearer : 1 + nearer + count]
                yield pd.DataFrame({"llid": llid, "other": llids[order], "metres": metres[order]})

    return origins.select("llid").mapInPandas(look, "llid long, other long, metres double")


def walk_to_next(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and need (a bike or a dock): snapshots without it, and the walk to the nearest station that offered it.

    Only registered stations in service count. A station lacks a bike or dock
    at a snapshot if all its facts there show none, and offers it if any
    shows some. ``stranded`` counts snapshots at which no station offered it.
    Each station without looks at its nearest neighbours first; only those
    that none of them can help look further.
    """
    needs = F.inline(F.array(*(F.struct(F.lit(need).alias("need"), F.col(count).alias("left")) for need, count in {"bike": "availableBikes", "dock": "availableDocks"}.items())))
    known = status.where("statusKey = 1").join(stations.select("llid").distinct(), "llid", "left_semi")
    states = known.select("llid", "stamp", needs).groupBy("llid", "stamp", "need").agg(F.bool_and(F.coalesce(F.col("left") == 0, F.lit(False))).alias("lacks"), F.max("left").alias("most"))
    states = states.where("lacks or most > 0").select("llid", "stamp", "need", "lacks").checkpoint()
    offers = states.where("not lacks").select(F.col("llid").alias("other"), "stamp", "need")
    lacking = states.where("lacks").drop("lacks")
    served = offers.select("stamp", "need").distinct()

    looking, walks, nearer, count = lacking.join(served, ["stamp", "need"], "left_semi"), [], 0, FIRST_LOOK
    total = stations.select("llid").distinct().count()
    while nearer < total:
        around = nearest_stations(stations, looking.select("llid").distinct(), nearer, count)
        found = looking.join(around, "llid").join(offers, ["stamp", "need", "other"], "left_semi").groupBy("llid", "stamp", "need").agg(F.min("metres").alias("metres")).checkpoint()
        walks.append(found)
        looking = looking.join(found, ["llid", "stamp", "need"], "left_anti").checkpoint()
        if looking.isEmpty():
            break
        nearer, count = nearer + count, count * 8
    metres = reduce(DataFrame.unionByName, walks) if walks else lacking.withColumn("metres", F.lit(None).cast("double"))
    return lacking.join(metres, ["llid", "stamp", "need"], "left").groupBy("llid", "need").agg(
        F.count("*").alias("snapshots"), F.count_if(F.col("metres").isNull()).alias("stranded"), F.avg("metres").alias("avg_metres"), F.max("metres").alias("max_metres")
    )
