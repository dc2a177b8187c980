"""A three-snapshot feed of five stations, with expected values worked by hand.

All made up for the tests. Wednesday 2024-01-31, snapshots at 11:00, 11:20
and 11:40, ``now`` 12:00. Station D sits on a rounding tie; E shares D's
cell and appears only at 11:40; C is planned; D is out of service first.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from dockflow.schemas import FEED_FILES, TRIPS

NOW = dt.datetime(2024, 1, 31, 12, 0, 0)

STATIONS = {
    "A": (64, "Quarry Rd & 3 Av", 40.6523, -73.9487, 4065273949),
    "B": (80, "Harbor, North", 40.71, -74.01, 4071074010),
    "C": (90, "Future Plaza", 40.72, -73.98, 4072073980),
    "D": (95, "Depot", 40.7305, -73.9905, 4073173991),
    "E": (96, "Depot Annex", 40.7312, -73.9912, 4073173991),
}
LLID = {k: v[4] for k, v in STATIONS.items()}

# statusKey, totalDocks, availableDocks, availableBikes per snapshot.
SNAPSHOTS = {
    "11:00": {"A": (1, 44, 33, 6), "B": (1, 20, 0, 20), "C": (2, 0, 0, 0), "D": (3, 30, 0, 0)},
    "11:20": {"A": (1, 44, 34, 6), "B": (1, 20, 0, 20), "C": (2, 0, 0, 0), "D": (3, 30, 0, 0)},
    "11:40": {
        "A": (1, 44, 42, 0), "B": (1, 20, 0, 20), "C": (2, 0, 0, 0),
        "D": (1, 30, 10, 20), "E": (1, 10, 6, 5),
    },
}
STATUS_TEXT = {1: "In Service", 2: "Planned", 3: "Not In Service"}


def entry(station: str, cells: tuple) -> dict:
    sid, name, lat, lon, _ = STATIONS[station]
    key, total, docks, bikes = cells
    return {
        "id": sid, "stationName": name, "availableDocks": docks, "totalDocks": total,
        "latitude": lat, "longitude": lon, "statusValue": STATUS_TEXT[key], "statusKey": key,
        "availableBikes": bikes, "stAddress1": name, "stAddress2": "", "city": "", "postalCode": "",
        "location": "", "altitude": "", "testStation": False, "lastCommunicationTime": None, "landMark": "",
    }


def document(hhmm: str) -> str:
    hour, minute = hhmm.split(":")
    stamp = f"2024-01-31 {hour}:{minute}:00 AM"
    entries = [entry(s, cells) for s, cells in SNAPSHOTS[hhmm].items()]
    return json.dumps({"executionTime": stamp, "stationBeanList": entries})


def feed(spark: SparkSession) -> DataFrame:
    rows = []
    for hhmm in SNAPSHOTS:
        hour, minute = (int(x) for x in hhmm.split(":"))
        landed = dt.datetime(2024, 1, 31, hour, minute, 30, tzinfo=dt.timezone.utc)
        rows.append((f"station-feed-240131-{hour:02d}{minute:02d}", document(hhmm), landed))
    return spark.createDataFrame(rows, FEED_FILES)


def trips(spark: SparkSession) -> DataFrame:
    def t(h, m):
        return dt.datetime(2024, 1, 31, h, m, tzinfo=dt.timezone.utc)

    a, b = LLID["A"], LLID["B"]
    rows = [
        (a, b, t(10, 5), t(10, 20), "Subscriber"),
        (a, b, t(10, 50), t(11, 5), "Customer"),
        (b, a, t(9, 55), t(10, 10), "Subscriber"),
        (a, b, t(11, 10), t(11, 25), "Subscriber"),
        (b, a, t(11, 15), t(11, 30), ""),
        (b, a, t(11, 16), t(11, 31), None),
    ]
    return spark.createDataFrame(rows, TRIPS)


def at(hhmm: str) -> dt.datetime:
    hour, minute = (int(x) for x in hhmm.split(":"))
    return dt.datetime(2024, 1, 31, hour, minute)
