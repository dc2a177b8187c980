"""Column functions and the typical-week label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockflow.functions import file_slug, plain_number, round_mean_2, series_title, station_key
from dockflow.operators.station import latest_sunday, station_pattern
from dockflow.schemas import STATION_STATUS


def test_mean_rounds_half_away_from_zero_exactly(spark):
    cases = [(3, 2, 1.5), (1, 8, 0.13), (-1, 8, -0.13), (2, 3, 0.67), (0, 5, 0.0), (5, 0, None),
             (100000000001, 200000000000, 0.5)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r[0] for r in df.select(round_mean_2(F.col("s"), F.col("n"))).collect()]
    assert got == [want for _, _, want in cases]


def test_labels_and_slugs(spark):
    # Made-up station names, one with a character outside the basic plane.
    df = spark.createDataFrame(
        [("Available_Bikes", 29.0, "Quarry Rd & 3 Av"), ("avgDocks", 6.5, "Café 🚲 Sq"),
         ("Null_Docks_x", -1.0, "a-b_c.d")],
        "name string, number double, station string",
    )
    rows = df.select(series_title("name"), plain_number(F.col("number")), file_slug(F.col("station"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Available Bikes", "29", "Quarry_Rd___3_Av"),
        ("avgDocks", "6.5", "Caf____Sq"),
        ("Null Docks_x", "-1", "a-b_c_d"),
    ]


def test_station_key_on_ties_and_bounds(spark):
    df = spark.createDataFrame(
        [("40.7305", "-73.9905"), ("40.7304999", "-73.9904999"), ("0.0005", "-0.0005"), ("-1", "-73"), ("40", "1")],
        "lat string, lon string",
    )
    got = [r[0] for r in df.select(station_key(F.col("lat"), F.col("lon"))).collect()]
    assert got == [4073173991, 4073073990, 11, None, None]


def test_week_label_mirrors_the_week(spark):
    now = dt.datetime(2024, 3, 20, 9, 0)  # a Wednesday
    assert latest_sunday(now) == dt.date(2024, 3, 17)
    days = [dt.datetime(2024, 3, d, 8, 10) for d in (11, 12, 17)]  # Monday, Tuesday, Sunday
    rows = [(1, 5, 10, "In Service", 1, 5, None, t, None) for t in days]
    pattern = station_pattern(spark.createDataFrame(rows, STATION_STATUS), now)
    got = sorted((r["weekday"], r["datetime"]) for r in pattern.collect())
    assert got == [(0, "2024-03-17 08:00"), (1, "2024-03-16 08:00"), (6, "2024-03-11 08:00")]
