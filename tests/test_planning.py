"""Walks, moved bikes and forecasts on small invented stations, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dockflow.operators import forecast, moved, walks
from dockflow.plans import jobs

STATUS = "llid long, stamp timestamp, statusKey int, availableBikes int, availableDocks int"


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}").replace(tzinfo=dt.timezone.utc)


def test_walks_lead_to_the_nearest_station_that_offers(spark):
    # Twenty stations on one meridian, a thousandth of a degree apart.
    step = math.radians(0.001) * walks.EARTH_METRES
    stations = spark.createDataFrame([(i, 40 + i / 1000, -73.0) for i in range(20)], "llid long, latitude double, longitude double")
    facts = [(i, at("01 08:00"), 1, 5 if i in (3, 19) else 0, None) for i in range(20)]
    facts += [(0, at("01 09:00"), 1, 0, 4), (1, at("01 09:00"), 1, 0, 0), (1, at("01 09:00"), 1, 2, 0), (2, at("01 09:00"), 3, 7, 7), (99, at("01 09:00"), 1, 9, 9)]
    facts += [(4, at("01 10:00"), 1, 0, 1), (4, at("01 10:00"), 1, 0, 1)]
    found = {(r.llid, r.need): r for r in walks.walk_to_next(spark.createDataFrame(facts, STATUS), stations).collect()}
    assert len(found) == 18 + 1
    walk = lambda *key: (found[key].snapshots, found[key].stranded, found[key].avg_metres, found[key].max_metres)
    assert walk(0, "bike") == (2, 0, pytest.approx(2 * step), pytest.approx(3 * step))
    assert walk(10, "bike") == (1, 0, pytest.approx(7 * step), pytest.approx(7 * step))
    assert walk(12, "bike") == (1, 0, pytest.approx(7 * step), pytest.approx(7 * step))
    assert walk(4, "bike") == (2, 1, pytest.approx(step), pytest.approx(step))
    assert walk(1, "dock") == (1, 0, pytest.approx(step), pytest.approx(step))


def test_bikes_that_rides_do_not_explain_were_moved(spark):
    facts = [(1, at("01 08:00"), 1, 5, 0), (1, at("01 12:00"), 1, 9, 0), (1, at("01 13:00"), 1, 3, 0), (1, at("01 13:00"), 1, 4, 0), (1, at("03 07:00"), 1, 2, 0), (1, at("03 07:00"), 1, 2, 0), (2, at("01 08:00"), 1, 5, 0)]
    rides = [(1, 2, at("01 08:00"), at("01 08:30")), (1, 2, at("01 12:00"), at("01 12:10")), (1, 1, at("01 12:01"), at("02 01:00")), (1, 1, at("01 12:01"), at("02 01:00")), (2, 1, at("01 09:00"), at("03 07:01"))]
    trips = spark.createDataFrame([(*r, "Subscriber") for r in rides] + [(1, 1, at("01 09:00"), at("01 10:00"), " ")], "startid long, endid long, starttime timestamp, endtime timestamp, usertype string")
    found = sorted(tuple(r) for r in moved.bikes_moved(spark.createDataFrame(facts, STATUS), trips).collect())
    # To the 1st at noon: 4 more bikes and one ride away. To the 3rd: 7 fewer; two rides away and back.
    assert found == [(1, dt.date(2024, 1, 1), 4, 1, 0, 5, 0), (1, dt.date(2024, 1, 3), -7, 2, 2, 0, 7)]


def test_forecast_is_stored_and_knows_only_the_past(spark, scratch):
    # A station with 10 bikes by day and 2 by night, and one seen once.
    levels = [(1, at(f"{day:02} {hour:02}:00"), 10.0 if 6 <= hour < 18 else 2.0) for day in range(1, 15) for hour in range(24)] + [(2, at("01 05:00"), 4.0)]
    model = forecast.fit_forecast(spark.createDataFrame(levels, "llid long, stamp timestamp, bikes double"))
    forecast.save_forecast(model, f"{scratch}/model")
    times = spark.createDataFrame([(1, at("20 12:00")), (1, at("21 03:00")), (2, at("20 12:00")), (3, at("20 12:00"))], "llid long, stamp timestamp")
    found = forecast.forecast_bikes(forecast.load_forecast(spark, f"{scratch}/model"), times).collect()
    assert sorted((r.llid, r.predicted) for r in found) == [(1, 2.0), (1, 10.0), (2, 4.0)]


def test_forecast_beats_the_typical_day(spark, data_dir):
    found = jobs.bikes_forecast_job(spark, f"{data_dir}/sf0.01")
    assert found.where("predicted is null or predicted < 0").count() == 0
    status = jobs.status_table(spark, f"{data_dir}/sf0.01").where("statusKey = 1 and llid is not null and availableBikes is not null")
    split = status.agg(F.max("stamp") - F.expr("interval 7 days")).first()[0]
    past = status.where(F.col("stamp") < split)
    by_hour = past.groupBy("llid", F.hour("stamp").alias("hour")).agg(F.avg("availableBikes").alias("by_hour"))
    typical = found.withColumn("hour", F.hour("stamp")).join(past.groupBy("llid").agg(F.avg("availableBikes").alias("usual")), "llid").join(by_hour, ["llid", "hour"], "left")
    ours, theirs = typical.agg(F.avg(F.abs(F.col("bikes") - F.col("predicted"))), F.avg(F.abs(F.col("bikes") - F.coalesce("by_hour", "usual")))).first()
    assert ours <= 1.05 * theirs
