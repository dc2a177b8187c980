"""Typed scans of table folders and the JDBC read options."""

from __future__ import annotations

from dockflow.schemas import TABLES
from dockflow.sources.tables import jdbc_read_options, load_table


def test_scans_have_the_declared_types(spark, data_dir):
    for name in ("station_status", "stations", "trips", "feed_files"):
        assert load_table(spark, f"{data_dir}/sf0.001", name).schema == TABLES[name]


def test_csv_and_json_tables_equal_the_parquet_ones(spark, data_dir, scratch):
    trips = load_table(spark, f"{data_dir}/sf0.001", "trips").where("usertype != '' and trim(usertype) = usertype")
    trips.write.csv(f"{scratch}/trips.csv", header=True)
    trips.write.json(f"{scratch}/trips.json")
    for kind in ("csv", "json"):
        found = load_table(spark, scratch, "trips", kind)
        assert found.schema == TABLES["trips"] and found.count() == trips.count() > 0
        assert found.exceptAll(trips).isEmpty()


def test_large_tables_are_read_in_time_ranges():
    opts = jdbc_read_options("station_status", ("2024-01-01 00:00:00", "2024-04-01 00:00:00"), 64)
    assert opts["partitionColumn"] == "stamp" and opts["numPartitions"] == "64"
    assert opts["lowerBound"] == "2024-01-01 00:00:00"
    assert "partitionColumn" not in jdbc_read_options("stations", ("a", "b"), 64)
    assert "partitionColumn" not in jdbc_read_options("trips")
