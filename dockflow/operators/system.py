"""System-wide rollups: the status report and the system activity series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import (
    STATUS_IN_SERVICE,
    STATUS_NOT_IN_SERVICE,
    STATUS_PLANNED,
    null_docks,
)
from dockflow.operators.windows import trailing_window

SYSTEM_METRICS = [
    "Total_Docks",
    "Available_Docks",
    "Available_Bikes",
    "Null_Docks",
    "Full_Stations",
    "Planned_Stations",
    "Empty_Stations",
    "Inactive_Stations",
]


def status_report(status: DataFrame) -> DataFrame:
    """One system-wide row per snapshot stamp.

    Sums over in-service rows (null when nothing sums), full and empty counts
    over in-service rows, planned and inactive counts. Every stored row
    counts, repeated rows and unkeyed rows included; a null statusKey counts
    nowhere. One hash aggregate with partial (map-side) aggregation, so a
    snapshot's rows are combined before the shuffle on ``stamp``.
    """
    key = F.col("statusKey")
    in_service = key == STATUS_IN_SERVICE
    docks, bikes, total = F.col("availableDocks"), F.col("availableBikes"), F.col("totalDocks")
    return status.groupBy("stamp").agg(
        F.sum(F.when(in_service, bikes)).alias("availBikes"),
        F.sum(F.when(in_service, docks)).alias("availDocks"),
        F.sum(F.when(in_service, null_docks(total, docks, bikes))).alias("nullDocks"),
        F.sum(F.when(in_service, total)).alias("totalDocks"),
        F.count(F.when(in_service & (docks == 0), 1)).alias("fullStations"),
        F.count(F.when(in_service & (bikes == 0), 1)).alias("emptyStations"),
        F.count(F.when(key == STATUS_PLANNED, 1)).alias("plannedStations"),
        F.count(F.when(key == STATUS_NOT_IN_SERVICE, 1)).alias("inactiveStations"),
    ).select(
        "stamp",
        F.lit(1).cast("long").alias("geo_id"),
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "availBikes",
                "availDocks",
                "nullDocks",
                "totalDocks",
                "fullStations",
                "emptyStations",
                "plannedStations",
                "inactiveStations",
            )
        ],
    )


def snapshot_counts(status: DataFrame) -> DataFrame:
    """Stored fact rows per snapshot stamp."""
    return status.groupBy("stamp").agg(F.count(F.lit(1)).alias("rows"))


def system_activity(report: DataFrame, now, hours: float = 6) -> DataFrame:
    """The system series of a trailing window, oldest snapshot first.

    ``report`` is the status report (stored, or rolled up from facts). The
    window is ``stamp > now - hours`` with no upper bound.
    """
    kept = trailing_window(report, now, hours)
    return kept.select(
        F.col("stamp").alias("datetime"),
        F.col("totalDocks").alias("Total_Docks"),
        F.col("availDocks").alias("Available_Docks"),
        F.col("availBikes").alias("Available_Bikes"),
        F.col("nullDocks").alias("Null_Docks"),
        F.col("fullStations").alias("Full_Stations"),
        F.col("plannedStations").alias("Planned_Stations"),
        F.col("emptyStations").alias("Empty_Stations"),
        F.col("inactiveStations").alias("Inactive_Stations"),
    ).orderBy("datetime")
