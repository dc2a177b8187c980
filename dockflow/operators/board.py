"""The live map: latest station board, fullness bins, styling and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import date_lit, empty_flag, full_flag, wall_lit, wall_text
from dockflow.session import wall_times

BOARD_COLUMNS = [
    "id",
    "stationName",
    "lat",
    "lon",
    "availableDocks",
    "availableBikes",
    "totalDocks",
    "fullFlag",
    "emptyFlag",
    "statusValue",
]

FULLNESS_BINS = 7
# Map colours of the seven fullness bins, emptiest to fullest.
BIN_PALETTE = ["#bcbddc", "#9e9ac8", "#807dba", "#6a51a3", "#54278f", "#3f007d", "#2c0057"]
# Outline and fill colours of the map circles.
OUTLINE_FULL = "#023858"
OUTLINE_EMPTY = "#FF0000"
OUTLINE_PLANNED = "#0033dd"
FILL_NOT_IN_SERVICE = "#ff0000"
FILL_PLANNED = "transparent"
# Circle radius and outline weights.
RADIUS_PLANNED = 75.0
RADIUS_PER_DOCK = 4.05
WEIGHT_PLANNED = 2.25
WEIGHT_FULL_OR_EMPTY = 1.0
WEIGHT_DEFAULT = 0.88
# Pop-up notes.
NOTE_OUT_OF_SERVICE = "Station out of service"
NOTE_PLANNED = "Planned station"
NOTE_FULL = "Station is full"
NOTE_EMPTY = "Station is empty"


def latest_stamp(status: DataFrame):
    """The single greatest snapshot stamp (a scalar; None when empty).

    Prefer passing the stored status report, which has one row per
    snapshot, over the facts.
    """
    return wall_times(status.agg(wall_text(F.max("stamp"))).first())[0]


def station_board(status: DataFrame, stations: DataFrame, stamp) -> DataFrame:
    """Registered stations in the snapshot at ``stamp``, with flags.

    Two facts under one llid give two rows; repeated facts repeat. The stamp
    is a literal, so the store prunes to one date and one row group range.
    """
    if stamp is None:
        facts = status.where(F.lit(False))
    else:
        facts = status.where(F.col("stamp") == wall_lit(stamp))
        if "stamp_date" in status.columns:
            facts = facts.where(F.col("stamp_date") == date_lit(stamp.date()))
    facts = facts.where(F.col("llid").isNotNull())
    dim = stations.select("llid", "stationName", "latitude", "longitude")
    return facts.join(dim, "llid", "inner").select(
        F.col("llid").alias("id"),
        "stationName",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "availableDocks",
        "availableBikes",
        "totalDocks",
        full_flag(F.col("statusKey"), F.col("availableDocks")).alias("fullFlag"),
        empty_flag(F.col("statusKey"), F.col("availableBikes")).alias("emptyFlag"),
        "statusValue",
    )


def station_locations(status: DataFrame, stations: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """The latest board: stations in the snapshot with the global greatest stamp."""
    return station_board(status, stations, latest_stamp(report if report is not None else status))


def board_fullness(board: DataFrame) -> DataFrame:
    """Share of capacity holding bikes, and its bin among seven equal bins.

    The bin is ``floor(7 * bikes / docks)`` clamped to 0..6, so a full
    station is 6. Both are null without capacity or a bike count.
    """
    bikes, total = F.col("availableBikes"), F.col("totalDocks")
    known = total.isNotNull() & (total != 0) & bikes.isNotNull()
    raw_bin = F.floor((bikes * FULLNESS_BINS).cast("double") / total)
    return board.select(
        "*",
        F.when(known, bikes.cast("double") / total).alias("fullness"),
        F.when(known, F.greatest(F.lit(0), F.least(F.lit(FULLNESS_BINS - 1), raw_bin)).cast("int")).alias("bin"),
    )


def map_layer(fullness: DataFrame) -> DataFrame:
    """Map styling per board station: outline, fill, radius, weight, notes."""
    status = F.col("statusValue")
    palette = F.array(*[F.lit(c) for c in BIN_PALETTE])
    bin_colour = F.when(F.col("bin").isNotNull(), F.element_at(palette, F.col("bin") + 1))
    full = F.col("fullFlag") == 1
    empty = F.col("emptyFlag") == 1
    planned = status == "Planned"
    out_of_service = status == "Not In Service"
    outline = (
        F.when(full, OUTLINE_FULL)
        .when(empty, OUTLINE_EMPTY)
        .when(planned, OUTLINE_PLANNED)
        .otherwise(bin_colour)
    )
    fill = F.when(out_of_service, FILL_NOT_IN_SERVICE).when(planned, FILL_PLANNED).otherwise(bin_colour)
    radius = F.when(planned, F.lit(RADIUS_PLANNED)).otherwise(F.col("totalDocks") * RADIUS_PER_DOCK)
    weight = (
        F.when(planned, F.lit(WEIGHT_PLANNED))
        .when(full | empty, F.lit(WEIGHT_FULL_OR_EMPTY))
        .otherwise(F.lit(WEIGHT_DEFAULT))
    )
    notes = F.filter(
        F.array(
            F.when(out_of_service, NOTE_OUT_OF_SERVICE).when(planned, NOTE_PLANNED),
            F.when(full, NOTE_FULL),
            F.when(empty, NOTE_EMPTY),
        ),
        lambda note: note.isNotNull(),
    )
    return fullness.select(
        "id",
        "stationName",
        "statusValue",
        "bin",
        outline.alias("outline"),
        fill.alias("fill"),
        radius.cast("double").alias("radius"),
        weight.cast("double").alias("weight"),
        notes.alias("notes"),
    )


def one_row_per_id(board: DataFrame) -> DataFrame:
    """Keep one board row per station id.

    Greatest capacity, then bikes, then free docks (nulls lowest), then the
    smallest status text. Rows of one id are few (stations sharing a cell).
    """
    order = Window.partitionBy("id").orderBy(
        F.col("totalDocks").desc_nulls_last(),
        F.col("availableBikes").desc_nulls_last(),
        F.col("availableDocks").desc_nulls_last(),
        F.col("statusValue").asc_nulls_first(),
    )
    return board.withColumn("__n", F.row_number().over(order)).where(F.col("__n") == 1).drop("__n")


def refresh_board(previous: DataFrame, current: DataFrame, include_new: bool = False) -> DataFrame:
    """Keyed update of a displayed board from a newer one.

    Stations in both take the newer values ('updated'); stations missing
    from the newer board keep their old values ('kept'); stations only in
    the newer board are added ('new') when ``include_new``, else ignored.
    """
    old = one_row_per_id(previous)
    new = one_row_per_id(current)
    value_cols = [c for c in BOARD_COLUMNS if c != "id"]
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in value_cols], F.lit(True).alias("o_seen"))
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in value_cols], F.lit(True).alias("n_seen"))
    joined = o.join(n, "id", "full" if include_new else "left")
    has_new = F.col("n_seen").isNotNull()
    state = F.when(has_new & F.col("o_seen").isNotNull(), "updated").when(has_new, "new").otherwise("kept")
    picked = [F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in value_cols]
    return joined.select("id", *picked, state.alias("state"))
