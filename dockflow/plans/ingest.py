"""Loading landed feed documents into the fact store.

One batch of landed files (from a folder, a table or a stream micro-batch)
goes through: validate and decode, pick one file per new snapshot stamp,
key the entries, then append in a fixed order, each step guarded against
what is already stored:

1. quarantine: rejected files and unkeyable entries of valid ones, loaded
   or not, that are not quarantined yet;
2. stations: first sightings of keys not registered yet;
3. facts: entries of snapshots whose stamp is not stored yet, each
   snapshot wholly inside one file;
4. capacities: each station's latest one, from the same snapshots as step 5;
5. status report: a row for every batch stamp that has facts but no row.

A failure between any two steps is healed by running the same batch again,
and running it again after success changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.feed import (
    entry_facts,
    explode_entries,
    has_unkeyable_entry,
    new_snapshots,
    parse_feed,
    quarantine_feed,
    register_stations,
)
from dockflow.functions import date_lit, wall_lit, wall_text
from dockflow.operators.windows import to_wall_time
from dockflow.operators.system import status_report
from dockflow.session import shared_dir, use_wall_clock, wall_times
from dockflow.sources import store


@dataclass
class IngestResult:
    """What one ingest run appended."""

    facts: DataFrame
    stations: DataFrame
    report: DataFrame
    quarantined: DataFrame


def _stored_stamps_near(facts: DataFrame, low, high) -> DataFrame:
    """Stored stamps between ``low`` and ``high``: pruned to those dates."""
    if low is None:
        return facts.where(F.lit(False)).select("stamp")
    bounded = facts.where((F.col("stamp") >= wall_lit(low)) & (F.col("stamp") <= wall_lit(high)))
    if "stamp_date" in facts.columns:
        bounded = bounded.where(
            (F.col("stamp_date") >= date_lit(low.date())) & (F.col("stamp_date") <= date_lit(high.date()))
        )
    return bounded.select("stamp").distinct()


def ingest_batch(spark: SparkSession, raw: DataFrame, root: str, by_arrival: bool = False) -> IngestResult:
    """Load one batch of landed files ``(file_name, body, landed_at)`` into a store.

    ``by_arrival`` picks, among files of one stamp, the earliest landed
    (then the smaller name) instead of the smallest name. Returns the rows
    appended to each table (checkpointed, so they stay valid after the
    store has changed).
    """
    use_wall_clock(spark)
    shared_dir(spark)
    # The parsed batch is reused by every step; checkpointing it also cuts
    # its lineage, so later steps never re-read the store being appended to.
    # The raw body is kept only where the quarantine needs it: rejected files
    # and files holding an unkeyable entry.
    parsed = parse_feed(raw)
    keep_body = F.col("reason").isNotNull() | has_unkeyable_entry(F.col("station_list"))
    parsed = parsed.withColumn("body", F.when(keep_body, F.col("body"))).checkpoint(eager=True)

    stored = store.read_facts(spark, root)
    valid = parsed.where(F.col("reason").isNull() & (F.col("entries") > 0))
    low, high = wall_times(valid.agg(wall_text(F.min("stamp")), wall_text(F.max("stamp"))).first())
    fresh = new_snapshots(parsed, _stored_stamps_near(stored, low, high), by_arrival)
    # One row per new snapshot of this batch; fixed before anything is written.
    chosen = fresh.select("file_name").checkpoint(eager=True)
    entries = explode_entries(parsed.join(chosen, "file_name", "left_semi")).checkpoint(eager=True)

    # Only the quarantine of the batch's landing dates can hold its rows.
    first_day, last_day = wall_times(parsed.agg(wall_text(F.min("landed_at")), wall_text(F.max("landed_at"))).first())
    known_q = store.read_quarantine(spark, root)
    if first_day is not None:
        known_q = known_q.where(F.col("landed_date").between(first_day.date(), last_day.date()))
    rejected = quarantine_feed(parsed)
    cond = (rejected["file_name"] == known_q["file_name"]) & rejected["pos"].eqNullSafe(known_q["pos"])
    quarantined = rejected.join(known_q, cond, "left_anti").checkpoint(eager=True)
    store.append_quarantine(quarantined, root)

    registered = store.read_stations(spark, root)
    new_stations = register_stations(entries, registered).checkpoint(eager=True)
    store.append_stations(new_stations, root)

    facts = entry_facts(entries)
    store.append_facts(facts, root)

    reported = store.read_report(spark, root)
    batch_stamps = valid.select("stamp").distinct()
    missing = batch_stamps.join(_stored_stamps_near(reported, low, high), "stamp", "left_anti")
    stored_now = store.read_facts(spark, root)
    if low is not None:
        stored_now = stored_now.where(
            (F.col("stamp_date") >= date_lit(low.date())) & (F.col("stamp_date") <= date_lit(high.date()))
        )
    unreported = stored_now.join(missing, "stamp", "left_semi")
    report = status_report(unreported).checkpoint(eager=True)
    if not report.isEmpty():
        store.update_capacities(unreported, root)
    store.append_report(report, root)

    return IngestResult(facts=facts, stations=new_stations, report=report, quarantined=quarantined)


def ingest_feed(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Batch load or backfill of landed files; returns the facts appended."""
    return ingest_batch(spark, raw, root).facts


def replay_quarantine(spark: SparkSession, repaired: DataFrame, root: str, landed_at=None) -> DataFrame:
    """Re-run ingest over repaired quarantined files; returns the facts appended.

    ``repaired`` has the quarantine's ``file_name`` and ``payload`` (the
    corrected body) for file rows. Each replayed file arrives at
    ``landed_at`` (default: now). Snapshots stored meanwhile are skipped as
    in any ingest; a payload that still fails is quarantined again, once,
    under the replay's landing date.
    """
    arrival = F.current_timestamp() if landed_at is None else wall_lit(to_wall_time(landed_at))
    files = repaired.where(F.col("pos").isNull()) if "pos" in repaired.columns else repaired
    raw = files.select("file_name", F.col("payload").alias("body"), arrival.alias("landed_at"))
    return ingest_batch(spark, raw, root).facts
