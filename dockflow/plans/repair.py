"""Mend stored snapshots that were written twice or only in part, from the feed files that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.feed import entry_facts, explode_entries, parse_feed
from dockflow.operators.station import latest_capacity
from dockflow.operators.system import status_report
from dockflow.session import shared_dir, use_wall_clock
from dockflow.sources import store


def snapshot_sources(raw: DataFrame) -> DataFrame:
    """The facts that each snapshot in the feed files ``raw`` should have.

    Of several valid files with one stamp and an entry that can be keyed, the
    one with the smallest name counts.
    """
    entries = explode_entries(parse_feed(raw)).where("llid is not null").checkpoint()
    first = entries.groupBy("stamp").agg(F.min("file_name").alias("file_name"))
    return entry_facts(entries.join(first, ["stamp", "file_name"], "left_semi"))


def damaged_snapshots(facts: DataFrame, sources: DataFrame) -> DataFrame:
    """Stamps of ``facts`` whose stations, counted with repeats, aren't those of ``sources``."""
    stored = facts.join(sources.select("stamp").distinct(), "stamp", "left_semi")
    listed = stored.select("stamp", "llid", F.lit(1).alias("surplus")).unionByName(sources.select("stamp", "llid", F.lit(-1).alias("surplus")))
    surplus = listed.where("llid is not null").groupBy("stamp", "llid").agg(F.sum("surplus").alias("surplus"))
    return surplus.where("surplus != 0").select("stamp").distinct().join(stored.select("stamp").distinct(), "stamp", "left_semi")


def repair_store(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace damaged snapshots of a store by what the feed files ``raw`` say; returns their stamps.

    A damaged snapshot is replaced whole; all others stay, even where their
    values differ from the file. The report and the stations' latest
    capacities are renewed first and the facts last. So a run that stops early leaves the damage in sight, and the next
    one mends both; running it once more changes nothing.
    """
    use_wall_clock(spark)
    shared_dir(spark)
    sources = snapshot_sources(raw).checkpoint()
    days = sources.select(F.to_date("stamp").alias("day")).distinct()
    facts = store.read_facts(spark, root).join(days, F.col("stamp_date") == F.col("day"), "left_semi")
    damaged = damaged_snapshots(facts, sources).checkpoint()
    if not damaged.isEmpty():
        mended = sources.join(damaged, "stamp", "left_semi")
        store.replace_snapshots(status_report(mended), damaged, root, "status_report")
        intact = store.read_facts(spark, root).join(damaged, "stamp", "left_anti")
        capacities = store.CAPACITIES.names
        store.write_capacities(latest_capacity(intact.select(capacities).unionByName(mended.select(capacities))), root)
        store.replace_snapshots(mended, damaged, root, "station_status")
    return damaged
