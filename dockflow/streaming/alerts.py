"""Alerts from the live feed: stations that turn empty, full or out of service, or recover.

Each micro-batch writes its alerts and the stations' states after it to
folders of its own number, and starts from the states of the batch before. A
micro-batch that is run again after a stop replaces what it wrote, so no alert
is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.feed import explode_entries, parse_feed
from dockflow.session import shared_dir, use_wall_clock
from dockflow.sources.landing import read_feed_stream
from dockflow.streaming.ingest import ONE_MINUTE, _fs, _start

ALERTS = "llid long, stamp timestamp, previous string, state string"
STATES = "llid long, stamp timestamp, state string"


def station_states(raw: DataFrame) -> DataFrame:
    """Each station's state (llid, stamp, state) in every feed file of ``raw`` that is later than all landed before it.

    States are out, empty, full and clear; a station whose entries disagree is
    clear. Entries without a key give rows with a null llid, so that every
    file leaves its stamp.
    """
    bikes, docks, status = F.col("availableBikes"), F.col("availableDocks"), F.col("statusKey")
    state = F.when(status == 3, "out").when((status == 1) & (bikes == 0), "empty").when((status == 1) & (docks == 0), "full").otherwise("clear")
    seen = explode_entries(parse_feed(raw)).groupBy("landed_at", "file_name", "stamp", "llid").agg(F.min(state).alias("state"), F.max(state).alias("other"))
    seen = seen.withColumn("state", F.when(F.col("state") == F.col("other"), F.col("state")).otherwise("clear")).drop("other").checkpoint()
    # One row per file of the micro-batch is put in order.
    before = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = seen.select("landed_at", "file_name", "stamp").distinct().withColumn("latest", F.max("stamp").over(before))
    return seen.join(files.where("latest is null or stamp > latest").select("file_name"), "file_name", "left_semi").select("llid", "stamp", "state")


def state_changes(states: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts for changes in ``states`` since ``known``, and the states known afterwards.

    Files that are no later than the latest one known don't count.
    """
    latest = known.agg(F.max("stamp").alias("latest"))
    fresh = states.join(F.broadcast(latest)).where("latest is null or stamp > latest").drop("latest")
    both = known.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
    alerts = both.where("llid is not null").withColumn("previous", F.lag("state").over(Window.partitionBy("llid").orderBy("stamp")))
    after = both.groupBy("llid").agg(F.max("stamp").alias("stamp"), F.max_by("state", "stamp").alias("state"))
    return alerts.where("is_new and previous != state").select("llid", "stamp", "previous", "state"), after


def _last_states(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """States after the latest micro-batch before ``batch_id``; each batch writes them, so that is the one before."""
    _, fs, path = _fs(spark, f"{out}/states/batch={batch_id - 1}")
    return spark.read.schema(STATES).parquet(path.toString()) if fs.exists(path) else spark.createDataFrame([], STATES)


def stream_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: str = ONE_MINUTE, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Raise an alert in ``out`` whenever a station's state differs from that in the last snapshot that listed it.

    Files count in the order they land; late and repeated snapshots raise
    nothing, nor does a station's first appearance. ``read_alerts`` reads the
    alerts. Keep ``out`` and ``checkpoint`` together: one continues the other.
    """
    use_wall_clock(spark)
    shared_dir(spark)

    def alert(batch: DataFrame, batch_id: int) -> None:
        alerts, after = state_changes(station_states(batch).checkpoint(), _last_states(batch.sparkSession, out, batch_id))
        alerts.coalesce(1).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        after.coalesce(1).write.mode("overwrite").parquet(f"{out}/states/batch={batch_id}")

    return _start(read_feed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(alert), checkpoint, trigger)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    _, fs, path = _fs(spark, f"{out}/alerts")
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts/batch=*") if fs.exists(path) else spark.createDataFrame([], ALERTS)
