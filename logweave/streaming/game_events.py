"""Streaming jobs over game event records: running code counts, hourly item
use by event time, and burst alerts on sliding arrival windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import field, field_count
from ..plans import game_stream as gs
from ..plans.game_stream import FIELDS_SQL
from ..session import scratch_path
from ..sources.streams import RECORD_SCHEMA, stream_table
from ..sources.tables import existing_folders, finished_folders
from . import runner


def running_code_counts(records: DataFrame) -> DataFrame:
    """Streaming ``(event_code, n)`` over records with 13+ fields (time unchecked)."""
    f = gs.split_value(records.where(F.col("value").isNotNull()))
    return (f.where(field_count("_f") >= gs.MIN_FIELDS)
            .groupBy(field("_f", 3).alias("event_code"))
            .agg(F.count(F.lit(1)).alias("n")))


def run_running_code_counts(records: DataFrame, output: str, checkpoint: str,
                            trigger: dict | None = None):
    """Keep ``code_count_table(output)`` up to date from a stream of records."""
    return runner.start(running_code_counts(records), checkpoint, code_count_table(output).writer(), "update", trigger)


def code_count_table(output: str) -> runner.RunningTable:
    """The stored running counts per event code."""
    return runner.RunningTable(output, ("event_code",), ("n",))


def run_hourly_item_use(records: DataFrame, output: str, checkpoint: str,
                        lateness: str = "10 minutes", trigger: dict | None = None):
    """Hourly event-time counts per item; rows later than ``lateness`` are dropped."""
    counts = gs.hourly_item_use(gs.potion_uses_by_event_time(records), lateness)
    return runner.start(counts, checkpoint, item_use_table(output).writer(), "update", trigger)


def item_use_table(output: str) -> runner.RunningTable:
    """The stored counts per hour and item."""
    return runner.RunningTable(output, ("window_start", "window_end", "item"), ("uses",))


STATS_SCHEMA = ("window_start timestamp, window_end timestamp, user_name string, n long, "
                "first_ms long, last_ms long, hour long, batch_id long")
CLOCK_SCHEMA = "latest timestamp, batch_id long"


def _merged_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("window_start", "window_end", "user_name").agg(
        F.sum("n").alias("n"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))


def _stats_of_hours(spark: SparkSession, output: str, hours: set[int]) -> DataFrame:
    """The stored figures of the windows that start in some hours (since 1970); opens no other hour's folder."""
    folders = existing_folders(spark, f"{output}/stats/hour={{{','.join(map(str, sorted(hours)))}}}") if hours else []
    if not folders:
        return spark.createDataFrame([], STATS_SCHEMA)
    return spark.read.schema(STATS_SCHEMA).option("basePath", f"{output}/stats").parquet(*folders)


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def run_burst_detector(records: DataFrame, output: str, checkpoint: str,
                       alert_writer: Callable[[DataFrame, DataFrame, int], None] | None = None,
                       item: str = gs.PROTECTION_POTION, trigger: dict | None = None):
    """Sliding-window burst detection that judges whole windows only.

    Counts and first and last times can be merged, so every batch stores its
    own figures under ``output`` and the stream keeps no state: no record is
    too late, and a batch that is run again replaces its figures.  A window
    closes once any record has arrived at or after its end.  After each batch
    ``alert_writer`` gets the alerts of windows that closed or changed with it,
    the judged windows and users that are no alert (an earlier alert of theirs
    no longer holds), and the batch's number.

    Figures lie in a folder per hour.  A batch reads only the hours that it adds
    to and those whose windows it closes, however long the job has been running.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        own = gs.window_stats(gs.item_uses(batch, item)).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "user_name", "n",
            "first_ms", "last_ms", _hour(F.col("window.start")).alias("hour"), F.lit(batch_id).alias("batch_id")).persist()
        (own.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "batch_id").parquet(f"{output}/stats"))
        before = None
        if finished_folders(spark, f"{output}/clock/batch_id={batch_id - 1}"):
            before = spark.read.parquet(f"{output}/clock/batch_id={batch_id - 1}").first()[0]
        clock = batch.agg(F.greatest(F.max("timestamp"), F.lit(before).cast("timestamp")).alias("latest"))
        clock.write.mode("overwrite").parquet(f"{output}/clock/batch_id={batch_id}")
        if alert_writer is not None:
            # One row per hour of arrivals in this batch.
            hours = {row[0] for row in own.select("hour").distinct().collect()}
            latest = spark.read.parquet(f"{output}/clock/batch_id={batch_id}").select("latest", _hour(F.col("latest"))).first()
            closing = F.lit(True)
            if before is not None:
                size = own.select(F.max(F.unix_seconds("window_end") - F.unix_seconds("window_start"))).first()[0] or 3600
                first = spark.range(1).select(F.floor((F.unix_seconds(F.lit(before)) - size) / 3600)).first()[0]
                hours |= set(range(first, latest[1] + 1))
                closing = F.col("window_end") > F.lit(before)
            judged = _merged_stats(_stats_of_hours(spark, output, hours)).where(F.col("window_end") <= F.lit(latest[0]))
            touched = own.select("window_start", "user_name").withColumn("touched", F.lit(True))
            judged = judged.join(touched, ["window_start", "user_name"], "left").where(
                closing | F.col("touched")).drop("touched")
            alerts = alerts_from_stats(judged)
            alert_writer(alerts, judged.join(alerts, ["window_start", "user_name"], "left_anti")
                         .select("window_start", "window_end", "user_name"), batch_id)
        own.unpersist()
        batch.unpersist()

    return runner.start(records, checkpoint, write, "append", trigger)


def alerts_from_stats(stats: DataFrame) -> DataFrame:
    """Alerts from flattened window statistics."""
    gap = F.expr("(last_ms - first_ms) div n")
    return (stats.withColumn("gap_ms", gap)
            .where((F.col("n") >= gs.MIN_USES) & (F.col("gap_ms") < gs.MAX_GAP_MS))
            .select("window_start", "window_end", "user_name", "n", "gap_ms"))


def burst_alerts_table(spark: SparkSession, output: str) -> DataFrame:
    """The alerts of all closed windows."""
    clock = spark.read.schema(CLOCK_SCHEMA).parquet(f"{output}/clock").agg(F.max("latest").alias("latest"))
    merged = _merged_stats(spark.read.schema(STATS_SCHEMA).parquet(f"{output}/stats"))
    return alerts_from_stats(merged.join(F.broadcast(clock), F.col("window_end") <= F.col("latest")))


def player_status(records: DataFrame) -> DataFrame:
    """Streaming ``(user_name, online, since, last_seen)`` by payload time; a login wins within its second.

    ``online`` and ``since`` are null for players without any login or logout.
    """
    login = F.col("event_code").isin("1", "2")
    move = F.when(login | (F.col("event_code") == "3"), F.struct(F.col("event_time").alias("at"), login.alias("login")))
    players = gs.usable_records(records).groupBy("user_name").agg(
        F.max(move).alias("move"), F.max("event_time").alias("last_seen"))
    return players.select("user_name", F.col("move.login").alias("online"), F.col("move.at").alias("since"), "last_seen")


def status_table(output: str) -> runner.RunningTable:
    """The stored table of every player's current status."""
    return runner.RunningTable(output, ("user_name",), ("online", "since", "last_seen"))


def run_player_status(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Keep ``status_table(output)`` up to date from a stream of records; no record is too late."""
    return runner.start(player_status(records), checkpoint, status_table(output).writer(), "update", trigger)


def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, f"{tables_dir.rstrip('/')}/game_stream.parquet", RECORD_SCHEMA)


# Jobs over a folder of tables: the record table replayed as a stream.

def running_event_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running record counts per event code after the whole stream."""
    out, ckpt = scratch_path(spark, "code-counts"), scratch_path(spark, "code-counts-ckpt")
    runner.finish(run_running_code_counts(_replay(spark, tables_dir), out, ckpt))
    return code_count_table(out).read(spark)


def item_use_by_event_time(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Item uses per hour of payload time from a folder of record files, one file per batch.

    Files are read in the order of their modification times.  A record that is
    more than ``lateness`` behind all records of earlier batches is dropped if its hour is over.
    """
    out, ckpt = scratch_path(spark, "hourly-items"), scratch_path(spark, "hourly-items-ckpt")
    records = stream_table(spark, folder, RECORD_SCHEMA, max_files_per_trigger=1)
    runner.finish(run_hourly_item_use(records, out, ckpt, lateness))
    return item_use_table(out).read(spark)


def burst_alerts_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst alerts of the replayed record stream, once per closed window."""
    out, ckpt = scratch_path(spark, "bursts"), scratch_path(spark, "bursts-ckpt")
    runner.finish(run_burst_detector(_replay(spark, tables_dir), out, ckpt))
    return burst_alerts_table(spark, out)


def live_player_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's status after the whole stream."""
    out, ckpt = scratch_path(spark, "player-status"), scratch_path(spark, "player-status-ckpt")
    runner.finish(run_player_status(_replay(spark, tables_dir), out, ckpt))
    return status_table(out).read(spark)


# Reference SQL (DuckDB dialect) for the final running counts.
RUNNING_EVENT_CODE_COUNTS_SQL = """
WITH r AS (SELECT string_split_regex(try(decode(value)), ' {4}') AS f
           FROM game_stream WHERE value IS NOT NULL)
SELECT f[4] AS event_code, count(*)::BIGINT AS n FROM r WHERE len(f) >= 13 GROUP BY 1
"""

LIVE_PLAYER_STATUS_SQL = f"""
WITH {FIELDS_SQL},
m AS (SELECT u, t, code <> '3' AS login FROM ok WHERE code IN ('1', '2', '3')
      QUALIFY row_number() OVER (PARTITION BY u ORDER BY t DESC, code <> '3' DESC) = 1)
SELECT ok.u AS user_name, any_value(m.login) AS online, any_value(m.t) AS since, max(ok.t) AS last_seen
FROM ok LEFT JOIN m ON m.u = ok.u GROUP BY ok.u
"""
