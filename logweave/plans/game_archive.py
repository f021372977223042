"""The game log as a typed table stored by day.

Daily reports over the raw log read and parse all of it.  The archive holds
every valid line once, typed, in a folder per UTC day, so a report on one day
reads one or two days.  Lines without a real time are kept verbatim beside them.

Each load has a folder of its own, named after the load.  Without a name it is
known by the log's content, so loading a log again stores nothing new.  A
load that broke off leaves a folder without Spark's ``_SUCCESS`` file; it is never
read, and the next attempt writes a new one.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import utc_day
from ..session import scratch_path
from ..sinks.parsed import ACCEPTED, Stored
from ..sources.tables import finished_folders, read_table
from .kpi import VALID_EVENTS_SQL, parse_game_log

_SCHEMA = ("event_code string, event_time timestamp, ip string, user_name string, role string, gender string, "
           "level int, money bigint, source_line string, load string, run string, accepted boolean, day date")


def content_name(lines: DataFrame, line_col: str = "line") -> str:
    """A name for a log that depends on its lines and their repeats, not on their order."""
    total = F.sum(F.xxhash64(line_col).cast("decimal(38,0)"))
    n, hashes = lines.agg(F.count(F.lit(1)), total).first()
    return f"{n}-{int(hashes or 0) % 2 ** 64:016x}"


def _stored_loads(spark: SparkSession, archive: str) -> dict[str, str]:
    """The folder of each finished load; the first one if two attempts finished."""
    folders: dict[str, str] = {}
    for folder in finished_folders(spark, f"{archive}/load=*/run=*"):
        folders.setdefault(folder.split("/load=")[-1].split("/run=")[0], folder)
    return folders


def load_log(lines: DataFrame, archive: str, load: str | None = None, line_col: str = "line") -> bool:
    """Store a log's lines by day; returns False, and stores nothing, if the load is there already.

    ``load`` names what is loaded, for instance the day a log was delivered, in letters, digits, ``-``, ``_``
    and ``.``.  By default the name comes from the content, which costs one more read.
    """
    name = load or content_name(lines, line_col)
    if not all(c.isascii() and (c.isalnum() or c in "-_.") for c in name):
        raise ValueError(f"a load's name has letters, digits, '-', '_' and '.' only: {name!r}")
    if name in _stored_loads(lines.sparkSession, archive):
        return False
    parsed = parse_game_log(lines, line_col)
    timed = parsed.rows.withColumn("_t", parsed.typed["event_time"])
    parsed = parsed._replace(rows=timed, test=parsed.test & F.col("_t").isNotNull(),
                             typed=parsed.typed | {"event_time": F.col("_t")})
    rows = parsed.with_sources().withColumnRenamed(f"source_{line_col}", "source_line")
    (rows.withColumn("day", F.when(F.col(ACCEPTED), utc_day("event_time")))
     .write.partitionBy(ACCEPTED, "day").parquet(f"{archive}/load={name}/run={uuid.uuid4().hex}"))
    return True


def _stored(spark: SparkSession, archive: str) -> Stored:
    folders = sorted(_stored_loads(spark, archive).values())
    if not folders:
        return Stored(spark.createDataFrame([], _SCHEMA).drop("load", "run"))
    table = spark.read.schema(_SCHEMA).option("basePath", archive).parquet(*folders)
    return Stored(table.drop("load", "run"))


def archived_events(spark: SparkSession, archive: str, first: datetime.date | str | None = None,
                    last: datetime.date | str | None = None) -> DataFrame:
    """The typed events of the days ``first`` to ``last``, with ``day``; reads no other day's files."""
    events = _stored(spark, archive).accepted()
    if first is not None:
        events = events.where(F.col("day") >= F.lit(first).cast("date"))
    if last is not None:
        events = events.where(F.col("day") <= F.lit(last).cast("date"))
    return events


def rejected_lines(spark: SparkSession, archive: str) -> DataFrame:
    """The lines that are no valid events, verbatim."""
    return _stored(spark, archive).rejected()


def describe_archive(spark: SparkSession, archive: str) -> DataFrame:
    """``(day, n_lines, first_event, last_event)`` per stored day; a null day counts the rejected lines."""
    return _stored(spark, archive).table.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.when(F.col(ACCEPTED), F.col("event_time"))).alias("first_event"),
        F.max(F.when(F.col(ACCEPTED), F.col("event_time"))).alias("last_event"))


def archive_game_log_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an archive holds after loading the game log."""
    archive = scratch_path(spark, "game-archive")
    load_log(read_table(spark, tables_dir, "game_log"), archive)
    return describe_archive(spark, archive)


# Reference SQL (DuckDB dialect).

ARCHIVE_GAME_LOG_BY_DAY_SQL = f"""
WITH {VALID_EVENTS_SQL}
SELECT day, count(*)::BIGINT AS n_lines, min(t) AS first_event, max(t) AS last_event FROM e GROUP BY day
UNION ALL
SELECT NULL, n, NULL, NULL
FROM (SELECT (SELECT count(*) FROM game_log) - (SELECT count(*) FROM e) AS n) WHERE n > 0
"""
