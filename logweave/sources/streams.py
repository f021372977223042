"""Streaming sources: folders of completed files, sockets and message queues.

Every source returns a streaming DataFrame with the same columns as the
matching batch table, so one transform serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a message-queue record as the Kafka source delivers them.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.isFile(hadoop_path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing under ``path`` (a folder, glob or single file) as a stream.

    A file stream watches a folder; a single file is read through a glob that
    matches only it, so a one-file table can be replayed as a stream too.
    """
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_text_files(spark: SparkSession, folder: str, line_col: str = "line",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the completed text files that appear in ``folder``.

    Producers must move finished files into the folder atomically; a file is
    read once and its name is remembered in the checkpoint.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).withColumnRenamed("value", line_col)


def stream_socket(spark: SparkSession, host: str, port: int, line_col: str = "line",
                  include_timestamp: bool = True) -> DataFrame:
    """Text lines from a TCP socket, with their arrival time in ``timestamp``.

    The socket source keeps no offsets and cannot replay after a restart; use
    it for demonstrations and a message queue for production.
    """
    reader = (spark.readStream.format("socket").option("host", host)
              .option("port", int(port)))
    if include_timestamp:
        reader = reader.option("includeTimestamp", "true")
    return reader.load().withColumnRenamed("value", line_col)


def stream_kafka(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "latest",
                 extra_options: dict[str, str] | None = None) -> DataFrame:
    """Records of a comma-separated list of topics, with the record columns.

    ``starting_offsets`` applies only when no checkpoint exists yet; after a
    restart the query resumes from the offsets stored in its checkpoint.
    Offsets that expired from the topic before they were read fail the query
    (Spark's default) instead of being skipped silently; pass
    ``{"failOnDataLoss": "false"}`` in ``extra_options`` to accept such gaps.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_agent_events(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Events written by a log-collection agent as completed files in ``folder``.

    Each event has a binary ``body`` and an arrival ``timestamp``; the agent
    writes finished files (Parquet by default, or JSON lines) that the stream
    picks up once.
    """
    schema = schema or T.StructType([T.StructField("body", T.BinaryType()),
                                     T.StructField("timestamp", T.TimestampType())])
    return spark.readStream.schema(schema).format(fmt).load(folder)
