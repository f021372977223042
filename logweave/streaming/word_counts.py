"""Streaming word counts: per micro-batch interval, and running totals.

Per-batch counts keep no state: each micro-batch is counted inside
``foreachBatch`` and forgotten.  The interval a line belongs to is its
arrival time floored to the trigger period, so a replay of recorded lines
yields the same intervals as the live job did.  Running counts are a
streaming aggregation in ``update`` mode; its state lives in the checkpoint,
so a restarted query resumes without losing or double counting records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import floor_to_seconds
from ..plans.words import explode_words, message_text
from ..session import scratch_path
from ..sources.streams import RECORD_SCHEMA, stream_agent_events, stream_table
from . import runner

BATCH_SECONDS = 5


def tokens_with_interval(lines: DataFrame, text_col: str = "text",
                         arrival_col: str = "timestamp",
                         seconds: int = BATCH_SECONDS) -> DataFrame:
    """``(batch_start, word)`` for every token of every line."""
    stamped = lines.withColumn("batch_start", floor_to_seconds(arrival_col, seconds))
    return explode_words(stamped, text_col, keep=("batch_start",))


def count_in_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Counts of one micro-batch only: ``(batch_start, word, n)``."""
    return batch.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def running_counts(tokens: DataFrame) -> DataFrame:
    """Streaming ``(word, n)`` totals over all batches; keys never expire."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def preview(rows: int = 10):
    """A batch callback printing the first rows of each micro-batch."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.show(rows, truncate=False)
    return show


def run_batch_word_count(lines: DataFrame, output: str, checkpoint: str,
                         text_col: str = "text", arrival_col: str = "timestamp",
                         trigger: dict | None = None, show_rows: int | None = None):
    """Per-interval word counts of a stream of lines into ``output``."""
    tokens = tokens_with_interval(lines, text_col, arrival_col)
    writer = runner.batch_folder_writer(output, count_in_batch,
                                        preview(show_rows) if show_rows else None)
    return runner.start(tokens, checkpoint, writer, "append", trigger)


def run_running_word_count(lines: DataFrame, output: str, checkpoint: str,
                           text_col: str = "text", trigger: dict | None = None,
                           show_rows: int | None = None):
    """Running word totals of a stream of lines; every updated key after each batch."""
    tokens = explode_words(lines, text_col)
    writer = word_table(output).writer(preview(show_rows) if show_rows else None)
    return runner.start(running_counts(tokens), checkpoint, writer, "update", trigger)


def word_table(output: str) -> runner.RunningTable:
    """The stored running totals per word."""
    return runner.RunningTable(output, ("word",), ("n",))


def store_lines(lines: DataFrame, store: str, trigger: dict | None = None):
    """Write a stream's lines to new folders below ``store`` as they arrive.

    A socket cannot send its lines again, so they are stored before anything
    counts them.  Each run has its own folders and stream position: a restarted
    run goes on with what the sender sends next and leaves the lines before it alone.
    """
    run = uuid.uuid4().hex

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{store}/{run}-{batch_id}")

    return runner.start(lines, f"{store}/_positions/{run}", write, "append", trigger)


def run_stored_word_count(spark: SparkSession, store: str, output: str, checkpoint: str,
                          trigger: dict | None = None, show_rows: int | None = None):
    """Running word totals of the lines that ``store_lines`` keeps; each line counts once, whatever restarts."""
    lines = stream_table(spark, f"{store}/*", T.StructType([T.StructField("text", T.StringType())]))
    return run_running_word_count(lines, output, checkpoint, "text", trigger, show_rows)


def batch_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """``(batch_start, word, n)`` from the per-batch log, intervals split across
    micro-batches added back together."""
    return runner.sum_per_key(spark, output, ["batch_start", "word"], "n")


def running_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """``(word, n)``: the latest total of every word."""
    return word_table(output).read(spark)


def _replay(spark: SparkSession, tables_dir: str, body_col: str = "value") -> DataFrame:
    records = stream_table(spark, f"{tables_dir.rstrip('/')}/text_messages.parquet",
                           RECORD_SCHEMA)
    return message_text(records, body_col, keep=("timestamp", "topic"))


# Jobs over a folder of tables: the message table replayed as a stream.

def socket_batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words counted within each 5-second interval of arrival."""
    out, ckpt = scratch_path(spark, "batch-words"), scratch_path(spark, "batch-words-ckpt")
    runner.finish(run_batch_word_count(_replay(spark, tables_dir), out, ckpt))
    return batch_counts_table(spark, out)


def agent_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The same per-interval counts from the files that a log agent completed in ``folder``."""
    lines = message_text(stream_agent_events(spark, folder), "body", keep=("timestamp",))
    out, ckpt = scratch_path(spark, "agent-words"), scratch_path(spark, "agent-words-ckpt")
    runner.finish(run_batch_word_count(lines, out, ckpt))
    return batch_counts_table(spark, out)


def socket_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals after the whole stream has been read."""
    store, out, ckpt = (scratch_path(spark, name) for name in ("lines", "running-words", "running-words-ckpt"))
    runner.finish(store_lines(_replay(spark, tables_dir).select("text"), store))
    runner.finish(run_stored_word_count(spark, store, out, ckpt))
    return running_counts_table(spark, out)


def topic_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals of the topics ``chat`` and ``notes``."""
    lines = _replay(spark, tables_dir).where(F.col("topic").isin("chat", "notes"))
    out, ckpt = scratch_path(spark, "topic-words"), scratch_path(spark, "topic-words-ckpt")
    runner.finish(run_running_word_count(lines, out, ckpt))
    return running_counts_table(spark, out)
