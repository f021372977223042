"""Word frequencies over message lines (queue records with a UTF-8 value).

Values are decoded with every invalid byte sequence replaced by U+FFFD; NULL
values give nothing.  Tokens follow Java ``split(" ")``: a line of spaces
gives none, otherwise trailing spaces are dropped and the line is split at
every single space, so empty tokens count.  Case, punctuation, tabs and
Unicode form are kept.  Redelivered copies of a record count again.

Counting is one ``groupBy(word).count()``: partial counts are combined in
every map task before the shuffle, so a very frequent word costs one row per
task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import decode_utf8, is_utf8, word_tokens
from ..operators.ranking import global_rank, top_k
from ..operators.sketches import heavy_hitters
from ..session import scratch_path
from ..sinks.parsed import Parsed, store_parsed
from ..sources.tables import read_table


def message_text(records: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``(text, *keep)`` of the records with a non-null value."""
    return records.where(F.col(value_col).isNotNull()).select(
        decode_utf8(value_col).alias("text"), *keep)


def explode_words(lines: DataFrame, text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``(*keep, word)``."""
    return lines.select(*keep, F.explode(word_tokens(text_col)).alias("word"))


def count_words(words: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(*keys, word, n)``."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def rank_words(counts: DataFrame) -> DataFrame:
    """``(word, n, rank)`` with rank 1..N by n descending, then word."""
    return global_rank(counts, [F.col("n").desc(), F.col("word").asc()])


def top_k_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, n)`` of the k most frequent words."""
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def heavy_words(words: DataFrame, k: int = 100, min_share: float = 0.01) -> DataFrame:
    """``(word, n_est)``: words holding at least ``min_share`` of all tokens.

    A frequent-items sketch in bounded memory; ``n_est`` is an upper bound
    within 0.001 of the token total of the exact count.
    """
    return heavy_hitters(words, "word", k=k, min_share=min_share).select("word", "n_est")


def classify_messages(records: DataFrame) -> Parsed:
    """``(topic, partition, offset, arrival, text, status)`` for every record.

    status is ``null_value``, ``bad_utf8`` or ``ok``; text is set for ``ok`` only, and only these pass.
    """
    status = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~is_utf8("value"), F.lit("bad_utf8"))
              .otherwise(F.lit("ok")))
    return Parsed(records, status == "ok", {
        "topic": F.col("topic"),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "arrival": F.col("timestamp"),
        "text": F.when(status == "ok", F.col("value").cast("string")),
        "status": status}, records.columns)


# Jobs over a folder of tables.

def _words(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    records = read_table(spark, tables_dir, "text_messages")
    return explode_words(message_text(records, keep=keep), keep=keep)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its count and frequency rank."""
    return rank_words(count_words(_words(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return top_k_words(count_words(_words(spark, tables_dir)), 20)


def word_count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per message topic."""
    return count_words(_words(spark, tables_dir, keep=("topic",)), keys=("topic",))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter words from a bounded-memory sketch."""
    return heavy_words(_words(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message record, decoded and tagged ok / null_value / bad_utf8; bad ones are stored as they came."""
    parsed = classify_messages(read_table(spark, tables_dir, "text_messages"))
    return store_parsed(parsed, scratch_path(spark, "messages")).every()


# Reference SQL (DuckDB dialect).  DuckDB cannot decode invalid UTF-8 with
# replacement characters, so the word reports are checked against a plain
# Python count in the tests instead.

DECODE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS arrival,
       try(decode(value)) AS text,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(value)) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status
FROM text_messages
"""
