"""Search-index documents: typed fields, term lookups and counts per event type.

Documents are ``(doc_id, source)`` with a JSON object as source.  Fields are
read through Spark's VARIANT type, which keeps the JSON type of each value,
so the number ``4`` and the string ``"4"`` can be told apart from ``4.5``,
``"04x"`` or ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import iso_time
from ..session import shared_dir
from ..sources.tables import read_table
from .game_stream import BURST_OFFENDERS_SQL, burst_offenders

LEVEL_UP = 4


def _value(doc: Column, key: str) -> Column:
    return F.try_variant_get(doc, f"$.{key}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_int(doc: Column, key: str, digit_strings: bool = False) -> Column:
    """An integral JSON number (or, optionally, a string of ASCII digits) as int."""
    v = _value(doc, key)
    kind = _kind(v)
    as_int = F.try_variant_get(v, "$", "int")
    text = F.try_variant_get(v, "$", "string")
    result = F.when(kind == "BIGINT", as_int)
    if digit_strings:
        result = result.when((kind == "STRING") & text.rlike(r"^[0-9]+\z"),
                             text.try_cast("int"))
    return result


def json_string(doc: Column, key: str) -> Column:
    """A JSON string value; NULL when missing, null or another type."""
    v = _value(doc, key)
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def with_document(docs: DataFrame, source_col: str = "source") -> DataFrame:
    return docs.withColumn("_doc", F.try_parse_json(source_col))


def type_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, event_type, user_name, level, ts, server)`` from the JSON source."""
    d = F.col("_doc")
    return with_document(docs).select(
        "doc_id",
        json_int(d, "event_type", digit_strings=True).alias("event_type"),
        json_string(d, "user").alias("user_name"),
        json_int(d, "level").alias("level"),
        iso_time(json_string(d, "ts"), separator="T").alias("ts"),
        json_string(d, "server").alias("server"))


def term_matches(docs: DataFrame, event_type: int = LEVEL_UP) -> DataFrame:
    """Documents whose top-level event_type is the number or the string ``event_type``."""
    d = F.col("_doc")
    v = _value(d, "event_type")
    kind = _kind(v)
    hit = (((kind == "BIGINT") & (F.try_variant_get(v, "$", "long") == event_type))
           | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == str(event_type))))
    return with_document(docs).where(F.coalesce(hit, F.lit(False))).select("doc_id", "source")


def count_by_event_type(docs: DataFrame) -> DataFrame:
    """``(event_type, docs)`` with NULL for missing, null or unreadable types."""
    d = F.col("_doc")
    return with_document(docs).groupBy(
        json_int(d, "event_type", digit_strings=True).alias("event_type")
    ).agg(F.count(F.lit(1)).alias("docs"))


def documents_of_users(docs: DataFrame, users: DataFrame, most_listed: int = 10_000) -> DataFrame:
    """``(doc_id, user_name, alerts, source)`` of the documents whose ``user`` is in ``users``.

    ``users`` has one row per ``user_name`` with its ``alerts``.  Up to ``most_listed``
    names are listed in the plan and looked for among a document's quoted texts,
    so nearly all documents are dropped before their JSON is parsed.  A document
    with a backslash may spell a name in another way and is always parsed.
    With more names every document is parsed; the result is the same.
    """
    names = [row[0] for row in users.select("user_name").limit(most_listed + 1).collect()]
    if len(names) <= most_listed:
        named = F.exists(F.split("source", '"', -1), lambda part: part.isin(names))
        docs = docs.where(F.contains("source", F.lit("\\")) | named)
    found = with_document(docs).select("doc_id", json_string(F.col("_doc"), "user").alias("user_name"), "source")
    return found.join(users.select("user_name", "alerts"), "user_name").select("doc_id", "user_name", "alerts", "source")


# Jobs over a folder of tables (an export of the index).

def burst_offender_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the players that the burst detector flagged."""
    shared_dir(spark)
    offenders = burst_offenders(spark, tables_dir).checkpoint()
    return documents_of_users(read_table(spark, tables_dir, "index_docs"), offenders)


def search_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-up documents by exact term."""
    return term_matches(read_table(spark, tables_dir, "index_docs"), LEVEL_UP)


def count_docs_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per event type."""
    return count_by_event_type(read_table(spark, tables_dir, "index_docs"))


def load_index_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table of known document fields."""
    return type_documents(read_table(spark, tables_dir, "index_docs"))


# Reference SQL (DuckDB dialect).

_EVENT_TYPE_SQL = """
(CASE WHEN json_type(source, '$.event_type') IN ('UBIGINT', 'BIGINT')
      THEN TRY_CAST(json_extract(source, '$.event_type') AS INTEGER)
      WHEN json_type(source, '$.event_type') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(source, '$.event_type'), '[0-9]+')
      THEN TRY_CAST(json_extract_string(source, '$.event_type') AS INTEGER) END)"""

SEARCH_EVENTS_BY_TYPE_SQL = """
SELECT doc_id, source FROM index_docs
WHERE (json_type(source, '$.event_type') IN ('UBIGINT', 'BIGINT')
       AND TRY_CAST(json_extract(source, '$.event_type') AS BIGINT) = 4)
   OR (json_type(source, '$.event_type') = 'VARCHAR'
       AND json_extract_string(source, '$.event_type') = '4')
"""

COUNT_DOCS_BY_EVENT_TYPE_SQL = f"""
SELECT {_EVENT_TYPE_SQL} AS event_type, count(*)::BIGINT AS docs FROM index_docs GROUP BY 1
"""

BURST_OFFENDER_DOCUMENTS_SQL = f"""
SELECT doc_id, user_name, alerts, source
FROM index_docs JOIN ({BURST_OFFENDERS_SQL}) ON json_type(source, '$.user') = 'VARCHAR'
 AND json_extract_string(source, '$.user') = user_name
"""

LOAD_INDEX_DOCS_SQL = f"""
SELECT doc_id, {_EVENT_TYPE_SQL} AS event_type,
       CASE WHEN json_type(source, '$.user') = 'VARCHAR'
            THEN json_extract_string(source, '$.user') END AS user_name,
       CASE WHEN json_type(source, '$.level') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(source, '$.level') AS INTEGER) END AS level,
       CASE WHEN json_type(source, '$.ts') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(source, '$.ts'),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(json_extract_string(source, '$.ts'), '%Y-%m-%dT%H:%M:%S') END AS ts,
       CASE WHEN json_type(source, '$.server') = 'VARCHAR'
            THEN json_extract_string(source, '$.server') END AS server
FROM index_docs
"""
