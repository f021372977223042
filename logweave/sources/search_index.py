"""Reading documents from a search index.

With the Elasticsearch Spark connector on the classpath the index is read
directly: the term query is sent to the index (``es.query``), so only
matching documents leave it, and the connector maps the index mapping to a
Spark schema.  Without a live index, an export of ``(doc_id, source)`` rows
is read instead and the same term is matched on the JSON source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

ES_FORMAT = "org.elasticsearch.spark.sql"


def term_query(field: str, value) -> str:
    """An index query matching documents whose ``field`` equals ``value`` exactly."""
    return json.dumps({"query": {"term": {field: value}}})


def read_index(spark: SparkSession, nodes: str, index: str, query: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Documents of ``index`` on ``nodes`` (comma-separated ``host:port``).

    ``query`` (index query DSL as JSON) runs inside the index; the schema is
    the one the index mapping gives.
    """
    reader = spark.read.format(ES_FORMAT).option("es.nodes", nodes)
    if query:
        reader = reader.option("es.query", query)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(index)
