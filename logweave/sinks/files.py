"""File sinks: JSON lines and text folders split by a key column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into a new folder; fail if ``path`` exists.

    Null fields are left out of each line, as Spark's JSON writer does.
    """
    df.write.mode("errorifexists").json(path)


def write_text_per_key(df: DataFrame, key: str, order: list[Column | str],
                       value: Column, path: str) -> None:
    """Write ``value`` lines into ``<path>/<key>=<k>/``, one folder per key.

    Rows are clustered by ``key`` and sorted by ``order`` inside each task, so
    every key's lines stay together and in order in its folder; the sort also
    satisfies the writer's required ordering, so no second sort runs.  Meant
    for small per-key results (a top-n per key): a key's rows go to one task.
    """
    (df.repartition(key).sortWithinPartitions(key, *order)
     .select(key, value.alias("value"))
     .write.mode("errorifexists").partitionBy(key).text(path))
