"""Storing a parsed log together with its rejected rows, from one read of the input.

A table written here has a folder ``accepted=true`` with the typed rows and a folder
``accepted=false`` with the rows that failed the parser's test.  These keep
their source columns verbatim, so they can be looked at, mended and loaded again.
Both come from the same job, so together they always add up to the input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCEPTED = "accepted"
_SOURCE = "source_"


class Parsed(NamedTuple):
    """A parser's result: source rows, the test they must pass, and what to keep of them.

    ``test`` may be null, which counts as failed.  ``typed`` names the columns of
    the typed table and ``source`` the columns of ``rows`` that a rejected row keeps.
    """

    rows: DataFrame
    test: Column
    typed: dict[str, Column]
    source: list[str]

    def accepted(self) -> DataFrame:
        """The typed rows that passed the test."""
        return self.rows.where(self.test).select(*[c.alias(name) for name, c in self.typed.items()])

    def rejected(self) -> DataFrame:
        """The source columns of all other rows."""
        return self.rows.where(~F.coalesce(self.test, F.lit(False))).select(*self.source)

    def with_sources(self) -> DataFrame:
        """One row per input row: typed columns, ``accepted``, and a rejected row's source columns."""
        flagged = self.rows.withColumn(ACCEPTED, F.coalesce(self.test, F.lit(False)))
        kept = [F.when(~F.col(ACCEPTED), F.col(name)).alias(_SOURCE + name) for name in self.source]
        return flagged.select(*[c.alias(name) for name, c in self.typed.items()], *kept, ACCEPTED)


class Stored(NamedTuple):
    """A stored table of parsed rows."""

    table: DataFrame

    def _typed(self) -> list[str]:
        return [name for name in self.table.columns if not name.startswith(_SOURCE) and name != ACCEPTED]

    def every(self) -> DataFrame:
        """The typed columns of all rows, rejected ones included."""
        return self.table.select(*self._typed())

    def accepted(self) -> DataFrame:
        """The typed rows that passed the parser's test."""
        return self.table.where(ACCEPTED).select(*self._typed())

    def rejected(self) -> DataFrame:
        """The source columns of the rows that failed it."""
        return self.table.where(~F.col(ACCEPTED)).select(
            *[F.col(name).alias(name[len(_SOURCE):]) for name in self.table.columns if name.startswith(_SOURCE)])


def store_parsed(parsed: Parsed, path: str) -> Stored:
    """Write typed and rejected rows to the new folder ``path`` in one pass; fail if it exists."""
    rows = parsed.with_sources()
    rows.write.mode("errorifexists").partitionBy(ACCEPTED).parquet(path)
    return Stored(rows.sparkSession.read.schema(rows.schema).parquet(path))


def read_parsed(spark: SparkSession, path: str) -> Stored:
    """A table that ``store_parsed`` wrote."""
    table = spark.read.parquet(path)
    return Stored(table.withColumn(ACCEPTED, F.col(ACCEPTED).cast("boolean")))
