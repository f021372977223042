"""Person records: typed tables, a ranked leaderboard and SQL over a view.

Lines are ``id,name,age,score`` or ``id name age score``.  A record needs an
integer id and age (optional sign and ASCII digits within int range); lines
that fail are dropped.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import field, field_count, int_or_null, java_trim, split_fields
from ..operators.ranking import global_rank
from ..sources.schemas import apply_schema, schema_from_record
from ..sources.tables import read_table


@dataclasses.dataclass
class Person:
    """A person record: the schema of the reflected table, in this order."""
    id: int
    name: str
    age: int


# The declared schema of the same table: all columns nullable.
PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
])

# Three oldest people; the inner ORDER BY ... LIMIT plans as a top-k, so the
# numbering window runs over three rows only.
OLDEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, id ASC, name ASC) AS INT) AS rank,
       id, name, age
FROM (SELECT id, name, age FROM {view} ORDER BY age DESC, id ASC, name ASC LIMIT {k})
"""


def scored_people(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(name, score, age, id)``: comma lines split at ',', others at each space."""
    sep = F.when(F.col(line_col).contains(","), F.split(line_col, ",", -1)) \
        .otherwise(F.split(line_col, " ", -1))
    f = lines.select(sep.alias("f")).where(field_count("f") >= 4)
    typed = f.select(
        java_trim(field("f", 1)).alias("name"),
        int_or_null(field("f", 3)).alias("score"),
        int_or_null(field("f", 2)).alias("age"),
        int_or_null(field("f", 0)).alias("id"))
    return typed.where(F.col("id").isNotNull() & F.col("age").isNotNull()
                       & F.col("score").isNotNull())


def rank_leaderboard(people: DataFrame) -> DataFrame:
    """``(rank, name, score, age, id)``: score descending, then age ascending."""
    order = [F.col("score").desc(), F.col("age").asc(), F.col("id").asc(),
             F.col("name").asc_nulls_last()]
    return global_rank(people, order).select("rank", "name", "score", "age", "id")


def people_with_schema(lines: DataFrame, schema: T.StructType, delimiter: str = ",",
                       line_col: str = "line") -> DataFrame:
    """Person rows typed by ``schema`` from delimited lines; bad id or age drop."""
    f = lines.select(split_fields(line_col, delimiter).alias("f")) \
        .where(field_count("f") >= len(schema.fields))
    return apply_schema(f, "f", schema, required=("id", "age"))


def oldest_people(people: DataFrame, k: int = 3) -> DataFrame:
    """``(rank, id, name, age)`` of the k oldest, selected with SQL over a view."""
    spark = people.sparkSession
    view = f"people_{uuid.uuid4().hex[:8]}"
    people.createOrReplaceTempView(view)
    return spark.sql(OLDEST_SQL.format(view=view, k=int(k)))


def people_for_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(id, name, age)`` from space-separated lines, names trimmed Java-style."""
    f = lines.select(F.split(line_col, " ", -1).alias("f")).where(field_count("f") >= 3)
    typed = f.select(int_or_null(field("f", 0)).alias("id"),
                     java_trim(field("f", 1)).alias("name"),
                     int_or_null(field("f", 2)).alias("age"))
    return typed.where(F.col("id").isNotNull() & F.col("age").isNotNull())


# Jobs over a folder of tables.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people_lines")


def score_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone ranked by score, then age."""
    return rank_leaderboard(scored_people(_lines(spark, tables_dir)))


def oldest_people_reflected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three oldest, typed through the ``Person`` record class."""
    return oldest_people(people_with_schema(_lines(spark, tables_dir),
                                            schema_from_record(Person)))


def oldest_people_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three oldest, typed through the declared schema."""
    return oldest_people(people_with_schema(_lines(spark, tables_dir), PERSON_SCHEMA))


def load_people_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the SQL-table loader appends."""
    return people_for_table(_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect).

_INT = "[+-]?[0-9]+"
_JTRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

SCORE_LEADERBOARD_SQL = f"""
WITH l AS (SELECT CASE WHEN contains(line, ',') THEN string_split(line, ',')
                       ELSE string_split(line, ' ') END AS f FROM people_lines),
t AS (SELECT {_JTRIM.format(x='f[2]')} AS name,
             CASE WHEN regexp_full_match(f[4], '{_INT}') THEN TRY_CAST(f[4] AS INTEGER) END AS score,
             CASE WHEN regexp_full_match(f[3], '{_INT}') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
             CASE WHEN regexp_full_match(f[1], '{_INT}') THEN TRY_CAST(f[1] AS INTEGER) END AS id
      FROM l WHERE len(f) >= 4)
SELECT (row_number() OVER (ORDER BY score DESC, age, id, name))::INTEGER AS rank,
       name, score, age, id
FROM t WHERE id IS NOT NULL AND age IS NOT NULL AND score IS NOT NULL
"""

OLDEST_PEOPLE_SQL = f"""
WITH l AS (SELECT string_split(line, ',') AS f FROM people_lines),
t AS (SELECT CASE WHEN regexp_full_match(f[1], '{_INT}') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
             f[2] AS name,
             CASE WHEN regexp_full_match(f[3], '{_INT}') THEN TRY_CAST(f[3] AS INTEGER) END AS age
      FROM l WHERE len(f) >= 3)
SELECT (row_number() OVER (ORDER BY age DESC, id, name))::INTEGER AS rank, id, name, age
FROM t WHERE id IS NOT NULL AND age IS NOT NULL
ORDER BY age DESC, id, name LIMIT 3
"""

LOAD_PEOPLE_TABLE_SQL = f"""
WITH l AS (SELECT string_split(line, ' ') AS f FROM people_lines),
t AS (SELECT CASE WHEN regexp_full_match(f[1], '{_INT}') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
             {_JTRIM.format(x='f[2]')} AS name,
             CASE WHEN regexp_full_match(f[3], '{_INT}') THEN TRY_CAST(f[3] AS INTEGER) END AS age
      FROM l WHERE len(f) >= 3)
SELECT id, name, age FROM t WHERE id IS NOT NULL AND age IS NOT NULL
"""
