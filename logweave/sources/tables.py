"""Batch readers for the raw log tables and text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: jobs read only the
    columns they use.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def existing_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in name order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write finished (they hold ``_SUCCESS``), in name order."""
    return [mark.removesuffix("/_SUCCESS") for mark in existing_folders(spark, f"{pattern}/_SUCCESS")]


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """One row per line of a text file or of every file in a folder.

    Both LF and CRLF line ends are accepted; the line separator is not part of
    the value.
    """
    return spark.read.text(path).withColumnRenamed("value", line_col)


def read_delimited_rows(spark: SparkSession, path: str, columns: list[str],
                        delimiter: str) -> DataFrame:
    """A header-less delimited text file as string columns, without quoting.

    Used for small reference files (the station table); ``columns`` names the
    fields in order and extra fields are ignored.
    """
    from ..functions.fields import field, split_fields
    from pyspark.sql import functions as F
    lines = read_lines(spark, path)
    parts = split_fields("line", delimiter)
    return lines.select(*[field(parts, i).alias(c) for i, c in enumerate(columns)]) \
        .where(F.col(columns[0]).isNotNull())


# Fields of the pipe-separated IPv4 rule file, by position:
# start_ip|end_ip|start_num|end_num|continent|country|province|city|district|isp|area_code
RULE_FILE_FIELDS = {"start_ip": 0, "end_ip": 1, "start_num": 2, "end_num": 3,
                    "continent": 4, "country": 5, "province": 6, "city": 7,
                    "isp": 9, "area_code": 10}


def read_ip_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """The pipe-separated IPv4 rule file as the columns of the rule table.

    A line without four fields or with an unreadable range number stops the
    job and is shown in the error: dropping it would lose its requests.
    """
    from ..functions.fields import field, int_or_null, split_fields
    from pyspark.sql import functions as F
    f = read_lines(spark, path).select("line", split_fields("line", "|").alias("f"))
    bad = F.raise_error(F.concat(F.lit("unreadable address rule: "), "line")).cast("bigint")
    cols = []
    for name, i in RULE_FILE_FIELDS.items():
        c = field("f", i)
        if name in ("start_num", "end_num"):
            c = F.coalesce(int_or_null(c, "bigint"), bad)
        cols.append(c.alias(name))
    return f.select(*cols)
