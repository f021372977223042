"""Running request counts per province over a stream of access-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import field, ipv4_number, split_fields
from ..operators.range_join import range_lookup
from ..plans.geo import RULE_KEYS
from ..session import scratch_path
from ..sources.streams import LINE_SCHEMA, stream_table
from ..sources.tables import read_table
from . import runner


def province_counts(lines: DataFrame, rules: DataFrame, line_col: str = "line") -> DataFrame:
    """Streaming ``(province, n)``: each line looked up in the static range table.

    The range table is checked for overlaps and broadcast (after its size is
    measured) once when the query starts; the join runs map-side in every
    micro-batch and only the per-province counts are kept as state.
    """
    nums = lines.select(ipv4_number(field(split_fields(line_col, "|"), 1)).alias("ip_num")) \
        .where(F.col("ip_num").isNotNull())
    located = range_lookup(nums, "ip_num", rules, "start_num", "end_num", ["province"],
                           rule_keys=RULE_KEYS)
    return located.groupBy("province").agg(F.count(F.lit(1)).alias("n"))


def run_province_counts(lines: DataFrame, rules: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None):
    """Emit every updated province after each batch into ``output``."""
    return runner.start(province_counts(lines, rules), checkpoint, province_table(output).writer(), "update", trigger)


def province_table(output: str) -> runner.RunningTable:
    """The stored running counts per province."""
    return runner.RunningTable(output, ("province",), ("n",))


def stream_requests_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access table replayed as a stream; final running count per province."""
    lines = stream_table(spark, f"{tables_dir.rstrip('/')}/access_lines.parquet", LINE_SCHEMA)
    rules = read_table(spark, tables_dir, "ip_rules")
    out, ckpt = scratch_path(spark, "province-counts"), scratch_path(spark, "province-ckpt")
    runner.finish(run_province_counts(lines, rules, out, ckpt))
    return province_table(out).read(spark)
