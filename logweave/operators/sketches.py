"""Bounded-memory summaries: distinct counts and heavy hitters.

Both use Spark's built-in DataSketches aggregates, which merge partial
sketches map-side, so no value list ever reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL with 2^14 buckets: relative standard error about 0.8%.
DEFAULT_HLL_LG_K = 14


def approx_distinct(value: Column | str, lg_k: int = DEFAULT_HLL_LG_K) -> Column:
    """Estimated distinct non-null values, exactly 0 when there are none."""
    c = F.col(value) if isinstance(value, str) else value
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    return F.when(F.count(c) == 0, F.lit(0).cast("long")).otherwise(estimate.cast("long"))


# Frequent-items sketch size.  Its error is at most 3.5 / map size of the
# total count, with the map size the power of two at or above this number.
DEFAULT_ITEMS_TRACKED = 10000


def heavy_hitters(df: DataFrame, item: str, k: int = 100,
                  min_share: float = 0.01,
                  items_tracked: int = DEFAULT_ITEMS_TRACKED) -> DataFrame:
    """Items whose estimated count reaches ``min_share`` of all rows, at most k.

    Returns ``(item, n_est, total)``.  The frequent-items sketch reports an
    upper bound: ``count <= n_est <= count + total * 3.5 / map_size``.  Every
    item at or above the share is kept; no item far below it can pass.
    """
    summary = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(`{item}`, {k}, {items_tracked})").alias("top"))
    rows = summary.select("total", F.explode_outer("top").alias("t"))
    return (rows.where(F.col("t").isNotNull())
            .select(F.col("t.item").alias(item), F.col("t.count").cast("long").alias("n_est"),
                    "total")
            .where(F.col("n_est") >= F.col("total") * F.lit(min_share)))
