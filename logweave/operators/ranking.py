"""Ordering operators: per-group top-n, global top-k and a distributed global rank.

Ties never extend a list: callers pass a complete ordering that ends in a
unique column, and ``row_number`` numbers the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n by ``order``.

    Spark plans the ``row_number() <= n`` filter with ``WindowGroupLimit``
    before and after the shuffle, so a hot group is cut to ``n`` rows in every
    map task instead of being shuffled whole into one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those meet in the final merge, so the
    numbering afterwards runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..N by ``order`` without gathering the table in one task.

    The rows are range-partitioned and sorted in parallel, then written to the
    checkpoint folder so that partition contents are fixed.  Each row's number
    is the count of rows in earlier partitions plus its position in its own
    partition (read from ``monotonically_increasing_id``, whose lower 33 bits
    count rows within a partition).  Only one count per partition is combined
    across partitions.
    """
    spark = df.sparkSession
    from ..session import shared_dir
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    numbered = (ranged
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"))
    # One row per partition: a proven, tiny broadcast.
    ranked = numbered.join(F.broadcast(offsets), "_pid")
    return ranked.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(rank_col))
