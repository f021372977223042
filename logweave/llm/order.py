"""Split a table into consecutive blocks by id, for work that follows the ids' order."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import shuffle_partitions


def with_block(rows: DataFrame, id_column: str) -> DataFrame:
    """Add ``block``, which never falls as the numeric id rises.

    Blocks hold about equally many rows, one block per shuffle partition.
    Equal ids share a block.  Null ids are in block -1, before all others.
    """
    number = F.col(id_column).cast("double")
    blocks = shuffle_partitions(rows)
    cuts = rows.select(number.alias("id")).approxQuantile(
        "id", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks)) if blocks > 1 else []
    if not cuts:
        return rows.withColumn("block", F.when(F.col(id_column).isNull(), -1).otherwise(0))
    bucketizer = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")],
                            inputCol="block_key", outputCol="block", handleInvalid="keep")
    placed = bucketizer.transform(rows.withColumn("block_key", F.coalesce(number, F.lit(0.0))))
    return placed.withColumn("block", F.when(F.col(id_column).isNull(), -1)
                             .otherwise(F.col("block")).cast("int")).drop("block_key")
