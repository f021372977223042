"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result no longer depends on the plan behind it, and survives the loss
    of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _ByValue:
    """Pickles an object together with its class, and unpickles to the object itself."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class executors may not have installed.

    A Python worker unpacks it once and keeps it for its next tasks.
    """
    return spark.sparkContext.broadcast(_ByValue(value))


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row, 0 to folds - 1: crc32 of its id as text.  Null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
