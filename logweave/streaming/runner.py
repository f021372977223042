"""Running streaming queries and keeping their results as tables.

Results go through ``foreachBatch`` into a folder with one sub-folder per
micro-batch id.  A batch that is retried after a failure overwrites its own
folder, so the output is exactly-once even though the writer is not
transactional.  Two readers turn that log into a table:

* ``RunningTable`` for update-mode aggregations: the newest row of each key is
  its current value (running counts, open windows).  Old batches are folded
  into snapshots, so neither a batch nor a reader has to go through all of them;
* ``sum_per_key`` for per-batch counts: the batches' partial counts added up.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import finished_folders

BATCH_COL = "batch_id"


def batch_folder_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                        on_batch: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``.

    ``transform`` turns the micro-batch into the rows to keep; ``on_batch``
    receives them as well (console preview, alert writer).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")
        if on_batch is not None:
            written = batch.sparkSession.read.parquet(f"{path}/{BATCH_COL}={batch_id}")
            on_batch(written, batch_id)
    return write


def start(stream: DataFrame, checkpoint: str, writer, output_mode: str = "update",
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``writer`` (a foreachBatch function) with a checkpoint.

    ``trigger`` defaults to ``availableNow``: read what is there, then stop.
    Pass ``{"processingTime": "5 seconds"}`` for a long-running job.
    """
    w = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(writer))
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def finish(query: StreamingQuery) -> None:
    """Wait until a query ends; raise the error that ended it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(stream: DataFrame, checkpoint: str, writer, output_mode: str = "update",
               name: str | None = None) -> None:
    """Process everything available now, then return."""
    finish(start(stream, checkpoint, writer, output_mode, None, name))


class RunningTable(NamedTuple):
    """The current values of a streaming aggregation, kept under ``path``.

    Every ``fold_every`` batches the last snapshot and the batches since then are
    merged to a new snapshot in ``<path>/_folded/<batch id>``.
    """

    path: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    fold_every: int = 50

    def writer(self, on_batch: Callable[[DataFrame, int], None] | None = None):
        """A ``foreachBatch`` function for an update-mode query."""
        write = batch_folder_writer(self.path, None, on_batch)

        def write_and_fold(batch: DataFrame, batch_id: int) -> None:
            write(batch, batch_id)
            if (batch_id + 1) % self.fold_every == 0:
                spark = batch.sparkSession
                self._merge(spark, batch_id).write.mode("overwrite").parquet(f"{self.path}/_folded/{batch_id}")
        return write_and_fold

    def _parts(self, spark: SparkSession, last: int | None = None) -> tuple[str | None, list[str]]:
        """The newest snapshot before batch ``last``, and the folders of the batches after it."""
        def number(folder: str) -> int:
            return int(folder.rstrip("/").split("/")[-1].split("=")[-1])

        folded = [f for f in finished_folders(spark, f"{self.path}/_folded/*") if last is None or number(f) < last]
        snapshot = max(folded, key=number, default=None)
        after = -1 if snapshot is None else number(snapshot)
        # While the job runs, the batches since the snapshot are known by number; no listing of all is needed.
        names = "*" if last is None or snapshot is None else f"{{{','.join(map(str, range(after + 1, last + 1)))}}}"
        return snapshot, [f for f in finished_folders(spark, f"{self.path}/{BATCH_COL}={names}")
                          if number(f) > after and (last is None or number(f) <= last)]

    def _merge(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        snapshot, batches = self._parts(spark, last)
        columns = [*self.keys, *self.values]
        rows = None if snapshot is None else spark.read.parquet(snapshot).select(*columns, F.lit(-1).alias(BATCH_COL))
        if batches or rows is None:
            newer = (spark.read.option("basePath", self.path).parquet(*batches or [self.path])
                     .select(*columns, F.col(BATCH_COL).cast("int")))
            rows = newer if rows is None else rows.unionByName(newer)
        newest = F.max_by(F.struct(*self.values), F.col(BATCH_COL)).alias("_v")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest values of every key."""
        return self._merge(spark)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """For every key, the values written by the newest batch."""
    return RunningTable(path, tuple(keys), tuple(values)).read(spark)


def sum_per_key(spark: SparkSession, path: str, keys: list[str], value: str) -> DataFrame:
    """For every key, the sum of ``value`` over all batches."""
    return spark.read.parquet(path).groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
