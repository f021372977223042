"""Writing ``(key, value)`` pairs to a key-value store, one client per task.

Each task opens one connection for its whole partition and sends ``SET``s in
pipelined batches; existing keys are overwritten.  Because ``SET`` is
idempotent, a task that is retried after an executor loss simply writes the
same pairs again.  Errors from the store fail the task and so the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _send(client, pairs: Iterable[tuple[str, str]], batch_size: int) -> None:
    pipeline = client.pipeline(transaction=False) if hasattr(client, "pipeline") else None
    pending = 0
    for key, value in pairs:
        (pipeline or client).set(key, value)
        pending += 1
        if pipeline is not None and pending >= batch_size:
            pipeline.execute()
            pending = 0
    if pipeline is not None and pending:
        pipeline.execute()


def write_key_values(df: DataFrame, key: Column | str, value: Column | str,
                     client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """``SET key value`` for every row of ``df`` through ``client_factory()``.

    ``client_factory`` is called once per partition on the executor; the
    client needs ``set(key, value)`` and may offer ``pipeline()`` (as a Redis
    client does) and ``close()``.
    """
    pairs = df.select(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"),
                      F.col(value).cast("string") if isinstance(value, str)
                      else value.cast("string"))

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            _send(client, ((r[0], r[1]) for r in rows), batch_size)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    pairs.foreachPartition(write_partition)


def delete_keys(df: DataFrame, key: str, client_factory: Callable[[], object]) -> None:
    """``DELETE key`` for every row of ``df``; keys that do not exist are ignored."""
    def delete_partition(rows) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.delete(row[0])
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    df.select(F.col(key).cast("string")).foreachPartition(delete_partition)


def redis_client_factory(host: str, port: int = 6379, db: int = 0,
                         password: str | None = None, timeout_s: float = 10.0):
    """A picklable factory making a Redis client on the executor.

    Needs the ``redis`` package on the executors; it is imported only when a
    task runs.
    """
    def make():
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is needed on the executors "
                               "to write key-value pairs") from exc
        return redis.Redis(host=host, port=port, db=db, password=password,
                           socket_timeout=timeout_s)
    return make
