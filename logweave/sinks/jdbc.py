"""Appending results to a SQL table over JDBC.

Connection settings always come from the caller.  Spark writes each
partition in its own transaction; a failed write raises in the job, it is
never swallowed.  Appends are not idempotent: running a job twice appends its
rows twice, and a task retried after a partial commit may duplicate rows, so
the target table should carry a key if exactly-once matters.
"""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class JdbcTarget:
    """A table reachable over JDBC: URL, table name and connection properties."""
    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    write_partitions: int | None = None
    batch_size: int = 1000

    def properties(self) -> dict[str, str]:
        props = {"batchsize": str(self.batch_size)}
        for name in ("user", "password", "driver"):
            value = getattr(self, name)
            if value is not None:
                props[name] = value
        if self.write_partitions:
            props["numPartitions"] = str(self.write_partitions)
        return props


def append_rows(df: DataFrame, target: JdbcTarget) -> None:
    """Append every row of ``df`` to ``target.table``.

    ``write_partitions`` caps the number of concurrent connections (Spark
    coalesces to it before writing) so a large cluster does not overwhelm
    the database.
    """
    df.write.mode("append").jdbc(target.url, target.table, properties=target.properties())


def dated_counts(counts: DataFrame, run_date: str | datetime.date,
                 location_col: str = "province", count_col: str = "n") -> DataFrame:
    """``(location, counts, access_date)`` rows, ``access_date`` being the run date.

    The date is the day the job runs for, given by the caller, not a date
    taken from the data.
    """
    day = run_date if isinstance(run_date, datetime.date) else \
        datetime.date.fromisoformat(str(run_date))
    return counts.select(F.col(location_col).alias("location"),
                         F.col(count_col).alias("counts"),
                         F.lit(day).alias("access_date"))


def append_dated_counts(counts: DataFrame, target: JdbcTarget,
                        run_date: str | datetime.date, location_col: str = "province",
                        count_col: str = "n") -> None:
    """Append ``(location, counts, access_date)`` rows of ``counts`` to ``target``."""
    append_rows(dated_counts(counts, run_date, location_col, count_col), target)
