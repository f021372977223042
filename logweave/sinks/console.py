"""Console output: previews of batch results and of streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def show(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows; only those rows reach the driver."""
    df.show(n, truncate=False)


def print_rows(df: DataFrame, sep: str = "\t") -> int:
    """Print every row of ``df``, one partition at a time; returns the count.

    ``toLocalIterator`` fetches one partition after another, so the driver
    never holds the whole result.
    """
    count = 0
    for row in df.toLocalIterator():
        print(sep.join("" if v is None else str(v) for v in row))
        count += 1
    return count


def stream_to_console(stream: DataFrame, checkpoint: str, output_mode: str = "update",
                      rows: int = 10, every: str = "5 seconds") -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch, triggered ``every``."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("numRows", rows).option("truncate", "false")
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
