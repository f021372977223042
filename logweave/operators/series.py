"""Events in time order: neighbours, and how many intervals run at once.

Both operators cut time into pieces first, so that a key that holds much of
the data is spread over many tasks: only one small row per key and piece ever
has to meet the others of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_pairs(events: DataFrame, keys: list[str], order: list[str], piece: Column) -> DataFrame:
    """``(*keys, earlier, later)``: every event of a key with the one that follows it.

    Events go by the columns ``order``, ascending; ``earlier`` and ``later`` are
    structs of these.  Repeated events count once.  ``piece`` must never fall along
    the order; each piece of a key is sorted on its own, and the last event of a
    piece meets the first of the key's next one.
    """
    events = events.select(*keys, *order).distinct()
    rows = events.select(*keys, piece.alias("_piece"), F.struct(*order).alias("later"))
    earlier = F.lag("later").over(Window.partitionBy(*keys, "_piece").orderBy("later"))
    within = rows.select(*keys, earlier.alias("earlier"), "later")
    ends = rows.groupBy(*keys, "_piece").agg(F.min("later").alias("later"), F.max("later").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))
    across = ends.select(*keys, before.alias("earlier"), "later")
    return within.unionByName(across).where(F.col("earlier").isNotNull())


def occupancy(intervals: DataFrame, who: str, unit_seconds: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """How many visitors there were per key and time unit, for how long, and how many at once.

    ``intervals`` has ``*keys``, ``who``, and whole epoch seconds ``start`` and ``end`` (not
    included, later than ``start``).  An interval counts in each unit it touches with its
    part there.  Returns ``(*keys, unit, visitors, seconds, peak, peak_at)``, with
    ``unit`` and ``peak_at``, the first second of the peak, as epoch seconds.

    The peak is a running sum over the seconds at which anything starts or ends,
    so a task sorts at most one row per second of a unit.
    """
    first, last = F.floor(F.col("start") / unit_seconds), F.floor((F.col("end") - 1) / unit_seconds)
    parts = intervals.select(*keys, who, "start", "end", F.explode(F.sequence(first, last)).alias("_n")).select(
        *keys, who, (F.col("_n") * unit_seconds).alias("unit"),
        F.greatest("start", F.col("_n") * unit_seconds).alias("start"),
        F.least("end", (F.col("_n") + 1) * unit_seconds).alias("end"))
    group = [*keys, "unit"]
    totals = (parts.groupBy(*group, who).agg(F.sum(F.col("end") - F.col("start")).alias("s"))
              .groupBy(*group).agg(F.count(F.lit(1)).alias("visitors"), F.sum("s").alias("seconds")))
    changes = parts.select(*group, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("by")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")))).alias("c"))
    running = F.sum("by").over(Window.partitionBy(*group).orderBy("at"))
    peaks = (changes.groupBy(*group, F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
             .select(*group, F.struct(running.alias("n"), (-F.col("at")).alias("before")).alias("load"))
             .groupBy(*group).agg(F.max("load").alias("top")))
    matches = [totals[name].eqNullSafe(peaks[name]) for name in group]
    return totals.join(peaks, matches).select(
        *[totals[name] for name in group], "visitors", "seconds", F.col("top.n").alias("peak"),
        (-F.col("top.before")).alias("peak_at"))
