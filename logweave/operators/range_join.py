"""Point-in-interval lookup (an IPv4 address in a table of address ranges).

Spark plans ``point BETWEEN lo AND hi`` as a nested-loop join.  Here every
range is exploded over the fixed-width buckets it touches (``number >> bits``)
so the lookup becomes an equi-join on the bucket plus the ``BETWEEN`` check,
which Spark runs as a hash join.  For disjoint ranges the exploded table holds
at most ``ranges + 2**(32 - bits)`` rows.

The range side is broadcast only after its exploded row count has been
measured and found below ``broadcast_max_rows``; otherwise both sides are
shuffled on the bucket and AQE's skew handling splits hot buckets.

Overlaps are found per bucket as well: any two overlapping ranges share a
bucket, so sorting each bucket's ranges by start and comparing neighbours
finds every overlapping range without one global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ipv4 import MAX_IPV4

DEFAULT_BUCKET_BITS = 16
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


class OverlappingRangesError(ValueError):
    """Raised when a lookup table has ranges that share addresses."""


def _clamped(rules: DataFrame, lo: str, hi: str) -> DataFrame:
    """Usable ranges clipped to the IPv4 space; reversed or empty ones removed."""
    lo_c = F.greatest(F.col(lo), F.lit(0))
    hi_c = F.least(F.col(hi), F.lit(MAX_IPV4))
    return (rules.withColumn("_lo", lo_c).withColumn("_hi", hi_c)
            .where(F.col("_lo") <= F.col("_hi")))


def explode_buckets(rules: DataFrame, lo: str, hi: str,
                    bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket touched), with the bucket in ``_bucket``."""
    clamped = _clamped(rules, lo, hi)
    return clamped.withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright("_lo", bucket_bits),
                             F.shiftright("_hi", bucket_bits))))


def exploded_row_count(rules: DataFrame, lo: str, hi: str,
                       bucket_bits: int = DEFAULT_BUCKET_BITS) -> int:
    """Rows the exploded table will have, measured without building it."""
    clamped = _clamped(rules, lo, hi)
    span = (F.shiftright("_hi", bucket_bits) - F.shiftright("_lo", bucket_bits) + 1)
    total = clamped.agg(F.coalesce(F.sum(span), F.lit(0)).alias("n")).first()
    return int(total["n"])


def _flag_overlaps(rules: DataFrame, lo: str, hi: str, keys: list[str],
                   bucket_bits: int) -> DataFrame:
    """Exploded ranges with ``_overlap``: True when another range shares an address."""
    exploded = explode_buckets(rules.select(*dict.fromkeys(keys + [lo, hi])), lo, hi,
                               bucket_bits)
    order = [F.col("_lo"), F.col("_hi")] + [F.col(k) for k in keys]
    w = Window.partitionBy("_bucket").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    overlap = ((F.max("_hi").over(before) >= F.col("_lo"))
               | (F.lead("_lo").over(w) <= F.col("_hi")))
    return exploded.withColumn("_overlap", F.coalesce(overlap, F.lit(False)))


def overlapping_ranges(rules: DataFrame, lo: str, hi: str, keys: list[str],
                       bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Ranges sharing at least one address with another range (both are listed).

    Returns the distinct ``keys`` plus ``lo`` and ``hi`` of every such range.
    """
    flagged = _flag_overlaps(rules, lo, hi, keys, bucket_bits)
    return flagged.where("_overlap").select(*dict.fromkeys(keys + [lo, hi])).distinct()


def checked_exploded_rows(rules: DataFrame, lo: str, hi: str, keys: list[str],
                          bucket_bits: int = DEFAULT_BUCKET_BITS) -> int:
    """Rows of the exploded range table, after checking that no ranges overlap.

    One pass over the exploded table yields both figures; overlapping ranges
    raise ``OverlappingRangesError`` (a join would count their points twice),
    with a few examples fetched only on that error path.
    """
    flagged = _flag_overlaps(rules, lo, hi, keys, bucket_bits)
    row = flagged.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("_overlap"), 1)).alias("overlaps")).first()
    if row["overlaps"]:
        sample = overlapping_ranges(rules, lo, hi, keys, bucket_bits).limit(5).collect()
        shown = ", ".join(f"[{r[lo]}, {r[hi]}]" for r in sample)
        raise OverlappingRangesError(f"lookup ranges overlap, e.g. {shown}")
    return int(row["rows"])


def range_lookup(facts: DataFrame, point: Column | str, rules: DataFrame,
                 lo: str, hi: str, payload: list[str], how: str = "inner",
                 bucket_bits: int = DEFAULT_BUCKET_BITS,
                 broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                 check_disjoint: bool = True, rule_keys: list[str] | None = None,
                 matched_col: str | None = None) -> DataFrame:
    """Attach ``payload`` of the range containing ``point`` to every fact row.

    ``how="inner"`` drops facts in no range, ``how="left"`` keeps them with
    NULL payload (and ``matched_col`` False when given).  Ranges must be
    disjoint; that is checked first unless ``check_disjoint`` is False.
    """
    if check_disjoint:
        exploded_rows = checked_exploded_rows(rules, lo, hi, rule_keys or [lo, hi],
                                              bucket_bits)
    else:
        exploded_rows = exploded_row_count(rules, lo, hi, bucket_bits)
    point_col = F.col(point) if isinstance(point, str) else point
    right = explode_buckets(rules.select(lo, hi, *payload), lo, hi, bucket_bits)
    right = right.select(F.col("_bucket").alias("_rb"), F.col("_lo").alias("_rlo"),
                         F.col("_hi").alias("_rhi"),
                         *[F.col(p).alias(f"_r_{p}") for p in payload])
    if matched_col:
        right = right.withColumn("_r_matched", F.lit(True))
    if exploded_rows <= broadcast_max_rows:
        right = F.broadcast(right)
    left = facts.withColumn("_pt", point_col).withColumn(
        "_lb", F.shiftright("_pt", bucket_bits))
    cond = ((F.col("_lb") == F.col("_rb"))
            & (F.col("_pt") >= F.col("_rlo")) & (F.col("_pt") <= F.col("_rhi")))
    joined = left.join(right, cond, how)
    out = [F.col(c) for c in facts.columns]
    out += [F.col(f"_r_{p}").alias(p) for p in payload]
    if matched_col:
        out.append(F.coalesce(F.col("_r_matched"), F.lit(False)).alias(matched_col))
    return joined.select(*out)
