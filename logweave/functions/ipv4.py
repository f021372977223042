"""Dotted IPv4 text <-> big-endian number, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import col_of

# Four dot-separated groups of 1 to 3 ASCII digits, each 0-255 (leading zeros
# allowed): a group is 250-255, 200-249, or up to three digits starting 0 or 1.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
DOTTED_QUAD_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

MAX_IPV4 = 4294967295


def ipv4_number(ip: Column | str) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a valid dotted address, else NULL.

    Valid means exactly four groups of 1-3 ASCII digits, each 0-255; blanks,
    signs, words, three or five groups and octets above 255 give NULL.  One
    regular expression validates, one split and fold computes the number.
    """
    text = col_of(ip)
    number = F.aggregate(F.split(text, r"\.", -1), F.lit(0).cast("long"),
                         lambda acc, octet: acc * 256 + octet.cast("long"))
    return F.when(text.rlike(DOTTED_QUAD_RE), number)


def ipv4_text(number: Column | str) -> Column:
    """Canonical dotted text (no leading zeros) of an IPv4 number."""
    n = col_of(number)
    return F.concat_ws(".", *[
        (F.shiftright(n, shift) % 256).cast("string") for shift in (24, 16, 8, 0)])
