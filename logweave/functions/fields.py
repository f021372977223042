"""Splitting delimited lines into fields and typing the fields.

Every helper returns a Column built from Spark's own expressions, so the
parsing runs inside whole-stage code generation and Catalyst can prune and
push down around it.  Fields are zero-based.  A missing field is NULL rather
than an error, so one short line never fails a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments for text that must be a whole number.  Java's ``$`` also
# matches before a final line break, so ``\z`` anchors the true end.
SIGNED_INT_RE = r"^[+-]?[0-9]+\z"
DIGITS_RE = r"^[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty fields.

    The limit of -1 keeps trailing empty fields, so ``a|b|`` has three.
    """
    return F.split(col_of(line), re.escape(delimiter), -1)


def split_regex(line: Column | str, pattern: str) -> Column:
    """Split at every match of a regular expression, keeping empty fields."""
    return F.split(col_of(line), pattern, -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` of an array of fields, NULL when the line is shorter."""
    return F.get(col_of(fields), F.lit(index))


def field_count(fields: Column | str) -> Column:
    return F.size(col_of(fields))


def int_or_null(text: Column | str, type_name: str = "int") -> Column:
    """An optional sign and ASCII digits within the type's range, else NULL.

    Spark's cast would also accept surrounding blanks; the pattern does not.
    """
    t = col_of(text)
    return F.when(t.rlike(SIGNED_INT_RE), t.try_cast(type_name))


def java_trim(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, like Java's trim.

    Spark's ``trim`` removes spaces only; this also removes tabs, carriage
    returns and other control characters.
    """
    return F.regexp_replace(col_of(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def decimal_or_null(text: Column | str, precision: int = 9, scale: int = 6) -> Column:
    """Plain decimal text (optional sign, digits, optional fraction) as a decimal."""
    t = col_of(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
                  t.try_cast(f"decimal({precision},{scale})"))
