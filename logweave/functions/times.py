"""Parsing the clock formats found in the logs, independent of the session zone.

Each parser checks the text's shape first (with ``translate`` where the
widths are fixed, with one regular expression otherwise) and then parses it
strictly with an explicit UTC offset: impossible dates (February 30th, hour
24, second 60) give NULL instead of failing the job, and the result does not
depend on ``spark.sql.session.timeZone``.  Day and hour buckets are computed
from epoch seconds for the same reason.  Every helper refers to its input
only once or twice: Catalyst may copy a parse into a pushed-down filter,
where repeated sub-expressions are evaluated again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import col_of


def _digits_shape(text: Column, shape: str) -> Column:
    """True when ``text`` has exactly ``shape`` with ``#`` standing for any ASCII digit.

    ``translate`` maps every digit to ``#`` (and a literal ``#`` elsewhere) in
    one pass, which is much cheaper than a regular expression.
    """
    return F.translate(text, "#0123456789", "?##########") == shape


def _parse_utc(text: Column, pattern: str) -> Column:
    """Strict parse of ``text`` with ``pattern`` as a UTC wall-clock time.

    An explicit ``+0000`` offset is appended, so the instant does not depend on
    the session time zone.  The parser is strict: February 30th, hour 24 or
    second 60 give NULL.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} Z"))


def packed_time(text: Column | str) -> Column:
    """Exactly 14 digits ``yyyyMMddHHmmss`` forming a real date-time, in UTC."""
    t = col_of(text)
    return F.when(_digits_shape(t, "#" * 14), _parse_utc(t, "yyyyMMddHHmmss"))


def packed_time_prefix(text: Column | str) -> Column:
    """The first 14 characters of ``text``, 14 digits ``yyyyMMddHHmmss``, in UTC."""
    return packed_time(F.substring(col_of(text), 1, 14))


def packed_time_micros(text: Column | str) -> Column:
    """20 leading digits: ``yyyyMMddHHmmss`` plus 6 digits of microseconds."""
    head = F.substring(col_of(text), 1, 20)
    seconds = _parse_utc(F.substring(head, 1, 14), "yyyyMMddHHmmss")
    micros = F.unix_micros(seconds) + F.substring(head, 15, 6).cast("long")
    return F.when(_digits_shape(head, "#" * 20), F.timestamp_micros(micros))


# ``2024年3月5日,星期二,9:05:07``: the weekday between the first two commas is
# dropped (Spark cannot parse weekday names), numbers may or may not be padded.
LOCALIZED_RE = (r"^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,[^,]*,"
                r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z")


def localized_time(text: Column | str) -> Column:
    """Game-server time ``yyyy年M月d日,<weekday>,H:m:s`` in UTC, else NULL."""
    t = col_of(text)
    without_weekday = F.regexp_replace(t, r"^([^,]*),[^,]*,", "$1 ")
    return F.when(t.rlike(LOCALIZED_RE), _parse_utc(without_weekday, "yyyy年M月d日 H:m:s"))


def iso_time(text: Column | str, separator: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with a ``T``) forming a real date-time, in UTC."""
    t = col_of(text)
    sep = "'T'" if separator == "T" else separator
    return F.when(_digits_shape(t, f"####-##-##{separator}##:##:##"),
                  _parse_utc(t, f"yyyy-MM-dd{sep}HH:mm:ss"))


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(col_of(ts))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / 3600) * 3600)


def floor_to_seconds(ts: Column | str, step_seconds: int) -> Column:
    """An instant floored to a multiple of ``step_seconds`` since the epoch."""
    step = step_seconds * 1000000
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / step) * step)
