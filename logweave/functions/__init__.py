"""Column expressions shared by the plans; all are built-in Spark expressions."""

from .fields import (col_of, decimal_or_null, field, field_count, int_or_null,
                     java_trim, split_fields, split_regex)
from .ipv4 import ipv4_number, ipv4_text
from .text import decode_utf8, is_utf8, word_tokens
from .times import (epoch_millis, floor_to_seconds, iso_time, localized_time,
                    packed_time, packed_time_micros, packed_time_prefix, utc_day,
                    utc_hour)
from .urls import url_host

__all__ = [
    "col_of", "decimal_or_null", "field", "field_count", "int_or_null", "java_trim",
    "split_fields", "split_regex", "ipv4_number", "ipv4_text", "decode_utf8",
    "is_utf8", "word_tokens", "epoch_millis", "floor_to_seconds", "iso_time",
    "localized_time", "packed_time", "packed_time_micros", "packed_time_prefix",
    "utc_day", "utc_hour", "url_host",
]
