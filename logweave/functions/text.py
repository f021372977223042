"""Text helpers: UTF-8 decoding and the word tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import col_of


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(col_of(value).cast("string"))


def word_tokens(line: Column | str) -> Column:
    """Tokens of a line split at single spaces, with Java ``split`` semantics.

    A line of spaces only gives no token.  Otherwise trailing spaces are
    dropped and the line is split at every space, so a leading or doubled
    space yields an empty token and the empty line yields one empty token.
    Nothing else is normalized: case, tabs, punctuation and Unicode form are
    kept as they are.
    """
    text = col_of(line)
    trimmed = F.rtrim(text)
    spaces_only = (trimmed == "") & (F.length(text) > 0)
    return F.when(spaces_only, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))
