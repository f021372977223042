"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .fields import col_of

# A scheme (a letter, then letters, digits, '+', '.' or '-'), '://', an
# optional 'user@' part, then the host up to the first '/', '?', '#' or ':'.
# Unlike a strict URL parser this keeps case, underscores in the host and
# spaces further along the path.
HOST_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def url_host(url: Column | str) -> Column:
    """Host of a URL with a scheme, case kept; NULL without a scheme or host."""
    host = F.regexp_extract(col_of(url), HOST_RE, 1)
    return F.when(host != "", host)
