"""Shared status code and URL helpers for data fetched over HTTP."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, regexp_extract, when


def fetch_succeeded(http_status: Column) -> Column:
    """Check whether a response was received without a client or server error. Never null."""
    return http_status.isNotNull() & (http_status < 400)


def site_origin(url: Column) -> Column:
    """Extract a URL's ``scheme://host`` prefix, or an empty string if it has none."""
    return regexp_extract(url, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)


def absolute_link(href: Column, origin: Column) -> Column:
    """Prepend the origin to a link that does not start with ``http``.

    This uses plain concatenation instead of URL resolution because links are the keys of stored
    articles, and existing keys were built this way.
    """
    return when(href.startswith("http"), href).otherwise(concat(origin, href))
