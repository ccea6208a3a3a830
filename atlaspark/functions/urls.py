"""URL validation as JVM-side Column expressions.

A URL is trimmed of surrounding white space.  If it has the form
``scheme://host`` followed by nothing or by text starting with ``/``, ``?``
or ``#``, the scheme and host are lower-cased and the rest is kept as is;
otherwise the trimmed text is kept unchanged.  Only ``http`` and ``https``
URLs with a non-empty host are allowed, so a URL table cannot make executors
read local files or other protocols.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_FORM = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$"
DEFAULT_SCHEMES = ("http", "https")


def trimmed(url: Column) -> Column:
    return F.regexp_replace(url, r"^\s+|\s+$", "")


def url_parts(url: Column) -> tuple[Column, Column, Column, Column]:
    """``(matches, scheme, host, rest)`` of a trimmed URL."""
    t = trimmed(url)
    matches = F.coalesce(F.regexp_like(t, F.lit(URL_FORM)), F.lit(False))
    scheme = F.lower(F.regexp_extract(t, URL_FORM, 1))
    host = F.lower(F.regexp_extract(t, URL_FORM, 2))
    rest = F.regexp_extract(t, URL_FORM, 3)
    return matches, scheme, host, rest


def normalize_url(url: Column) -> Column:
    matches, scheme, host, rest = url_parts(url)
    return F.when(url.isNull(), F.lit(None).cast("string")).when(
        matches, F.concat(scheme, F.lit("://"), host, rest)
    ).otherwise(trimmed(url))


def url_allowed(url: Column, schemes=DEFAULT_SCHEMES) -> Column:
    matches, scheme, host, _ = url_parts(url)
    ok = matches & scheme.isin(list(schemes)) & (host != "")
    return F.coalesce(url.isNotNull() & ok, F.lit(False))
