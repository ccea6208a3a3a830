"""Fetching URL tables and summarising what came back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.functions.payload import array_elements
from atlaspark.sources.http import fetch_urls


def fetch_and_count(urls: DataFrame, url_col: str = "url", allow_local_files: bool = False,
                    concurrency: int = 4, timeout: float = 10.0, transport=None) -> DataFrame:
    """Fetch every row's URL and count the records of each payload.

    Adds ``ok`` (a response or file was read), ``n_records`` (elements of a
    body that is one complete JSON array, else NULL) and ``error`` (NULL when
    ok).  One row per input row, failures included.  Local-file URLs are
    refused unless ``allow_local_files``.
    """
    schemes = ("http", "https", "file") if allow_local_files else ("http", "https")
    fetched = fetch_urls(urls, url_col=url_col, concurrency=concurrency, timeout=timeout,
                         allowed_schemes=schemes, transport=transport)
    keep = [F.col(f"`{c}`") for c in urls.columns]
    return fetched.select(
        *keep,
        F.col("ok"),
        F.when(F.col("ok"), F.size(array_elements(F.col("body")))).cast("int").alias("n_records"),
        F.when(~F.col("ok"), F.coalesce(F.col("error"), F.lit("fetch failed"))).alias("error"),
    )
