"""Fetching URLs concurrently on executors.

:func:`fetch_urls` runs inside ``mapInPandas``: every task fetches its own
slice of the URL table with a small thread pool (``concurrency`` requests in
flight per task), so peak load on an endpoint is running tasks x
``concurrency``.  One result row is produced per input row, in input order,
repeats and failures included.  Schemes are checked before any request; local
files (``file``) must be allowed explicitly.

The transport is injectable: a callable ``(url, timeout) -> (status,
content_type, body)`` that raises on transport failure.  The default one
uses ``urllib`` and reads ``http``, ``https`` and ``file`` URLs.  It follows
redirects only to allowed schemes, and never to local files.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator, Optional, Tuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str, float], Tuple[Optional[int], Optional[str], Optional[str]]]

RESULT_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
]


class _AllowedRedirects(urllib.request.HTTPRedirectHandler):
    """Follows redirects to the given schemes; any other one is left as the response."""

    def __init__(self, schemes):
        self.schemes = schemes

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if _scheme(newurl) in self.schemes:
            return super().redirect_request(req, fp, code, msg, headers, newurl)


def _decoded(raw: bytes, headers) -> str:
    """The text of a body in its declared charset; in UTF-8 if none, or no known one, is declared."""
    charset = headers.get_content_charset() if headers else None
    try:
        return raw.decode(charset or "utf-8", errors="replace")
    except (LookupError, ValueError):
        return raw.decode("utf-8", errors="replace")


def url_opener(schemes=("http", "https"), handlers=()) -> urllib.request.OpenerDirector:
    """An opener for any number of requests; making one loads the trusted certificates."""
    return urllib.request.build_opener(_AllowedRedirects(schemes), *handlers)


def urllib_transport(url: str, timeout: float, schemes=("http", "https"), handlers=(), opener=None):
    """GET ``url``; returns ``(status, content_type, body)``.

    HTTP error statuses are returned, not raised, and so are those of redirects
    to other than the given ``schemes``; transport failures raise.  Local files
    have no status (``None``).  ``handlers`` are further ``urllib`` handlers,
    such as one for a proxy.  An ``opener`` made before takes the place of both.
    """
    req = urllib.request.Request(url, method="GET", headers={"Accept": "application/json"})
    opener = opener or url_opener(schemes, handlers)
    try:
        with opener.open(req, timeout=timeout) as resp:
            raw, status, headers = resp.read(), getattr(resp, "status", None), resp.headers
    except urllib.error.HTTPError as err:
        raw, status, headers = err.read() if err.fp is not None else b"", err.code, err.headers
    if url.lower().startswith("file:"):
        status = None
    return status, headers.get("Content-Type") if headers else None, _decoded(raw, headers)


class UrllibTransport:
    """:func:`urllib_transport` with one opener for all its requests.

    The opener is made at the first request and stays behind when this is pickled.
    """

    def __init__(self, schemes=("http", "https")):
        self.schemes, self.opener = schemes, None

    def __call__(self, url: str, timeout: float):
        self.opener = self.opener or url_opener(self.schemes)
        return urllib_transport(url, timeout, opener=self.opener)

    def __getstate__(self) -> dict:
        return {"schemes": self.schemes, "opener": None}


def _scheme(url: str) -> str:
    head, sep, _ = url.partition("://")
    if not sep:
        head, sep, _ = url.partition(":")
    return head.strip().lower() if sep else ""


def fetch_one(url, transport: Transport, timeout: float, schemes) -> dict:
    """Fetch one URL into a result dict; never raises."""
    start = time.monotonic()
    if url is None:
        return {"ok": False, "status": None, "content_type": None, "body": None,
                "error": "no url", "elapsed_ms": 0}
    url = url.strip()
    scheme = _scheme(url)
    if scheme not in schemes:
        return {"ok": False, "status": None, "content_type": None, "body": None,
                "error": f"scheme not allowed: {scheme or url[:20]!r}", "elapsed_ms": 0}
    try:
        status, ctype, body = transport(url, timeout)
        ok = status is None or 200 <= status <= 299
        error = None if ok else f"http status {status}"
    except Exception as exc:
        status, ctype, body, ok = None, None, None, False
        error = f"{type(exc).__name__}: {exc}"
    elapsed = int((time.monotonic() - start) * 1000)
    return {"ok": ok, "status": status, "content_type": ctype, "body": body,
            "error": error, "elapsed_ms": elapsed}


def fetch_urls(
    df: DataFrame,
    url_col: str = "url",
    concurrency: int = 4,
    timeout: float = 10.0,
    allowed_schemes=("http", "https"),
    transport: Transport | None = None,
    on_error: str = "keep",
    slice_size: int = 64,
) -> DataFrame:
    """Fetch ``url_col`` of every row; add ok, status, content_type, body,
    error and elapsed_ms.  One output row per input row, in order.

    ``on_error='keep'`` returns failures as rows with ``error`` set;
    ``on_error='raise'`` fails the task (and so the job) on the first one.
    At most ``slice_size`` responses are held in memory per task at a time.
    """
    if on_error not in ("keep", "raise"):
        raise ValueError("on_error must be 'keep' or 'raise'")
    schema = T.StructType(list(df.schema.fields) + RESULT_FIELDS)
    schemes = tuple(s.lower() for s in allowed_schemes)
    transport = transport or UrllibTransport(schemes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                # Fetch and emit in small slices: bodies can be megabytes each,
                # so memory per task stays bounded whatever the batch size.
                for start in range(0, len(batch), slice_size):
                    pdf = batch.iloc[start:start + slice_size]
                    urls = pdf[url_col].tolist()
                    results = list(pool.map(lambda u: fetch_one(u, transport, timeout, schemes), urls))
                    if on_error == "raise":
                        failed = [(u, r["error"]) for u, r in zip(urls, results) if not r["ok"]]
                        if failed:
                            raise RuntimeError(f"fetch failed for {failed[0][0]!r}: {failed[0][1]}")
                    out = pdf.copy()
                    for field in RESULT_FIELDS:
                        out[field.name] = [r[field.name] for r in results]
                    out["status"] = out["status"].astype("Int32")
                    out["elapsed_ms"] = out["elapsed_ms"].astype("Int32")
                    yield out

    return df.mapInPandas(run, schema)


def _ship_by_value() -> None:
    """Pickle this module's functions by value so executors need not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
