"""Jobs that read endpoints page by page or within the limits of their hosts.

``served_pages`` records what each URL answered since when, so these jobs also run
where the hosts can't be reached: the newest recorded answer stands in for the host.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.functions.payload import record_count, status_ok
from atlaspark.functions.urls import normalize_url, url_allowed, url_parts
from atlaspark.operators.columns import compute_once
from atlaspark.operators.current import latest_per_key
from atlaspark.session import new_work_dir
from atlaspark.sources import payloads, tables
from atlaspark.sources.host_limits import fetch_in_lanes

ANSWER_SECONDS = 0.02


def polled_urls(endpoints: DataFrame) -> DataFrame:
    """The distinct normalised URLs (url) of active endpoints that may be fetched."""
    return endpoints.where(F.col("active") & url_allowed(F.col("url"))).select(normalize_url(F.col("url")).alias("url")).distinct()


def counted_pages(pages: DataFrame) -> DataFrame:
    """The pages with their number of records in place of the body."""
    return compute_once(pages, n_records=record_count(F.col("http_status"), F.col("body"))).drop("body")


def newest_answers(pages: DataFrame) -> DataFrame:
    """(url, page_id, http_status, next_url, n_records): each URL's newest answer."""
    newest = latest_per_key(counted_pages(pages), ["url"], ["served_from", "page_id"])
    return newest.select("url", "page_id", "http_status", "next_url", "n_records")


def follow_links(start: DataFrame, request: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Request the URLs of ``start`` and whatever their answers link to, each URL once.

    ``request`` turns rows (url) into rows with at least (url, http_status, next_url).
    Every round requests the URLs that are one link further away and writes the answers
    to ``folder``, which is also the record of the URLs visited.  It ends when a round
    finds no new one, so loops of links do no harm.  Returns the answers with ``depth``,
    the fewest links from a start URL.
    """
    spark, frontier, depth = start.sparkSession, start.select("url").distinct(), 0
    while True:
        request(frontier).write.parquet(f"{folder}/depth={depth}")
        answers = spark.read.parquet(f"{folder}/depth={depth}")
        if answers.isEmpty():
            break
        links = answers.where(status_ok(F.col("http_status")) & url_allowed(F.col("next_url")))
        links = links.select(normalize_url(F.col("next_url")).alias("url")).distinct()
        frontier, depth = links.join(spark.read.parquet(folder).select("url"), "url", "left_anti"), depth + 1
    return spark.read.schema(answers.schema.add("depth", T.IntegerType())).parquet(folder)


def crawl(endpoints: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """(url, depth, page_id, http_status, n_records) of every page behind the active endpoints.

    The typed records of the usable pages are written to ``{folder}/records``.
    """
    spark = endpoints.sparkSession
    newest_answers(pages).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    visited = follow_links(polled_urls(endpoints), lambda urls: urls.join(answers, "url", "left"), f"{folder}/visited")
    usable = visited.where("n_records IS NOT NULL").select("page_id")
    bodies = pages.select("page_id", "http_status", "body").join(usable, "page_id", "left_semi")
    records = payloads.split_payloads(bodies, keep=("page_id",), out="record", objects_only=True)
    payloads.apply_schema(records, "record").write.parquet(f"{folder}/records")
    return visited.select("url", "depth", "page_id", "http_status", "n_records")


def crawl_paged_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl(tables.endpoints(spark, tables_dir), tables.served_pages(spark, tables_dir), new_work_dir(spark, "crawl"))


def wait_for_answer(url: str) -> dict:
    """Takes as long as a quick host."""
    time.sleep(ANSWER_SECONDS)
    return {}


def fetch_within_host_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request for each active URL with its answer and period, at most eight at once to a host."""
    urls = polled_urls(tables.endpoints(spark, tables_dir))
    answers = newest_answers(tables.served_pages(spark, tables_dir)).drop("next_url")
    requests = urls.select("url", url_parts(F.col("url"))[2].alias("host")).join(answers, "url", "left")
    path = new_work_dir(spark, "limited_fetches")
    fetch_in_lanes(requests, send=wait_for_answer, result=()).write.parquet(path)
    return spark.read.parquet(path)
