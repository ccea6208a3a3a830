"""Jobs over the endpoint list (table ``endpoints``): validate, fetch, type.

Fetching runs on executors (:func:`atlaspark.sources.http.fetch_urls`),
spread over the cluster's default parallelism so requests overlap across
tasks as well as within them.  Only URLs that pass validation are fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.functions.payload import array_elements, record_count, status_ok, usable
from atlaspark.functions.time import hour_start
from atlaspark.functions.urls import normalize_url, url_allowed, url_parts
from atlaspark.operators.columns import compute_once
from atlaspark.operators.current import latest_per_key
from atlaspark.operators.ranking import dense_ranks
from atlaspark.session import new_work_dir
from atlaspark.sources import payloads, tables
from atlaspark.sources.http import fetch_urls

MAX_RETRY_ROUNDS = 3


def check_urls(endpoints: DataFrame) -> DataFrame:
    """``url_index, url, normalized, allowed, duplicate_of``.

    ``duplicate_of`` is the smallest url_index sharing the same non-null
    normalized URL when that is another row.  The smallest index per URL is
    a map-side aggregate joined back on the URL.
    """
    checked = endpoints.select(
        "url_index",
        "url",
        normalize_url(F.col("url")).alias("normalized"),
        url_allowed(F.col("url")).alias("allowed"),
    )
    first = (
        checked.where(F.col("normalized").isNotNull())
        .groupBy("normalized")
        .agg(F.min("url_index").alias("__first"))
    )
    joined = checked.join(first, "normalized", "left")
    dup = F.when(F.col("__first") != F.col("url_index"), F.col("__first"))
    return joined.select("url_index", "url", "normalized", "allowed", dup.alias("duplicate_of"))


def check_endpoint_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_urls(tables.endpoints(spark, tables_dir))


def fetch_checked(spark: SparkSession, checked: DataFrame, concurrency: int = 4, timeout: float = 10.0,
                  transport=None, one_per_task: bool = False) -> DataFrame:
    """Fetch the allowed rows of a checked URL table, in ``url_index`` order.

    The URL table is range-partitioned and sorted by ``url_index`` *before*
    fetching, so the fetched rows come out in order without a sort after the
    fetch (a sort samples its input, which would fetch every URL twice).
    With ``one_per_task`` the rows are numbered and each gets a partition of its
    own; otherwise there are as many as the cluster's default parallelism.
    Rows that are not allowed pass through the same tasks and get the error
    ``url not allowed`` without any request.  One output row per input row.
    """
    if one_per_task:
        numbered = dense_ranks(checked, [("url_index", "__number", False)])
        ordered = numbered.repartitionById(max(1, numbered.count()), F.col("__number").cast("int") - 1)
    else:
        ordered = checked.repartitionByRange(spark.sparkContext.defaultParallelism, "url_index").sortWithinPartitions("url_index")
    staged = ordered.select(
        "url_index", "url", "normalized", "allowed",
        F.when(F.col("allowed"), F.col("normalized")).alias("__fetch_url"),
    )
    fetched = fetch_urls(
        staged, url_col="__fetch_url", concurrency=concurrency, timeout=timeout, transport=transport
    )
    refused = ~F.col("allowed")
    return fetched.select(
        "url_index",
        "url",
        "normalized",
        F.when(refused, F.lit(False)).otherwise(F.col("ok")).alias("ok"),
        "status",
        "content_type",
        "body",
        F.when(refused, F.lit("url not allowed")).otherwise(F.col("error")).alias("error"),
        F.when(refused, F.lit(0)).otherwise(F.col("elapsed_ms")).alias("elapsed_ms"),
    )


def fetch_endpoints(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Fetch every endpoint row (repeats kept, errors as rows); partitions
    hold consecutive url_index ranges, so the rows come back in order."""
    checked = check_urls(tables.endpoints(spark, tables_dir))
    return fetch_checked(spark, checked, transport=transport)


def records_of_fetches(fetched: DataFrame) -> DataFrame:
    """Typed country records of fetched bodies (usable bodies only)."""
    as_responses = fetched.select(
        F.col("url_index").alias("response_id"),
        "url_index",
        F.when(F.col("ok"), F.coalesce(F.col("status"), F.lit(200))).otherwise(F.col("status")).alias(
            "http_status"
        ),
        "body",
    )
    recs = payloads.split_payloads(as_responses, keep=("url_index",), out="__rec", objects_only=True)
    return payloads.apply_schema(recs, "__rec")


def fetch_count_records(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Fetch all endpoints in parallel, type the returned records, count.

    The fetched responses are written to the shared folder, so that each URL is
    fetched once.  Records are those of :func:`records_of_fetches`: ``n_urls``,
    ``n_fetched`` (responses received), ``n_records`` (typed records) and
    ``n_corrupt`` (records with values that do not fit).
    """
    path = new_work_dir(spark, "counted_fetches")
    fetch_checked(spark, check_urls(tables.endpoints(spark, tables_dir)), transport=transport).write.parquet(path)
    fetched = spark.read.parquet(path)

    def n(flag: str) -> Column:
        return F.count(F.when(F.col(flag), 1))

    records = records_of_fetches(fetched).agg(F.count("*").alias("n_records"), n("corrupt").alias("n_corrupt"))
    fetches = fetched.agg(F.count("*").alias("n_urls"), n("ok").alias("n_fetched"))
    both = fetches.unionByName(records, allowMissingColumns=True)
    return both.agg(*(F.max(name).alias(name) for name in both.columns))


def read_api_endpoints(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Typed records from the distinct allowed endpoint URLs, one partition per URL.

    ``url_index`` is the URL's index in the endpoint table, the smallest one of
    a repeated URL.  The URLs stay on the executors, which also fetch them; only
    their number is asked for.
    """
    checked = check_urls(tables.endpoints(spark, tables_dir)).where(F.col("allowed"))
    one_each = checked.groupBy("normalized").agg(F.min("url_index").alias("url_index")).select(
        "url_index", F.col("normalized").alias("url"), "normalized", F.lit(True).alias("allowed")
    )
    return records_of_fetches(fetch_checked(spark, one_each, transport=transport, one_per_task=True))


def retry_failed_fetches(spark: SparkSession, tables_dir: str, max_rounds: int = MAX_RETRY_ROUNDS,
                         transport=None) -> DataFrame:
    """Refetch endpoints whose latest logged attempt failed, in rounds, until
    all succeed or ``max_rounds`` is reached.

    The latest attempt per endpoint is a map-side ``max_by``.  Each round
    fetches only what is still failing and is written to the shared
    checkpoint folder, so later rounds never re-run earlier fetches and the
    lineage stays short; the loop itself only asks whether anything is left.
    Output: one row per retried endpoint row with the number of rounds used
    and the final outcome.  A fetch succeeds by the same rule as a logged one:
    a damaged body is fetched again.  URLs that are not allowed are never fetched.
    """
    responses = tables.responses(spark, tables_dir).select(
        "url_index", "response_id", "fetched_at",
        usable(F.col("http_status"), F.col("body")).alias("usable"),
    )
    latest = latest_per_key(responses, ["url_index"], ["fetched_at", "response_id"])
    failed = latest.where(~F.col("usable")).select("url_index")
    todo = check_urls(tables.endpoints(spark, tables_dir)).join(failed, "url_index", "left_semi")
    work = new_work_dir(spark, "retry")
    done = None
    for rnd in range(1, max_rounds + 1):
        fetched = compute_once(
            fetch_checked(spark, todo, transport=transport),
            whole=F.coalesce(usable(F.coalesce("status", F.lit(200)), F.col("body")), F.lit(False)),
        )
        damaged = F.when(F.col("ok") & ~F.col("whole"), F.lit("body is not one complete JSON array"))
        fetched = fetched.select(
            "url_index", "url", "normalized", (F.col("ok") & F.col("whole")).alias("ok"), "status",
            F.coalesce("error", damaged).alias("error"),
        )
        path = f"{work}/round={rnd}"
        fetched.withColumn("rounds", F.lit(rnd)).write.mode("errorifexists").parquet(path)
        result = spark.read.parquet(path)
        final = F.col("ok") | (F.col("error") == "url not allowed")
        settled = result.where(final)
        remaining = result.where(~final)
        done = settled if done is None else done.unionByName(settled)
        if rnd == max_rounds or remaining.limit(1).count() == 0:
            done = done.unionByName(remaining)
            break
        todo = remaining.select("url_index", "url", "normalized", F.lit(True).alias("allowed"))
    return done.select("url_index", "url", "rounds", "ok", "status", "error")


# A paged endpoint's normalised URL: the region's URL, then exactly one query
# parameter ``page`` holding a page number.
PAGED_URL = r"^([^?#]+)\?page=([0-9]+)$"


def paged_endpoints(endpoints: DataFrame) -> DataFrame:
    """``url_index, region_url, page`` of the allowed paged endpoint URLs
    (page numbers from 1, as far as they fit into 64 bits)."""
    n = normalize_url(F.col("url"))
    paged = endpoints.select(
        "url_index",
        n.alias("__n"),
        url_allowed(F.col("url")).alias("__allowed"),
    ).where(F.col("__allowed") & F.col("__n").rlike(PAGED_URL))
    return paged.select(
        "url_index",
        F.regexp_extract("__n", PAGED_URL, 1).alias("region_url"),
        F.regexp_extract("__n", PAGED_URL, 2).try_cast("bigint").alias("page"),
    ).where(F.col("page") >= 1)


def page_completeness_of(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per paged region, how its pages stand after each page's latest fetch.

    A page is ok when the latest fetch (by fetched_at, then response_id) of
    one of its endpoints is usable.  Usability is computed where the body is
    read, and the latest fetch per endpoint is a map-side ``max_by``, so
    bodies never cross a shuffle.  Every later step holds one row per
    endpoint, page or region; the page table is written once and read back,
    so the fetch log is scanned once.  The first missing page is the smallest page
    from 1 that is not ok, found among the candidates ``1`` and ``p + 1``
    for every ok page ``p``: the smallest candidate that is not an ok page
    (an anti-join), so no page range is ever generated.

    Output: region_url, n_pages (distinct listed pages), max_page,
    n_ok_pages, n_failed_pages (fetched, latest not usable),
    n_unfetched_pages (never fetched), n_unlisted_pages (below max_page but
    not listed), first_missing_page, complete (every page up to max_page is
    ok).
    """
    fetches = responses.select(
        "url_index",
        "response_id",
        "fetched_at",
        F.coalesce(usable(F.col("http_status"), F.col("body")), F.lit(False)).alias("ok"),
    )
    latest = latest_per_key(fetches, ["url_index"], ["fetched_at", "response_id"])
    paged = paged_endpoints(endpoints).join(latest.select("url_index", "ok"), "url_index", "left")
    pages = paged.groupBy("region_url", "page").agg(
        F.bool_or(F.coalesce(F.col("ok"), F.lit(False))).alias("ok"),
        F.bool_or(F.col("ok").isNotNull()).alias("fetched"),
    )
    # The page table (one row per page) feeds four branches; writing it once
    # to the shared work folder keeps the fetch log to a single scan.
    spark = responses.sparkSession
    path = new_work_dir(spark, "region_pages")
    pages.write.mode("errorifexists").parquet(path)
    pages = spark.read.parquet(path)
    ok_pages = pages.where("ok").select("region_url", "page")
    candidates = pages.select("region_url", F.lit(1).cast("bigint").alias("page")).unionByName(
        ok_pages.select("region_url", F.try_add("page", F.lit(1)).alias("page"))
    )
    first_missing = (
        candidates.join(ok_pages, ["region_url", "page"], "left_anti")
        .groupBy("region_url")
        .agg(F.min("page").alias("first_missing_page"))
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_region = pages.groupBy("region_url").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.max("page").alias("max_page"),
        n(F.col("ok")).alias("n_ok_pages"),
        n(F.col("fetched") & ~F.col("ok")).alias("n_failed_pages"),
        n(~F.col("fetched")).alias("n_unfetched_pages"),
    )
    return per_region.join(first_missing, "region_url").select(
        "region_url",
        "n_pages",
        "max_page",
        "n_ok_pages",
        "n_failed_pages",
        "n_unfetched_pages",
        (F.col("max_page") - F.col("n_pages")).alias("n_unlisted_pages"),
        "first_missing_page",
        (F.col("first_missing_page") > F.col("max_page")).alias("complete"),
    )


def region_page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page of each paged region endpoint was fetched usably
    in its latest fetch, and which page to poll first if not."""
    return page_completeness_of(tables.responses(spark, tables_dir), tables.endpoints(spark, tables_dir))


def mirror_agreement_of(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per endpoint path served by more than one host, whether the hosts'
    latest usable responses list the same country codes.

    The path is an allowed URL's text after its host (path and query, as
    written).  Each usable response is reduced, where its body is read, to
    the sorted list of its elements' ``cca3`` values (NULL for elements
    without one), so bodies never cross a shuffle; the latest usable
    response per endpoint (by fetched_at, then response_id) is a map-side
    ``max_by``.  The rest holds one row per endpoint or path.

    Output: path, n_hosts (distinct hosts listing the path), n_hosts_with_data
    (those with a usable response), n_versions (distinct code lists among
    the path's endpoints), agree (at most one version).
    """
    matches, scheme, host, rest = url_parts(F.col("url"))
    listed = endpoints.where(url_allowed(F.col("url"))).select(
        "url_index", host.alias("host"), rest.alias("path")
    )
    codes = F.array_sort(F.transform(array_elements(F.col("body")), lambda e: F.get_json_object(e, "$.cca3")))
    fetched = compute_once(
        responses.where(status_ok(F.col("http_status"))).select("url_index", "response_id", "fetched_at", "body"),
        codes=codes,
    ).where(F.col("codes").isNotNull())
    latest = latest_per_key(fetched.drop("body"), ["url_index"], ["fetched_at", "response_id"])
    joined = listed.join(latest.select("url_index", "codes"), "url_index", "left")
    per_path = joined.groupBy("path").agg(
        F.countDistinct("host").alias("n_hosts"),
        F.countDistinct(F.when(F.col("codes").isNotNull(), F.col("host"))).alias("n_hosts_with_data"),
        F.countDistinct("codes").alias("n_versions"),
    )
    return per_path.where(F.col("n_hosts") >= 2).withColumn("agree", F.col("n_versions") <= 1)


def mirror_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do mirror hosts serving the same path return the same countries?"""
    return mirror_agreement_of(tables.responses(spark, tables_dir), tables.endpoints(spark, tables_dir))


def host_outages_of(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per host and wall-clock hour, how many of its endpoints fetched in
    that hour had every fetch fail.

    A fetch succeeds when it is usable (2xx and one complete JSON array).
    Per (endpoint, hour) the job keeps only whether any fetch succeeded, a
    map-side ``bool_or`` that repeated deliveries cannot change, so the log
    is never de-duplicated or shuffled row by row.  Endpoints get their host
    (lower-cased) from the allowed URLs of the endpoint list; the per-host
    counts are partial aggregates, so a busy host costs one row per task.

    Output: host, hour, n_endpoints, n_failed_endpoints, failed_share, and
    outage: two or more endpoints fetched and all of them failed, which
    tells a host outage from single broken endpoints.
    """
    per_endpoint = responses.groupBy("url_index", hour_start(F.col("fetched_at")).alias("hour")).agg(
        F.bool_or(F.coalesce(usable(F.col("http_status"), F.col("body")), F.lit(False))).alias("any_ok")
    )
    _, _, host, _ = url_parts(F.col("url"))
    hosts = endpoints.where(url_allowed(F.col("url"))).select("url_index", host.alias("host"))
    joined = per_endpoint.join(hosts, "url_index")
    counts = joined.groupBy("host", "hour").agg(
        F.count(F.lit(1)).alias("n_endpoints"),
        F.count(F.when(~F.col("any_ok"), F.lit(1))).alias("n_failed_endpoints"),
    )
    return counts.select(
        "host",
        "hour",
        "n_endpoints",
        "n_failed_endpoints",
        (F.col("n_failed_endpoints") / F.col("n_endpoints")).alias("failed_share"),
        ((F.col("n_endpoints") >= 2) & (F.col("n_failed_endpoints") == F.col("n_endpoints"))).alias("outage"),
    )


def host_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a host failed on all the endpoints fetched from it."""
    return host_outages_of(tables.responses(spark, tables_dir), tables.endpoints(spark, tables_dir))
