"""Jobs over the fetch log (table ``responses``).

Aggregate-only jobs compute what they need from a body where it is read and
de-duplicate the small result columns, so response bodies (the largest
column) never cross a shuffle.  Jobs that output records de-duplicate the
usable 2xx responses once, then split and type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.functions.payload import (
    record_count,
    status_ok,
    usable,
)
from atlaspark.operators import analytics as A
from atlaspark.operators.columns import compute_once
from atlaspark.operators.countries import flat_names, flatten_countries
from atlaspark.operators.current import latest_per_key, upsert_latest
from atlaspark.schema import COUNTRY_FIELDS, CURRENCY_MEMBERS
from atlaspark.session import new_work_dir
from atlaspark.sources import payloads, tables


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.responses(spark, tables_dir)


def dedupe_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log with each delivery once."""
    return payloads.dedupe_responses(_responses(spark, tables_dir))


def split_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each usable body, as JSON text."""
    df = _responses(spark, tables_dir).where(status_ok(F.col("http_status")))
    df = payloads.dedupe_responses(df.select("response_id", "http_status", "body"))
    return payloads.split_payloads(df, keep=("response_id",), out="record")


def payload_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_record_counts(_responses(spark, tables_dir))


def quarantine_of(responses: DataFrame) -> DataFrame:
    return payloads.quarantine(responses)


def quarantine_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable responses with the first failing reason, written to their
    own table and read back."""
    path = new_work_dir(spark, "quarantine")
    q = quarantine_of(_responses(spark, tables_dir))
    q.write.mode("errorifexists").parquet(path)
    return spark.read.schema(q.schema).parquet(path)


def ingest_to_tables(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Type the usable responses into ``{out_dir}/records``, set the rest
    aside in ``{out_dir}/quarantine``, and return the written records."""
    records = payloads.ingest(responses)
    records.write.mode("errorifexists").parquet(f"{out_dir}/records")
    payloads.quarantine(responses).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/records")


def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_to_tables(spark, _responses(spark, tables_dir), new_work_dir(spark, "ingest"))


def flatten_records(records: DataFrame) -> DataFrame:
    """The flat country table of typed records, keyed by response and position."""
    return flatten_countries(records, keep=("response_id", "position"))


def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses to the flat table, written and read back."""
    flat = flatten_records(payloads.ingest(_responses(spark, tables_dir)))
    path = new_work_dir(spark, "flat_responses")
    flat.write.mode("errorifexists").parquet(path)
    return spark.read.schema(flat.schema).parquet(path)


def responses_top_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five highest distinct populations over the flat rows of the responses.

    The distinct (name, population) pairs of the typed records are written
    to the shared checkpoint folder first, so response bodies are parsed
    exactly once; the ranking then reads that small table.
    """
    records = payloads.ingest(_responses(spark, tables_dir))
    pairs = flat_names(records).select("common_name", "population").distinct()
    path = new_work_dir(spark, "top_five_pairs")
    pairs.write.mode("errorifexists").parquet(path)
    written = spark.read.schema(pairs.schema).parquet(path)
    return A.top_ranks(written, ["common_name"], "population", k=5, out="rank")


def latest_response_per_endpoint_of(responses: DataFrame) -> DataFrame:
    counted = compute_once(
        responses.select("url_index", "response_id", "fetched_at", "http_status", "body"),
        n_records=record_count(F.col("http_status"), F.col("body")),
    )
    # A count exists exactly for usable responses (2xx, one complete array).
    ok = counted.where(F.col("n_records").isNotNull()).select(
        "url_index", "response_id", "fetched_at", "n_records"
    )
    return latest_per_key(ok, ["url_index"], ["fetched_at", "response_id"])


def latest_response_per_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest successful fetch per endpoint, upserted into a table keyed by
    url_index (the target of the next poll's merge)."""
    updates = latest_response_per_endpoint_of(_responses(spark, tables_dir))
    table_dir = new_work_dir(spark, "latest_response")
    return upsert_latest(spark, table_dir, updates, ["url_index"], ["fetched_at", "response_id"])


def _outcomes(responses: DataFrame) -> DataFrame:
    """Per delivery, small outcome columns computed where the body is read."""
    status = F.col("http_status")
    return responses.select(
        "response_id",
        "url_index",
        "fetched_at",
        "elapsed_ms",
        status.alias("http_status"),
        record_count(status, F.col("body")).alias("n_records"),
    ).dropDuplicates(["response_id"])


def fetch_outcomes_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _outcomes(_responses(spark, tables_dir))
    s = F.col("http_status")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    agg = o.groupBy("url_index").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        n(status_ok(s) & F.col("n_records").isNotNull()).alias("n_ok"),
        n(status_ok(s) & F.col("n_records").isNull()).alias("n_bad_body"),
        n(s.between(400, 499)).alias("n_client_error"),
        n(s.between(500, 599)).alias("n_server_error"),
        n(s.isNull()).alias("n_no_response"),
    )
    ep = tables.endpoints(spark, tables_dir).select("url_index", "url")
    return agg.join(ep, "url_index", "left").select(
        "url_index", "url", "n_fetches", "n_ok", "n_bad_body", "n_client_error",
        "n_server_error", "n_no_response",
    )


def records_per_endpoint_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _outcomes(_responses(spark, tables_dir))
    return o.groupBy("url_index", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
    )


def endpoint_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """p50 and p95 of request duration per endpoint (rank error n/accuracy)."""
    o = _outcomes(_responses(spark, tables_dir))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return o.groupBy("url_index").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "url_index", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95")
    )


def busiest_endpoints(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most fetched endpoints (ties: smaller url_index first)."""
    o = _responses(spark, tables_dir).select("response_id", "url_index").dropDuplicates(["response_id"])
    counts = o.groupBy("url_index").agg(F.count(F.lit(1)).alias("n_fetches"))
    top = counts.orderBy(F.col("n_fetches").desc(), F.col("url_index").asc()).limit(k)
    w = Window.orderBy(F.col("n_fetches").desc(), F.col("url_index").asc())
    return top.select("url_index", "n_fetches", F.row_number().over(w).cast("int").alias("position"))


def undeclared_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of fetched records that the declared schema lacks.

    Examines each top-level key and each key inside a ``currencies`` entry
    (written ``currencies.*.KEY``); ``case_of`` names the declared path equal
    ignoring case.
    """
    df = _responses(spark, tables_dir).where(status_ok(F.col("http_status")))
    df = payloads.dedupe_responses(df.select("response_id", "http_status", "body"))
    recs = payloads.split_payloads(df, keep=("response_id",), out="rec", objects_only=True)
    top = F.array_distinct(F.json_object_keys("rec"))
    cur_entries = F.from_json(F.get_json_object("rec", "$.currencies"), "map<string,string>")
    members = F.array_distinct(
        F.flatten(
            F.transform(
                F.map_values(cur_entries),
                lambda v: F.coalesce(F.json_object_keys(v), F.array().cast("array<string>")),
            )
        )
    )
    member_paths = F.transform(members, lambda m: F.concat(F.lit("currencies.*."), m))
    paths = F.concat(F.coalesce(top, F.array().cast("array<string>")),
                     F.coalesce(member_paths, F.array().cast("array<string>")))
    declared = list(COUNTRY_FIELDS) + [f"currencies.*.{m}" for m in CURRENCY_MEMBERS]
    keys = recs.select(F.explode(paths).alias("key")).where(~F.col("key").isin(declared))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"))
    by_lower = F.create_map(*[x for d in declared for x in (F.lit(d.lower()), F.lit(d))])
    return counts.select("key", "n_records", F.try_element_at(by_lower, F.lower("key")).alias("case_of"))


def endpoint_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, the longest run of consecutive failed fetches (by
    fetched_at, then response_id) and when it ended.

    A fetch fails unless its status is 2xx and its body is one complete JSON
    array; each response_id counts once.  Output: url_index, n_fetches,
    n_failed, longest_failure_run, run_ended_at.
    """
    from atlaspark.operators.sequences import longest_runs

    rows = _responses(spark, tables_dir).select(
        "response_id",
        "url_index",
        "fetched_at",
        (~usable(F.col("http_status"), F.col("body"))).alias("failed"),
    ).dropDuplicates(["response_id"])
    runs = longest_runs(rows, "url_index", ["fetched_at", "response_id"], "failed", "fetched_at")
    return runs.select(
        "url_index",
        F.col("n_rows").alias("n_fetches"),
        F.col("n_flagged").alias("n_failed"),
        F.col("longest_run").alias("longest_failure_run"),
        "run_ended_at",
    )


def record_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each declared field, how many fetched records carry a value.

    Records are those of :func:`ingest_responses`; a field counts as present
    when its typed value is not NULL (missing keys, JSON null and values that
    do not fit their type are absent).  One aggregate pass counts all fields
    at once and the one-row result is unpivoted: field, n_records,
    n_present, present_share.
    """
    records = payloads.ingest(_responses(spark, tables_dir))
    counts = records.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.col(f)).alias(f) for f in COUNTRY_FIELDS],
    )
    long = counts.unpivot("__n", list(COUNTRY_FIELDS), "field", "n_present")
    return long.select(
        "field",
        F.col("__n").alias("n_records"),
        "n_present",
        F.when(F.col("__n") > 0, F.col("n_present") / F.col("__n")).alias("present_share"),
    )


# Poll scheduling: an endpoint is polled again ``POLL_BASE_SECONDS`` after its
# last attempt, doubled for each failure since its last usable fetch, with at
# most ``MAX_BACKOFF_DOUBLINGS`` doublings (15 minutes up to 16 hours).
POLL_BASE_SECONDS = 900
MAX_BACKOFF_DOUBLINGS = 6


def poll_backoff_of(responses: DataFrame, endpoints: DataFrame, base_seconds: int = POLL_BASE_SECONDS,
                    max_doublings: int = MAX_BACKOFF_DOUBLINGS) -> DataFrame:
    """Next poll time of each active endpoint from its fetch history.

    Fetches are ordered by (fetched_at, response_id); each response_id counts
    once.  The trailing failures of an endpoint are its fetches after its
    newest usable one (all of them when none was usable).  Any fetch ordered
    after the newest usable one is a failure by definition, so only the
    first, aggregate pass reads and parses bodies: it keeps per endpoint the
    last attempt and the newest usable key (partial aggregation before the
    shuffle).  The second pass joins the narrow log (no body) with that
    one-row-per-endpoint table and counts distinct response ids from the
    key on.  When Spark's runtime size check broadcasts the endpoint table,
    the distinct count shuffles on (url_index, response_id) first, so a hot
    endpoint is spread over many tasks; with a sort-merge join, a hot
    endpoint's rows past its newest usable fetch are streamed through one
    task's hash aggregate, never collected.

    Endpoints whose ``active`` flag is false are not scheduled (NULL counts
    as active); one never fetched is due at ``added_at``.  Output:
    url_index, url, last_attempt_at, last_success_at, trailing_failures,
    backoff_seconds, next_poll_at.
    """
    key = F.struct("fetched_at", "response_id")
    ok = F.coalesce(usable(F.col("http_status"), F.col("body")), F.lit(False))
    last = responses.groupBy("url_index").agg(
        F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(ok, key)).alias("__last_ok"),
    )
    narrow = responses.select("url_index", "response_id", "fetched_at")
    # Rows from the newest usable fetch on (every row when none was usable):
    # each fetched endpoint keeps at least one row, so ``last`` is consumed
    # once and its aggregate is computed once.
    from_ok = narrow.join(last, "url_index").where(
        F.col("__last_ok").isNull() | (key >= F.col("__last_ok"))
    )
    after_ok = F.col("__last_ok").isNull() | (key > F.col("__last_ok"))
    stats = from_ok.groupBy("url_index", "last_attempt_at", "__last_ok").agg(
        F.countDistinct(F.when(after_ok, F.col("response_id"))).alias("trailing_failures")
    )
    active = endpoints.where(F.coalesce(F.col("active"), F.lit(True))).select("url_index", "url", "added_at")
    failures = F.coalesce(F.col("trailing_failures"), F.lit(0)).cast("long")
    doublings = F.least(failures, F.lit(max_doublings)).cast("int")
    backoff = F.lit(base_seconds).cast("long") * F.pow(F.lit(2), doublings).cast("long")
    return active.join(stats, "url_index", "left").select(
        "url_index",
        "url",
        "last_attempt_at",
        F.col("__last_ok").getField("fetched_at").alias("last_success_at"),
        failures.alias("trailing_failures"),
        backoff.alias("backoff_seconds"),
        F.coalesce(
            F.col("last_attempt_at") + F.make_dt_interval(secs=backoff),
            F.col("added_at"),
        ).alias("next_poll_at"),
    )


def endpoint_poll_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When to poll each active endpoint next, backing off exponentially
    after consecutive failed fetches (see :func:`poll_backoff_of`)."""
    return poll_backoff_of(_responses(spark, tables_dir), tables.endpoints(spark, tables_dir))
