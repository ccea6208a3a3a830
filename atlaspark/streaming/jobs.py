"""Streaming jobs: typed records and quarantine, flat table, current state,
health counts, continent counts, the live top five and snapshot files.

Sources are folders of parquet files holding fetch-log rows (landing in
any order) or folders of JSON-lines snapshot files.  Copies of a delivery are
dropped in any batch and across restarts, and a response may land any time
after others: the ids seen so far are kept in the query's state, without bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from atlaspark.functions.payload import status_ok
from atlaspark.functions.time import hour_start
from atlaspark.operators.analytics import top_ranks
from atlaspark.operators.countries import eligible_records
from atlaspark.operators.current import read_current, upsert_latest
from atlaspark.plans.responses import flatten_records
from atlaspark.schema import RESPONSES_SCHEMA
from atlaspark.sources import payloads
from atlaspark.sources.tables import path_exists
from atlaspark.streaming.sinks import read_batches, sum_increments, write_batch


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


def fetch_log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch-log rows as they land in ``source_dir`` (parquet files)."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def deliveries_once(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a response, in any batch.

    There is no watermark, as it would discard responses that land late.  The
    state holds one id for each response; on large logs, keep it on the
    executors' disks (``apply_cluster_conf`` chooses such a state store).
    """
    return stream.dropDuplicates(["response_id"])


def record_stream(stream: DataFrame) -> DataFrame:
    """Typed country records of usable responses, each delivery once."""
    return payloads.ingest(deliveries_once(stream), dedupe=False)


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, interval: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Type arriving responses into ``{out_dir}/records`` and set unusable
    ones aside in ``{out_dir}/quarantine``.

    One query reads the log once; each micro-batch (persisted for its two
    writes) is written to a folder named by its batch id in both outputs, so
    a batch replayed after a failure replaces its own unfinished output.
    """
    rows = deliveries_once(fetch_log_stream(spark, source_dir, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(payloads.ingest(batch, dedupe=False), f"{out_dir}/records", batch_id)
            write_batch(payloads.quarantine(batch, dedupe=False), f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _trigger(
        rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir),
        available_now, interval,
    ).start()


def _empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESPONSES_SCHEMA)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed records committed by :func:`start_ingest`."""
    return read_batches(spark, f"{out_dir}/records", payloads.ingest(_empty_log(spark)).schema)


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unusable responses committed by :func:`start_ingest`."""
    return read_batches(spark, f"{out_dir}/quarantine", payloads.quarantine(_empty_log(spark)).schema)


def start_flat_table(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, interval: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the flat country rows of arriving responses to ``out_dir``."""
    flat = flatten_records(record_stream(fetch_log_stream(spark, source_dir, max_files_per_trigger)))
    return _trigger(
        flat.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append"), available_now, interval,
    ).start(out_dir)


CURRENT_KEYS = ["cca3"]
CURRENT_ORDER = ["fetched_at", "response_id", "position"]


def start_current_countries(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True, interval: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert the newest record per cca3 into a versioned current table.

    Each batch merges its records into the previous version; a record
    replaces the current one only if it is newer by (fetched_at,
    response_id, position), so late arrivals never overwrite newer state.
    """
    recs = record_stream(fetch_log_stream(spark, source_dir, max_files_per_trigger)).select(
        "cca3", "response_id", "position", "fetched_at",
        F.col("name.common").alias("common_name"), "population",
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, table_dir, batch, CURRENT_KEYS, CURRENT_ORDER, version=batch_id)

    return _trigger(
        recs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir),
        available_now, interval,
    ).start()


def read_current_countries(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    cur = read_current(spark, table_dir, schema)
    return cur if cur is not None else spark.createDataFrame([], schema)


HEALTH_SCHEMA = T.StructType([
    T.StructField("url_index", T.LongType()),
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("n_fetches", T.LongType()),
    T.StructField("n_ok", T.LongType()),
    T.StructField("n_client_error", T.LongType()),
    T.StructField("n_server_error", T.LongType()),
    T.StructField("n_no_response", T.LongType()),
])
HEALTH_COUNTS = ["n_fetches", "n_ok", "n_client_error", "n_server_error", "n_no_response"]


def start_fetch_health(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly outcome counts per endpoint, by the hour of ``fetched_at``.

    Each batch writes its count increments; rows logged late simply add to
    the hour they were fetched in.
    """
    s = F.col("http_status")
    rows = deliveries_once(fetch_log_stream(spark, source_dir, max_files_per_trigger)).select(
        "url_index", hour_start(F.col("fetched_at")).alias("hour"), s
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        def n(cond):
            return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

        inc = batch.groupBy("url_index", "hour").agg(
            F.count(F.lit(1)).alias("n_fetches"),
            n(status_ok(s)).alias("n_ok"),
            n(s.between(400, 499)).alias("n_client_error"),
            n(s.between(500, 599)).alias("n_server_error"),
            n(s.isNull()).alias("n_no_response"),
        )
        write_batch(inc, out_dir, batch_id)

    return _trigger(
        rows.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir),
        available_now, interval,
    ).start()


def read_fetch_health(spark: SparkSession, out_dir: str) -> DataFrame:
    return sum_increments(spark, out_dir, HEALTH_SCHEMA, ["url_index", "hour"], HEALTH_COUNTS)


CONTINENT_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("n_countries", T.LongType()),
])


def start_continent_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, interval: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct non-null cca3 per continent listed by the records.  Each new
    (continent, cca3) pair is kept once in the dedupe state (bounded by the
    pairs that exist, not by rows), and each batch writes how many new
    countries each continent gained."""
    src = fetch_log_stream(spark, source_dir, max_files_per_trigger)
    recs = payloads.ingest(src, dedupe=False)
    pairs = (
        recs.select(F.explode("continents").alias("continent"), "cca3")
        .where(F.col("continent").isNotNull())
        .dropDuplicates(["continent", "cca3"])
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        # A pair with no cca3 adds the continent with zero countries.
        inc = batch.groupBy("continent").agg(F.count("cca3").alias("n_countries"))
        write_batch(inc, out_dir, batch_id)

    return _trigger(
        pairs.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir),
        available_now, interval,
    ).start()


def read_continent_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sum_increments(spark, out_dir, CONTINENT_SCHEMA, ["continent"], ["n_countries"])


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("common_name", T.StringType()),
    T.StructField("population", T.IntegerType()),
])


def _keep_top(candidates: DataFrame, k: int) -> DataFrame:
    """Distinct (name, population) pairs whose population can still rank
    within ``k``: the ``k`` greatest distinct values, and NULL while fewer
    than ``k`` distinct values are known."""
    ranked = top_ranks(candidates, ["common_name"], "population", k=k, out="__r")
    return ranked.select("common_name", "population")


def start_top_five(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   k: int = 5, available_now: bool = True, interval: str | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the candidates of the top-``k`` population ranking current.

    A pair can only rank within ``k`` overall if it ranks within ``k`` in its
    own batch, so each batch merges its own top pairs with the previous
    candidates; the state never grows beyond the tied top pairs.
    """
    recs = payloads.ingest(fetch_log_stream(spark, source_dir, max_files_per_trigger), dedupe=False)
    names = eligible_records(recs).select(F.col("name.common").alias("common_name"), "population")

    def merge(batch: DataFrame, batch_id: int) -> None:
        from atlaspark.operators.current import current_version, version_path

        # The ranking reads the batch in several branches; keep the parsed
        # batch instead of parsing its bodies again for each.
        batch.persist()
        try:
            base = current_version(spark, table_dir, below=batch_id)
            pool = _keep_top(batch, k)
            if base is not None:
                pool = pool.unionByName(
                    spark.read.schema(CANDIDATE_SCHEMA).parquet(version_path(table_dir, base))
                )
            _keep_top(pool, k).write.mode("overwrite").parquet(version_path(table_dir, batch_id))
        finally:
            batch.unpersist()

    return _trigger(
        names.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir),
        available_now, interval,
    ).start()


def read_top_five(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    cur = read_current(spark, table_dir, CANDIDATE_SCHEMA)
    if cur is None:
        cur = spark.createDataFrame([], CANDIDATE_SCHEMA)
    return top_ranks(cur, ["common_name"], "population", k=k, out="rank")


def snapshot_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of the JSON-lines files landing under ``source_dir``
    (any depth): ``file_name`` (path relative to ``source_dir``), ``part``
    (where the part of the file starts that the task reads) and ``line``.  A
    byte order mark at the start of a file isn't part of its first line."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source_dir)
    root = source_dir.rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(path, r"^(file:)?(//)?" + _regex_quote(_strip_scheme(root)) + "/", "")
    return lines.select(rel.alias("file_name"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of one batch of :func:`snapshot_line_stream`.

    A large file is read in parts by several tasks.  Each knows the order of its
    own lines, so only the lines of each part are counted and summed up.
    """
    rows = lines.withColumn("row", F.monotonically_increasing_id())
    parts = rows.groupBy("file_name", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("part")) - F.col("n")
    parts = parts.select("file_name", "part", (before - F.col("first") + 1).alias("shift"))
    return rows.join(F.broadcast(parts), ["file_name", "part"]).select(
        "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line"
    )


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def _regex_quote(text: str) -> str:
    import re

    return re.escape(text)


def start_snapshot_lines(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, interval: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Type each landing snapshot file once, line by line, into ``out_dir``.

    Line numbers count from 1; blank lines give no row; damaged lines are
    kept as flagged rows.  The file source remembers processed files in the
    checkpoint, and a batch replayed after a failure replaces its own
    unfinished output, so each file is typed exactly once across restarts.
    """
    lines = snapshot_line_stream(spark, source_dir, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(payloads.parse_json_lines(number_lines(batch), "line"), out_dir, batch_id)

    return _trigger(
        lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir),
        available_now, interval,
    ).start()


def read_snapshot_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed lines committed by :func:`start_snapshot_lines`."""
    no_lines = spark.createDataFrame([], "file_name string, line_no int, line string")
    return read_batches(spark, out_dir, payloads.parse_json_lines(no_lines, "line").schema)


def await_all(queries) -> None:
    """Wait for queries started with ``available_now`` to finish."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_sink(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a file sink (empty if nothing was written yet)."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Newest committed version of a versioned table written by a job."""
    return read_current(spark, table_dir)
