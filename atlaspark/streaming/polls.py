"""Poll endpoints once a day as a stream and pass on the answers that changed.

Each micro-batch covers the days since the last one.  It writes its changed answers
and, for each endpoint, the last answer seen to folders named for the batch.  A batch
that is run again after a failure replaces its own folders and reads only the one
before, so no poll is skipped or repeated.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atlaspark.functions.payload import record_count
from atlaspark.functions.urls import normalize_url, url_allowed
from atlaspark.operators.columns import compute_once
from atlaspark.operators.slices import as_of
from atlaspark.sources.days import DaySource
from atlaspark.streaming.sinks import batch_path, read_batches, write_batch

CHANGES = "url_index long, polled_at timestamp_ntz, page_id long, http_status int, n_records int"


def first_polls(endpoints: DataFrame) -> DataFrame:
    """(url_index, url, first_day) of the active endpoints that may be polled; the first day begins when or after the endpoint was added."""
    day = F.col("added_at").cast("date")
    first = F.when(day.cast("timestamp_ntz") < F.col("added_at"), F.date_add(day, 1)).otherwise(day)
    return endpoints.where(F.col("active") & url_allowed(F.col("url"))).select("url_index", normalize_url(F.col("url")).alias("url"), first.alias("first_day"))


def recorded_answers(pages: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers polls (url, polled_at) from pages recorded with the time since when they were served.

    Adds page_id, http_status, n_records and ``content``, by which answers are compared.
    Bodies are read once and don't cross a shuffle.
    """
    content = F.sha2(F.to_json(F.struct("http_status", "body")), 256)
    known = compute_once(pages, n_records=record_count(F.col("http_status"), F.col("body")), content=content)
    known = known.select("url", "served_from", "page_id", "http_status", "n_records", "content")

    def answer(polls: DataFrame) -> DataFrame:
        found = as_of(polls, known, "url", "polled_at", "served_from", ["page_id"], "answer").where("answer IS NOT NULL")
        return found.select("url_index", "polled_at", "answer.page_id", "answer.http_status", "answer.n_records", "answer.content")

    return answer


def start_polls(spark: SparkSession, endpoints: DataFrame, answer: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint_dir: str,
                last: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Poll ``endpoints`` at the start of every day up to ``last`` (default: today).

    ``answer`` turns polls (url_index, url, polled_at) into rows as those of
    :func:`recorded_answers`, without those that got no answer.
    """
    spark.dataSource.register(DaySource)
    due = first_polls(endpoints)
    first = due.agg(F.min("first_day")).first()[0]
    days = spark.readStream.format("days").option("first", str(first or "2026-01-01"))
    days = (days.option("last", last) if last else days).load()

    def poll(batch: DataFrame, batch_id: int) -> None:
        start, end = batch.agg(F.min("day"), F.max("day")).first()
        span = F.sequence(F.greatest("first_day", F.lit(start)), F.lit(end))
        polls = due.where(F.col("first_day") <= F.lit(end)).select("url_index", "url", F.explode(span.cast("array<timestamp_ntz>")).alias("polled_at"))
        answers = answer(polls)
        if batch_id:
            answers = answers.unionByName(spark.read.parquet(batch_path(f"{out_dir}/seen", batch_id - 1)))
        # one row for each day of the batch, and the last one before it
        along = Window.partitionBy("url_index").orderBy("polled_at")
        marked = answers.withColumn("before", F.lag("content").over(along)).withColumn("later", F.lead("polled_at").over(along))
        write_batch(marked, f"{out_dir}/polls", batch_id)
        marked = spark.read.parquet(batch_path(f"{out_dir}/polls", batch_id))
        write_batch(marked.where("later IS NULL").drop("before", "later"), f"{out_dir}/seen", batch_id)
        new = F.col("polled_at") >= F.lit(start).cast("timestamp_ntz")
        changed = marked.where(new & (F.col("before").isNull() | (F.col("before") != F.col("content"))))
        write_batch(changed.select("url_index", "polled_at", "page_id", "http_status", "n_records"), f"{out_dir}/changes", batch_id)

    writer = days.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")).start()


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The changed answers of all finished batches."""
    return read_batches(spark, f"{out_dir}/changes", CHANGES)
