"""Fetching URLs in parallel without more requests at once to a host than it allows.

A host's URLs are dealt into as many lanes as it allows requests at once.  A lane lies
in one partition, which sends its requests one after the other, so the limit holds over
the whole cluster without any exchange between tasks, and a host with very many URLs
still keeps several tasks busy.  Speculative execution would run a lane twice; switch it
off for these jobs.
"""

from __future__ import annotations

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from atlaspark.sources.http import RESULT_FIELDS, UrllibTransport, fetch_one

PER_HOST = 8
THREADS = 32  # lanes that one task serves at a time
BATCH_ROWS = 256  # responses held at once by a task
TIMES = [T.StructField("started_at", T.TimestampNTZType()), T.StructField("ended_at", T.TimestampNTZType())]
TRANSPORT = UrllibTransport()


def get(url: str) -> dict:
    return fetch_one(url, TRANSPORT, 10.0, ("http", "https"))


def fetch_in_lanes(requests: DataFrame, send: Callable[[str], dict] = get, result: Sequence[T.StructField] = RESULT_FIELDS,
                   per_host: int = PER_HOST, partitions: int | None = None) -> DataFrame:
    """Send each row's ``url`` to its ``host``, at most ``per_host`` at once.

    Adds the columns ``result``, which ``send`` returns by name, and the times in UTC at
    which the request was sent and was over.  ``send`` must not raise.  There is one
    output row for each input row; an error is a row like any other.  Whoever reads the
    result twice sends every request twice, so write it first.
    """
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    lanes = requests.withColumn("lane", F.pmod(F.xxhash64("url"), F.lit(per_host))).repartition(partitions, "host", "lane")
    added = [*result, *TIMES]
    names = [*requests.columns, *(field.name for field in added)]
    kinds = [to_arrow_type(field.dataType) for field in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a clock that is set back must not make two periods of a lane overlap
        offset = time.time_ns() - time.monotonic_ns()
        now = lambda: (time.monotonic_ns() + offset) // 1000

        with ThreadPoolExecutor(THREADS) as pool:
            for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, whole.num_rows, BATCH_ROWS)):
                urls, hosts, numbers = (batch.column(name).to_pylist() for name in ("url", "host", "lane"))
                members, answers = defaultdict(list), [None] * len(urls)
                for row, lane in enumerate(zip(hosts, numbers)):
                    members[lane].append(row)

                def serve(rows: list[int]) -> None:
                    for row in rows:
                        start = now()
                        answer = send(urls[row])
                        answers[row] = (*(answer[field.name] for field in result), start, now())

                list(pool.map(serve, members.values()))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*answers), kinds)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)

    return lanes.mapInArrow(run, T.StructType([*requests.schema.fields, *added]))
