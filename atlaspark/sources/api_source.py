"""A Python data source that reads JSON API endpoints, one partition per URL.

    spark.dataSource.register(CountryApiDataSource)
    raw = spark.read.format("country_api").option("urls", json.dumps(urls)).load()

Each URL becomes one input partition fetched on an executor; the result has
one row per URL (``url_index``, ``url``, ``ok``, ``status``, ``body``,
``error``) and is typed into records with
:func:`atlaspark.sources.payloads.split_payloads` and
:func:`~atlaspark.sources.payloads.apply_schema`.  The URL list is part of
the read options, so this source is meant for explicit endpoint lists; URL
tables of any size are fetched with :func:`atlaspark.sources.http.fetch_urls`.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql import types as T

from atlaspark.sources.http import fetch_one, urllib_transport

API_SCHEMA = T.StructType(
    [
        T.StructField("url_index", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class UrlPartition(InputPartition):
    def __init__(self, index: int, url: str):
        super().__init__(index)
        self.index = index
        self.url = url


class CountryApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options.get("urls", "[]"))
        self.timeout = float(options.get("timeout", "10"))
        schemes = options.get("schemes", "http,https")
        self.schemes = tuple(s.strip().lower() for s in schemes.split(",") if s.strip())

    def partitions(self):
        return [UrlPartition(i, u) for i, u in enumerate(self.urls)]

    def read(self, partition: UrlPartition):
        r = fetch_one(partition.url, partial(urllib_transport, schemes=self.schemes), self.timeout, self.schemes)
        yield (partition.index, partition.url, r["ok"], r["status"], r["body"], r["error"])


class CountryApiDataSource(DataSource):
    """``format("country_api")``: options ``urls`` (JSON list), ``timeout``
    (seconds) and ``schemes`` (comma-separated, default ``http,https``)."""

    @classmethod
    def name(cls) -> str:
        return "country_api"

    def schema(self):
        return API_SCHEMA

    def reader(self, schema: T.StructType):
        return CountryApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(CountryApiDataSource)


def read_json_api(spark, urls, schema: T.StructType | None = None, timeout: float = 10.0,
                  schemes=("http", "https")):
    """Typed records of the JSON arrays served at ``urls`` (one partition per
    URL): ``url_index`` (position in ``urls``), ``position`` (element index),
    the fields of ``schema`` (default: the country schema) and ``corrupt``.
    Unusable responses (errors, non-2xx, bodies that are not one complete
    JSON array) give no records."""
    from pyspark.sql import functions as F

    from atlaspark.schema import COUNTRY_SCHEMA
    from atlaspark.sources.payloads import apply_schema, split_payloads

    register(spark)
    raw = (
        spark.read.format("country_api")
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .option("schemes", ",".join(schemes))
        .load()
    )
    responses = raw.select(
        "url_index",
        F.when(F.col("ok"), F.coalesce(F.col("status"), F.lit(200))).otherwise(F.col("status")).alias("http_status"),
        "body",
    )
    records = split_payloads(responses, keep=("url_index",), out="__rec", objects_only=True)
    return apply_schema(records, "__rec", schema or COUNTRY_SCHEMA)


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
