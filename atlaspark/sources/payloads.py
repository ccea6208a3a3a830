"""From raw API responses to typed country records.

The pipeline, all JVM-side and lazy:

1. :func:`dedupe_responses` - a response delivered twice counts once;
2. :func:`split_payloads` - one row per element of each usable body, with its
   zero-based position;
3. :func:`apply_schema` - type each record against the declared schema.
   Keys match case-sensitively, undeclared keys are ignored, integers are
   accepted in float fields, and a value that does not fit its type becomes
   NULL while the other fields keep their values; such records are flagged
   ``corrupt``.

Unusable responses are set aside with a reason by :func:`quarantine`.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.functions.payload import (
    CORRUPT_FIELD,
    MARK,
    STRICT_JSON,
    VALUE_START,
    array_elements,
    blank,
    json_object_line,
    mark_strings,
    object_elements,
    quarantine_reason,
    quote_json_string,
    record_count,
    status_ok,
    unmark_strings,
)
from atlaspark.operators.columns import compute_once
from atlaspark.schema import COUNTRY_SCHEMA


# How records are typed: a value that does not fit leaves its text in the corrupt column.
TYPING_OPTIONS = {**STRICT_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; copies of a delivery are identical."""
    return responses.dropDuplicates(["response_id"])


def payload_record_counts(responses: DataFrame) -> DataFrame:
    """``(response_id, url_index, http_status, n_records)`` per response.

    The count is computed where the body is read and only the small columns
    are de-duplicated, so bodies never cross a shuffle.
    """
    counted = responses.select(
        "response_id",
        "url_index",
        "http_status",
        record_count(F.col("http_status"), F.col("body")).alias("n_records"),
    )
    return counted.dropDuplicates(["response_id"])


def split_payloads(
    responses: DataFrame,
    keep: Sequence[str] = ("response_id",),
    out: str = "record",
    objects_only: bool = False,
) -> DataFrame:
    """One row per element of each usable body: ``keep``, position, record.

    Unusable responses give no rows.  With ``objects_only`` elements that
    are not JSON objects are skipped (used before typing).  Otherwise each
    element is returned as JSON text that parses back to the element: a JSON
    null becomes the text ``null`` and string elements are re-quoted.
    """
    keep = list(keep)
    body = F.col("body")
    elements = object_elements(body) if objects_only else array_elements(mark_strings(body))
    # The outer expansion keeps Catalyst from inferring filters that would
    # parse each body again; the rows it adds for unusable bodies have no
    # position and are dropped after the generator.
    exploded = responses.select(
        *keep, F.posexplode_outer(F.when(status_ok(F.col("http_status")), elements)).alias("position", "__e")
    ).where(F.col("position").isNotNull())
    e = F.col("__e")
    if objects_only:
        exploded, record = exploded.where(e.isNotNull()), e
    else:
        record = (
            F.when(e.isNull(), F.lit("null"))
            .when(e.startswith(MARK), quote_json_string(F.substring(e, 2, 1 << 30)))
            .when(F.regexp_like(e, F.lit(f"^{VALUE_START[0]}")), unmark_strings(e))
            .otherwise(quote_json_string(e))
        )
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), record.alias(out))


def _overflows(value: Column, kind: T.DataType) -> Column | None:
    """Whether a typed value holds an infinite float; None if its type has no floats.

    JSON has no infinity, so it stands for a number beyond the type's range.
    """
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.coalesce(F.abs(value) == float("inf"), F.lit(False))
    if isinstance(kind, T.StructType):
        found = [_overflows(value.getField(f.name), f.dataType) for f in kind.fields]
        return reduce(operator.or_, [f for f in found if f is not None]) if any(f is not None for f in found) else None
    if isinstance(kind, (T.ArrayType, T.MapType)):
        inner = kind.elementType if isinstance(kind, T.ArrayType) else kind.valueType
        if _overflows(F.lit(None), inner) is None:
            return None
        values = value if isinstance(kind, T.ArrayType) else F.map_values(value)
        return F.coalesce(F.exists(values, lambda v: _overflows(v, inner)), F.lit(False))
    return None


def finite(value: Column, kind: T.DataType) -> Column:
    """The value with NULL in place of floats that JSON cannot hold, at any depth."""
    if _overflows(F.lit(None), kind) is None:
        return value
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: finite(v, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, v: finite(v, kind.valueType))
    if isinstance(kind, T.StructType):
        fields = [finite(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.when(F.abs(value) < float("inf"), value)


def apply_schema(
    df: DataFrame,
    text_col: str,
    schema: T.StructType = COUNTRY_SCHEMA,
    corrupt_col: str = "corrupt",
    require_object: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Replace the JSON text column with the typed fields of ``schema``.

    Values that do not fit their type become NULL and set ``corrupt_col``.
    With ``require_object`` a text that is not exactly one JSON object gives
    all fields NULL and ``corrupt`` true.  ``mode='FAILFAST'`` makes the job
    fail on the first record that does not fit instead.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
    if mode.upper() == "FAILFAST":
        parsed = F.from_json(F.col(text_col), schema, {**STRICT_JSON, "mode": "FAILFAST"})
        others = [F.col(f"`{c}`") for c in df.columns if c != text_col]
        return df.select(*others, parsed.alias("__rec")).select(
            *others, *[F.col("__rec").getField(f.name).alias(f.name) for f in schema.fields],
            F.lit(False).alias(corrupt_col),
        )
    others = [F.col(f"`{c}`") for c in df.columns if c != text_col]
    # Filters on typed fields must not parse the text again per condition.
    staged = compute_once(
        df.select(*others, F.col(text_col).alias("__text")),
        __rec=F.from_json(F.col("__text"), with_corrupt, TYPING_OPTIONS),
    )
    typed = {f.name: finite(F.col("__rec").getField(f.name), f.dataType) for f in schema.fields}
    overflows = [_overflows(F.col("__rec").getField(f.name), f.dataType) for f in schema.fields]
    corrupt = F.col("__rec").getField(CORRUPT_FIELD).isNotNull()
    corrupt = reduce(operator.or_, [o for o in overflows if o is not None], corrupt)
    if require_object:
        ok = json_object_line(F.col("__text"))
        typed = {name: F.when(ok, value) for name, value in typed.items()}
        corrupt = ~ok | corrupt
    fields = [value.alias(name) for name, value in typed.items()]
    return staged.select(*[F.col(f"`{c}`") for c in df.columns if c != text_col], *fields,
                         F.coalesce(corrupt, F.lit(True)).alias(corrupt_col))


def ingest(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed country records of usable responses.

    Columns: response_id, url_index, fetched_at, position, the 27 country
    fields and ``corrupt``.  Failed fetches and non-2xx responses are dropped
    before the de-duplication shuffle, so only usable bodies travel.
    """
    df = responses.where(status_ok(F.col("http_status"))).select(
        "response_id", "url_index", "fetched_at", "http_status", "body"
    )
    if dedupe:
        df = dedupe_responses(df)
    records = split_payloads(
        df, keep=("response_id", "url_index", "fetched_at"), out="__record", objects_only=True
    )
    return apply_schema(records, "__record")


def quarantine(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Responses that cannot yield records, with the first failing reason."""
    reason = quarantine_reason(F.col("http_status"), F.col("body"))
    df = compute_once(responses.select("response_id", "url_index", "http_status", "body"), reason=reason)
    df = df.where(F.col("reason").isNotNull()).select("response_id", "url_index", "http_status", "reason")
    return df.dropDuplicates(["response_id"]) if dedupe else df


def parse_json_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Type JSON-lines text: blank lines give no row, damaged lines (not one
    complete JSON object) give all fields NULL and ``corrupt`` true."""
    kept = lines.where(~blank(F.col(text_col)))
    return apply_schema(kept, text_col, require_object=True)
