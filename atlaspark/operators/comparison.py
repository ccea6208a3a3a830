"""Comparing nested values by content.

Spark can't compare maps, and two maps with the same entries in another order
are the same value.  :func:`comparable` turns maps into lists of entries in key
order, at any depth; what is left compares with ``=`` or ``<=>``, where NaN equals
NaN and -0.0 equals 0.0.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _needs_change(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(_needs_change(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _needs_change(dtype.elementType)
    return isinstance(dtype, (T.MapType, T.FloatType, T.DoubleType))


def comparable(col: Column, dtype: T.DataType) -> Column:
    """A value that is equal for equal content, whatever the order of map entries."""
    if not _needs_change(dtype):
        return col
    if isinstance(dtype, T.StructType):
        members = [comparable(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNotNull(), F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda e: comparable(e, dtype.elementType))
    if isinstance(dtype, T.MapType):
        entry = lambda e: F.struct(e["key"].alias("key"), comparable(e["value"], dtype.valueType).alias("value"))
        return F.array_sort(F.transform(F.map_entries(col), entry))
    return col + F.lit(0).cast(dtype)  # -0.0 becomes 0.0


def content_key(schema: T.StructType, fields: Sequence[str]) -> Column:
    """A 128-bit fingerprint of the columns ``fields``, equal for equal content."""
    values = [comparable(F.col(name), schema[name].dataType).alias(name) for name in fields]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"})))


def field_keys(schema: T.StructType, fields: Sequence[str]) -> Column:
    """One 64-bit fingerprint for each of the columns ``fields``, to find those that differ in another row."""
    one = lambda name: F.to_json(F.struct(comparable(F.col(name), schema[name].dataType).alias("v")), {"ignoreNullFields": "false"})
    return F.array(*(F.xxhash64(one(name)) for name in fields))


def differing(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Names of the ``fields`` whose fingerprints in two results of :func:`field_keys` differ."""
    return F.array_compact(F.array(*(F.when(left[k] != right[k], F.lit(name)) for k, name in enumerate(fields))))
