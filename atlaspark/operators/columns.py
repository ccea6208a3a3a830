"""Adding expensive columns that later filters must not evaluate again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a one-row generator.

    Catalyst pushes a filter below a projection by substituting the
    projected expression into the condition, which evaluates an expensive
    expression (a JSON parse of a large body) again for every condition
    that mentions it.  Generator outputs cannot be substituted, so columns
    added here are computed once per row however they are filtered later.
    """
    if not columns:
        return df
    one = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(one))


def sorted_maps(col: Column, dtype: T.DataType) -> Column:
    """``col`` with the entries of every map, at any depth, in key order.

    Map keys are unique, so the result is the same for maps that hold the
    same entries in a different order; serialised with ``to_json`` it
    compares maps by content.
    """
    if isinstance(dtype, T.MapType):
        keys = F.array_sort(F.map_keys(col))
        values = F.transform(keys, lambda k: sorted_maps(F.element_at(col, k), dtype.valueType))
        return F.when(col.isNotNull(), F.map_from_arrays(keys, values))
    if isinstance(dtype, T.StructType):
        if not any(_has_map(f.dataType) for f in dtype.fields):
            return col
        members = [sorted_maps(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNotNull(), F.struct(*members))
    if isinstance(dtype, T.ArrayType) and _has_map(dtype.elementType):
        return F.transform(col, lambda e: sorted_maps(e, dtype.elementType))
    return col


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    return False
