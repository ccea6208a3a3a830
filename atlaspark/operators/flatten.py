"""Flattening nested records: struct members, map lookups, array expansion.

A *path* is a tuple of steps: a string reads a struct member or a map key, an
integer reads a zero-based array position.  Reads past the end of an array,
missing map keys and null parents all give NULL, never an error.

Expansion of several arrays of one row gives their Cartesian product (one
``Generate`` per array, pipelined in one stage, no shuffle).  Inner expansion
drops a row whose array is null or empty; outer expansion keeps it with a
NULL element.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Step = Union[str, int]
Path = Sequence[Step]


def struct_field(col: Column, name: str) -> Column:
    """A struct member; a null struct gives NULL."""
    return col.getField(name)


def map_lookup(col: Column, key: str) -> Column:
    """The value under a case-sensitive map key; a missing key gives NULL."""
    return col[key]


def array_element(col: Column, index: int) -> Column:
    """A zero-based array element; out of range or a null array gives NULL."""
    return F.get(col, index)


def path_col(path: Path, base: Column | None = None) -> Column:
    """Follow ``path`` from ``base`` (or from a top-level column)."""
    steps = list(path)
    if base is None:
        if not steps or not isinstance(steps[0], str):
            raise ValueError(f"a path must start with a column name: {path!r}")
        col = F.col(f"`{steps[0]}`")
        steps = steps[1:]
    else:
        col = base
    for step in steps:
        if isinstance(step, int):
            col = array_element(col, step)
        else:
            # Resolves to a struct member or a map value, whichever the type is.
            col = col[step]
    return col


def nested_path(path: Path) -> Column:
    """Chained accessors such as ``("capitalInfo", "latlng", 0)``."""
    return path_col(path)


def _explode(col: Column, outer: bool) -> Column:
    return F.explode_outer(col) if outer else F.explode(col)


def explode_array(df: DataFrame, path: Path, out: str, outer: bool = False) -> DataFrame:
    """One row per element of the array at ``path``; other columns repeat."""
    return df.select("*", _explode(path_col(path), outer).alias(out))


def explode_nested_array(df: DataFrame, path: Path, out: str, outer: bool = False) -> DataFrame:
    """Expand an array held inside a struct, e.g. ``("idd", "suffixes")``."""
    return explode_array(df, path, out, outer)


def explode_product(df: DataFrame, arrays: dict, outer: bool = False) -> DataFrame:
    """Expand several arrays into their Cartesian product, not a zip.

    ``arrays`` maps output names to paths, in expansion order.
    """
    out = df
    for name, path in arrays.items():
        out = explode_array(out, path, name, outer)
    return out


def non_empty(path: Path) -> Column:
    """True when the array at ``path`` holds at least one element."""
    return F.coalesce(F.size(path_col(path)) > 0, F.lit(False))


@dataclass(frozen=True)
class FlatColumn:
    """One output column of a flat table: a path, expanded or read as is."""

    name: str
    path: tuple
    expand: bool = False


def flatten(
    df: DataFrame,
    spec: Sequence[FlatColumn],
    keep: Iterable[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Project ``df`` to the flat columns of ``spec``.

    Scalar paths are read before any expansion so that only the needed leaves
    travel through the generators; expanded columns multiply rows in spec
    order.  ``keep`` names top-level columns copied in front.
    """
    keep = list(keep)
    staged = [F.col(f"`{k}`") for k in keep]
    arrays = []
    for i, c in enumerate(spec):
        if c.expand:
            tmp = f"__expand_{i}"
            staged.append(path_col(c.path).alias(tmp))
            arrays.append((tmp, c.name))
        else:
            staged.append(path_col(c.path).alias(c.name))
    out = df.select(*staged)
    for tmp, name in arrays:
        out = out.select("*", _explode(F.col(tmp), outer).alias(name))
    return out.select(*[F.col(f"`{k}`") for k in keep], *[F.col(f"`{c.name}`") for c in spec])


def _is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StructType, T.ArrayType, T.MapType))


def _item_builder(i: int, fields, item_types):
    """Lambda for ``transform``: wrap an element of collection ``i``."""

    def item(e: Column) -> Column:
        return F.struct(
            *[(e if j == i else F.lit(None).cast(t)).alias(fields[j].name) for j, t in enumerate(item_types)]
        )

    return item


def _union_items(fields) -> Column:
    """One array holding every element of every collection column of a row.

    Each item is a struct with one member per collection; only the member of
    the collection the element came from is set.  Map entries become
    ``struct<key, value>`` members.
    """
    item_types = []
    for f in fields:
        if isinstance(f.dataType, T.ArrayType):
            item_types.append(f.dataType.elementType)
        else:
            item_types.append(
                T.StructType([T.StructField("key", f.dataType.keyType), T.StructField("value", f.dataType.valueType)])
            )
    parts = []
    for i, f in enumerate(fields):
        col = F.col(f"`{f.name}`")
        elems = col if isinstance(f.dataType, T.ArrayType) else F.map_entries(col)

        parts.append(
            F.coalesce(
                F.transform(elems, _item_builder(i, fields, item_types)),
                F.array().cast(
                    T.ArrayType(T.StructType([T.StructField(fields[j].name, t) for j, t in enumerate(item_types)]))
                ),
            )
        )
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def _free_name(name: str, taken: set[str]) -> str:
    """``name``, numbered from 2 if another column has it; the result is then taken."""
    free, k = name, 1
    while free.lower() in taken:
        k += 1
        free = f"{name}_{k}"
    taken.add(free.lower())
    return free


def _lift_structs(df: DataFrame, sep: str) -> DataFrame:
    """Replace struct columns by ``parent{sep}member`` columns, at any depth."""
    while any(isinstance(f.dataType, T.StructType) for f in df.schema.fields):
        cols = []
        taken = {f.name.lower() for f in df.schema.fields if not isinstance(f.dataType, T.StructType)}
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.StructType):
                cols += [c.getField(m.name).alias(_free_name(f"{f.name}{sep}{m.name}", taken)) for m in f.dataType.fields]
            else:
                cols.append(c)
        df = df.select(*cols)
    return df


def flatten_any(df: DataFrame, sep: str = "_", product: bool = False) -> DataFrame:
    """Flatten any schema to leaf columns.

    Each round first lifts struct members, at any depth, to
    ``parent{sep}member`` columns, then expands every array and map column
    (map entries give ``{sep}key`` and ``{sep}value`` columns); rounds
    repeat until no struct, map or array column remains.  By default a row
    is produced per element of each collection, with the other collections'
    columns NULL, so a record yields as many rows as it has collection
    elements (at least one), and a collection nested in an element only
    multiplies that element's row.  With
    ``product=True`` the collections of a row are expanded into their
    Cartesian product instead, which multiplies rows quickly.  A name that
    another column already has gets a number: ``a_b_2``.
    """
    out = df
    while True:
        out = _lift_structs(out, sep)
        fields = out.schema.fields
        collections = [f for f in fields if isinstance(f.dataType, (T.ArrayType, T.MapType))]
        if not collections:
            return out
        scalars = [F.col(f"`{f.name}`") for f in fields if f not in collections]
        taken = {f.name.lower() for f in fields if not isinstance(f.dataType, T.MapType)}
        entry = {
            f.name: [_free_name(f"{f.name}{sep}{part}", taken) for part in ("key", "value")]
            for f in collections if isinstance(f.dataType, T.MapType)
        }
        if product:
            for f in collections:
                rest = [F.col(f"`{x}`") for x in out.columns if x != f.name]
                if isinstance(f.dataType, T.ArrayType):
                    out = out.select(*rest, F.explode_outer(F.col(f"`{f.name}`")).alias(f.name))
                else:
                    out = out.select(
                        *rest,
                        F.explode_outer(F.col(f"`{f.name}`")).alias(*entry[f.name]),
                    )
            continue
        items = _union_items(collections)
        staged = out.select(*scalars, F.explode_outer(items).alias("__item"))
        members = []
        for f in collections:
            m = F.col("__item").getField(f.name)
            if isinstance(f.dataType, T.MapType):
                members.append(m.getField("key").alias(entry[f.name][0]))
                members.append(m.getField("value").alias(entry[f.name][1]))
            else:
                members.append(m.alias(f.name))
        out = staged.select(*scalars, *members)
