"""Plain-Python reference implementations used to check the Spark jobs."""

from __future__ import annotations

import json
import re
import unicodedata

from pyspark.sql import types as T

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def strict_loads(text):
    """json.loads that rejects NaN/Infinity, as strict JSON does."""
    return json.loads(text, parse_constant=_reject_constant)


def convert(value, dtype):
    """Type one JSON value: returns (typed value, had_bad_value).

    Strings accept any JSON value (non-strings as JSON text); ints need a JSON
    integer within 32 bits; floats accept integers; structs keep the members
    that fit.
    """
    if value is None:
        return None, False
    if isinstance(dtype, T.StringType):
        if isinstance(value, str):
            return value, False
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False), False
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, bool):
            return value, False
        return None, True
    if isinstance(dtype, T.IntegerType):
        if isinstance(value, int) and not isinstance(value, bool) and INT_MIN <= value <= INT_MAX:
            return value, False
        return None, True
    if isinstance(dtype, T.FloatType):
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return float(value), False
        return None, True
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return None, True
        out = []
        for v in value:
            t, bad = convert(v, dtype.elementType)
            if bad:
                return None, True
            out.append(t)
        return out, False
    if isinstance(dtype, T.MapType):
        if not isinstance(value, dict):
            return None, True
        out = {}
        for k, v in value.items():
            t, bad = convert(v, dtype.valueType)
            if bad:
                return None, True
            out[k] = t
        return out, False
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return None, True
        out, any_bad = {}, False
        for f in dtype.fields:
            t, bad = convert(value.get(f.name), f.dataType)
            out[f.name] = t
            any_bad = any_bad or bad
        return out, any_bad
    raise TypeError(dtype)


def usable_body(status, body):
    if status is None or not (200 <= status <= 299) or body is None:
        return None
    try:
        v = strict_loads(body)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def normalise(name):
    text = unicodedata.normalize("NFC", name)
    return re.sub(r"\s+", " ", text.strip()).casefold()


UNITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten",
         "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen",
         "nineteen"]
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
SCALES = ["", "thousand", "million", "billion", "trillion", "quadrillion", "quintillion"]


def _small(n):
    if n < 20:
        return UNITS[n]
    return TENS[n // 10] + ("-" + UNITS[n % 10] if n % 10 else "")


def _group(n):
    h, r = divmod(n, 100)
    parts = []
    if h:
        parts.append(UNITS[h] + " hundred")
    if r:
        parts.append(_small(r))
    return " and ".join(parts)


def spell(n):
    if n is None:
        return None
    if n == 0:
        return "zero"
    if n < 0:
        return "minus " + spell(-n)
    groups = []
    i = 0
    while n:
        n, g = divmod(n, 1000)
        groups.append((i, g))
        i += 1
    higher = [f"{_group(g)} {SCALES[i]}" for i, g in reversed(groups) if i > 0 and g]
    units = groups[0][1]
    text = ", ".join(higher)
    if units == 0:
        return text
    if not text:
        return _group(units)
    return text + (" and " if units < 100 else ", ") + _group(units)
