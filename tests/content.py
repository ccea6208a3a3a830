"""Nested values in a form that compares by content."""

from __future__ import annotations

import math


def plain(value):
    if hasattr(value, "asDict"):
        return tuple((k, plain(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple(sorted((k, plain(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(map(plain, value))
    return "nan" if isinstance(value, float) and math.isnan(value) else value
