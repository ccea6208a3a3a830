"""Name normalisation for comparing entity names.

Spark has no built-in Unicode normalisation or full case folding, so this is
the one small Python helper in the analytics path: an Arrow-batched pandas
UDF.  Callers apply it to *distinct* names only, so its cost follows the
number of distinct spellings, not the number of rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def normalise_text(value: str | None) -> str | None:
    """NFC, trim, collapse inner white space to one space, full case folding."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = _SPACE_RUN.sub(" ", text.strip())
    return text.casefold()


@F.pandas_udf(T.StringType())
def _normalise_udf(names: pd.Series) -> pd.Series:
    return names.map(normalise_text, na_action="ignore")


def normalise_name(col: Column) -> Column:
    """Column of normalised names (NULL stays NULL)."""
    return _normalise_udf(col)


def _ship_by_value() -> None:
    """Pickle this module's functions by value so executors need not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
