"""Number spelling against a plain-Python speller."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atlaspark.functions.words import number_to_words
from tests.reference import spell


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=60))
def test_number_words_random(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r.w for r in df.select(number_to_words(F.col("n")).alias("w")).collect()]
    assert got == [spell(v) for v in values]
