"""Wall-clock helpers do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from atlaspark.functions.time import hour_start, micros_between


def test_hour_start_and_difference_in_a_dst_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' a, timestamp_ntz'2026-03-08 05:00:00' b")
        r = df.select(hour_start(F.col("a")).alias("h"), micros_between(F.col("a"), F.col("b")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(r.h) == "2026-03-08 02:00:00"
    assert r.d == int(2.5 * 3600 * 1e6)


def test_wall_micros_matches_python(spark):
    import datetime as dt

    from atlaspark.functions.time import wall_micros

    values = [dt.datetime(1970, 1, 1), dt.datetime(2026, 3, 8, 2, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
              dt.datetime(2026, 11, 1, 1, 30)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in df.select(wall_micros(F.col("t"))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
