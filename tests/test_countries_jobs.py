"""Country jobs without a SQL reference: brute force, round trips, bounds."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from atlaspark.functions.words import number_to_words
from atlaspark.operators import analytics as A
from atlaspark.operators.countries import eligible_records
from atlaspark.plans import countries as C
from atlaspark.schema import COUNTRIES_TABLE_SCHEMA
from tests.reference import normalise, spell


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    return v


def _bag(rows):
    return sorted((_freeze(r) for r in rows), key=repr)


def test_number_words_examples(spark):
    cases = {
        None: None, 0: "zero", -13: "minus thirteen", 21: "twenty-one", 100: "one hundred",
        101: "one hundred and one", 1001: "one thousand and one", 1100: "one thousand, one hundred",
        1001000: "one million, one thousand", 50000000: "fifty million",
        1402112000: "one billion, four hundred and two million, one hundred and twelve thousand",
        -(2**63): spell(-(2**63)), 2**63 - 1: spell(2**63 - 1),
    }
    df = spark.createDataFrame([(k,) for k in cases], "n bigint")
    got = {r.n: r.w for r in df.select("n", number_to_words(F.col("n")).alias("w")).collect()}
    assert got == cases


def test_population_in_words_matches_python(spark, odd):
    got = C.population_in_words(spark, odd).collect()
    assert all(r.words == spell(r.population) for r in got)


def test_distinct_countries_normalised(spark, odd):
    src = eligible_records(C._countries(spark, odd)).select("name.common").collect()
    want = {normalise(r[0]) for r in src if r[0] is not None} - {""}
    assert C.distinct_countries_normalised(spark, odd).first()["n"] == len(want)


def test_approx_counts_within_bounds(spark, sf001):
    exact = C.count_distinct_countries(spark, sf001).first()["n"]
    est = C.approx_distinct_countries(spark, sf001).first()["n_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    exact_by = {r["continents"]: r["count"] for r in C.countries_per_continent(spark, sf001).collect()}
    est_by = {r["continents"]: r["n_estimate"] for r in C.approx_countries_per_continent(spark, sf001).collect()}
    assert set(exact_by) == set(est_by)
    for k, v in exact_by.items():
        assert abs(est_by[k] - v) <= 0.05 * v + 1


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_population_quantiles_rank_error(spark, sf001):
    src = C._countries(spark, sf001).where("population is not null")
    pairs = src.select(F.explode("continents").alias("c"), "population").where("c is not null").collect()
    by = {}
    for c, p in pairs:
        by.setdefault(c, []).append(p)
    got = C.approx_population_quantiles(spark, sf001).collect()
    assert {r.continent for r in got} == set(by)
    for r in got:
        vals = by[r.continent]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v), (r.continent, q, v)


def test_current_countries_latest_per_code(spark, odd):
    src = _rows(C._countries(spark, odd).select("record_id", "snapshot_at", "cca3"))
    best = {}
    for r in src:
        if r["cca3"] is None:
            continue
        k = (r["snapshot_at"], r["record_id"])
        if r["cca3"] not in best or k > best[r["cca3"]]:
            best[r["cca3"]] = k
    cur = C.current_countries(spark, odd)
    assert cur.columns == C._countries(spark, odd).columns
    got = {r.cca3: r.record_id for r in cur.select("cca3", "record_id").collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_write_json_snapshot_round_trip(spark, odd, scratch):
    src = C._countries(spark, odd)
    back = C.write_json_snapshot_of(spark, src, f"{scratch}/snap")
    assert back.schema == src.schema
    assert _bag(_rows(back)) == _bag(_rows(src))


def test_write_json_snapshot_refuses_existing_folder(spark, odd, scratch):
    import pytest

    src = C._countries(spark, odd).limit(3)
    C.write_json_snapshot_of(spark, src, f"{scratch}/snap")
    with pytest.raises(Exception):
        C.write_json_snapshot_of(spark, src, f"{scratch}/snap")


def test_write_flat_table_round_trip(spark, odd, scratch):
    src = C._countries(spark, odd)
    back = C.write_flat_table_of(spark, src, f"{scratch}/flat")
    flat = C.flatten_countries_job(spark, odd)
    assert back.columns == flat.columns and back.schema == flat.schema
    assert _bag(_rows(back)) == _bag(_rows(flat))


def test_write_flat_table_odd_continent_names(spark, scratch):
    # Made-up continent names that folder names cannot carry as they are.
    from tests.test_flatten import edge_table

    df = edge_table(spark).withColumn(
        "continents", F.array(F.lit("Nor/th"), F.lit(""), F.lit("Ōcean ia"), F.lit(None).cast("string"))
    )
    back = C.write_flat_table_of(spark, df, f"{scratch}/flat")
    got = sorted((r[0] for r in back.select("continents").distinct().collect()), key=lambda x: (x is None, x))
    assert got == ["", "Nor/th", "Ōcean ia", None]


def test_preview_is_two_smallest_ids(spark, odd):
    got = [r.record_id for r in C.preview_countries(spark, odd).collect()]
    ids = sorted(r[0] for r in C._countries(spark, odd).select("record_id").collect())
    assert sorted(got) == ids[:2]


def test_dense_rank_matches_window(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.choice([None, 0, -1, 65535, 65536, -65536, 2**31 - 1, -(2**31)]) for _ in range(200)]
    vals += [rnd.randint(-(2**31), 2**31 - 1) for _ in range(300)]
    vals += [rnd.randint(-200000, 200000) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v int")
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    got = A.dense_rank_desc(df, "v", out="r")
    assert sorted(got.select("id", "v", "r").collect()) == sorted(want.select("id", "v", "r").collect())


def test_top_ranks_with_ties_and_nulls(spark):
    data = [("a", 10), ("b", 10), ("c", 9), ("d", None), ("e", 8), ("a", 8)]
    df = spark.createDataFrame(data, "name string, v int")
    got = sorted(A.top_ranks(df, ["name"], "v", k=5).collect(), key=lambda r: (r.rank, r.name))
    assert [(r.name, r.v, r.rank) for r in got] == [
        ("a", 10, 1), ("b", 10, 1), ("c", 9, 2), ("a", 8, 3), ("e", 8, 3), ("d", None, 4)
    ]
    got3 = A.top_ranks(df, ["name"], "v", k=2).collect()
    assert sorted((r.name, r.rank) for r in got3) == [("a", 1), ("b", 1), ("c", 2)]


def test_name_variants_matches_python(spark, odd):
    rows = C._countries(spark, odd).select("cca3", "name.common").collect()
    want = {}
    for cca3, name in rows:
        if cca3 is None or name is None:
            continue
        want.setdefault(cca3, set()).add(name)
    got = {r.cca3: (r.n_spellings, r.n_normalised) for r in C.name_variants(spark, odd).collect()}
    assert got == {k: (len(v), len({normalise(x) for x in v})) for k, v in want.items()}


def _check_outliers(by, got, factor):
    for r in got:
        assert _rank_ok([p for _, p in by[r.cca3]], 0.5, r.median_population)
        if r.median_population:
            assert abs(r.ratio - r.population / r.median_population) < 1e-9
        else:
            assert r.ratio is None
    flagged = {r.record_id for r in got}

    def off(p, m):
        return p > m * factor or p * factor < m

    for cca3, items in by.items():
        vals = sorted(p for _, p in items)
        n = len(vals)
        target = math.ceil(0.5 * n)
        tol = max(1, 0.01 * n)
        candidates = {v for i, v in enumerate(vals) if abs(i + 1 - target) <= tol}
        for rid, p in items:
            if all(off(p, m) for m in candidates):
                assert rid in flagged
            if not any(off(p, m) for m in candidates):
                assert rid not in flagged


def test_population_outliers_on_tables(spark, sf001):
    rows = C._countries(spark, sf001).select("record_id", "cca3", "population").collect()
    by = {}
    for r in rows:
        if r.cca3 is not None and r.population is not None:
            by.setdefault(r.cca3, []).append((r.record_id, r.population))
    _check_outliers(by, C.population_outliers(spark, sf001).collect(), 2.0)


def test_population_outliers_made_up(spark):
    # Made-up histories: AAA has an extra digit and a dropped digit, CCC was uninhabited.
    pops = {"AAA": [1000, 1010, 990, 10000, 100, 1005, 995], "BBB": [50, 51, 49], "CCC": [0, 0, 7]}
    rows, rid = [], 0
    for code, values in pops.items():
        for v in values:
            rows.append((rid, code, v))
            rid += 1
    rows.append((rid, None, 5))
    df = spark.createDataFrame(rows, "record_id long, cca3 string, population int").withColumn(
        "snapshot_at", F.lit(None).cast("timestamp_ntz")
    )
    got = C.population_outliers_of(df).collect()
    assert sorted(r.population for r in got) == [7, 100, 10000]
    by = {}
    for r_id, code, v in rows:
        if code is not None:
            by.setdefault(code, []).append((r_id, v))
    _check_outliers(by, got, 2.0)


def test_snapshot_freshness_ignores_session_time_zone(spark, odd):
    before = {r.cca3: r.hours_behind for r in C.snapshot_freshness(spark, odd).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {r.cca3: r.hours_behind for r in C.snapshot_freshness(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before


def test_name_code_conflicts_matches_python(spark, odd):
    rows = C._countries(spark, odd).select("cca3", "name.common").collect()
    by = {}
    for cca3, name in rows:
        if cca3 is None or name is None:
            continue
        key = normalise(name)
        if key:
            by.setdefault(key, set()).add(cca3)
    want = {k: (len(v), min(v), max(v)) for k, v in by.items() if len(v) > 1}
    got = {r.name: (r.n_codes, r.first_code, r.last_code) for r in C.name_code_conflicts(spark, odd).collect()}
    assert got == want


def test_name_code_conflicts_made_up(spark):
    # Made-up names: "Avel" under two codes (one padded and upper-case).
    rows = [("AVL", "Avel"), ("AVX", "  AVEL "), ("BOR", "Bor"), ("BOR", "bor"), (None, "Avel"), ("CEN", None)]
    df = spark.createDataFrame(rows, "cca3 string, common string").select(
        "cca3", F.struct(F.col("common")).alias("name")
    )
    got = [tuple(r) for r in C.name_code_conflicts_of(df).collect()]
    assert got == [("avel", 2, "AVL", "AVX")]


def test_conflicts_ignore_the_order_of_map_entries(spark, tmp_path):
    # Made-up snapshots: equal flags written in another order.
    schema = COUNTRIES_TABLE_SCHEMA
    entries = [{"png": "a", "svg": "b"}, {"svg": "b", "png": "a"}]
    rows = [tuple({"record_id": k, "cca3": "AAA", "flags": flags}.get(name) for name in schema.fieldNames()) for k, flags in enumerate(entries)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/countries.parquet")
    assert [(r.n_rows, r.n_contents) for r in C.snapshot_conflicts(spark, str(tmp_path)).collect()] == [(2, 1)]
