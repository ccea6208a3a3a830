"""Flat tables against a brute-force product computed in Python."""

from __future__ import annotations

import itertools
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlaspark.operators.countries import FLAT_COLUMNS, flatten_countries
from atlaspark.operators.flatten import flatten_any
from atlaspark.plans import countries as C
from atlaspark.schema import COUNTRIES_TABLE_SCHEMA


def _get(lst, i):
    return lst[i] if lst is not None and -len(lst) <= i < len(lst) and i >= 0 else None


def _expected_flat(rows, compat=True):
    out = []
    for r in rows:
        name = r["name"] or {}
        idd = r["idd"] or {}
        car = r["car"] or {}
        cap_info = r["capitalInfo"] or {}
        flags = r["flags"] or {}
        arms = r["coatOfArms"] or {}

        def arr(a):
            if compat:
                return a or []
            return a if a else [None]

        caps = arr(r["capital"])
        lists = [arr(r["tld"]), arr(idd.get("suffixes") if idd else None), caps]
        if compat:
            lists.append(caps)
        lists += [arr(r["timezones"]), arr(r["continents"])]
        for combo in itertools.product(*lists):
            if compat:
                tld, suf, c1, c2, tz, cont = combo
            else:
                tld, suf, c2, tz, cont = combo
            out.append((
                r["record_id"], name.get("common"), tld, suf, (c1 if compat else None), c2, tz, cont,
                _get(r["latlng"], 0), _get(r["latlng"], 1), r["population"], car.get("side"),
                flags.get("png"), arms.get("svg"), _get(cap_info.get("latlng"), 0),
                _get(cap_info.get("latlng"), 1),
            ))
    return out


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def _actual(df, compat=True):
    cols = ["record_id", "common_name", "tld", "suffixes_idd"]
    cols += ["captial"] if compat else []
    cols += ["capital", "timeZones", "continents", "latitude", "longitude", "population",
             "side_of_driving", "flag_in_png", "coatOfArms_svg", "capital_lat", "capital_long"]
    rows = []
    for r in df.select(*cols).collect():
        d = r.asDict()
        rows.append((d["record_id"], d["common_name"], d["tld"], d["suffixes_idd"], d.get("captial"),
                     d["capital"], d["timeZones"], d["continents"], d["latitude"], d["longitude"],
                     d["population"], d["side_of_driving"], d["flag_in_png"], d["coatOfArms_svg"],
                     d["capital_lat"], d["capital_long"]))
    return rows


def test_flatten_matches_brute_force(spark, odd):
    src = C._countries(spark, odd)
    rows = [r.asDict(recursive=True) for r in src.collect()]
    want = sorted(_expected_flat(rows), key=_key)
    got = sorted(_actual(C.flatten_countries_job(spark, odd)), key=_key)
    assert got == want


def test_flatten_outer_matches_brute_force(spark, odd):
    src = C._countries(spark, odd)
    rows = [r.asDict(recursive=True) for r in src.collect()]
    want = sorted(_expected_flat(rows, compat=False), key=_key)
    got = sorted(_actual(C.flatten_countries_outer_job(spark, odd), compat=False), key=_key)
    assert got == want
    # every record survives the outer form
    assert {g[0] for g in got} == {r["record_id"] for r in rows}


def test_flat_schema_and_row_count(spark, sf001):
    flat = C.flatten_countries_job(spark, sf001)
    assert flat.columns == ["record_id"] + FLAT_COLUMNS
    assert len(FLAT_COLUMNS) == 35
    counts = C.row_counts(spark, sf001).first()
    assert counts["flat_rows"] == flat.count()
    assert counts["nested_rows"] == C._countries(spark, sf001).count()
    types = dict(flat.dtypes)
    assert types["Native_name"].startswith("map<") and types["maps"].startswith("struct<")
    assert types["latitude"] == "float" and types["population"] == "int"


# Eleven made-up edge-case records (invented names and values).
EDGE_RECORDS = [
    {"name": {"common": "Avel", "official": "Republic of Avel", "nativeName": {"ave": {"official": "Avél Respublik", "common": "Avél"}}}, "tld": [".av", ".avl"], "cca2": "AV", "ccn3": "004", "cca3": "AVL", "independent": True, "status": "assigned", "unMember": True, "currencies": {"AVC": {"name": "Avel crown", "symbol": "¤"}}, "idd": {"root": "+8", "suffixes": ["6"]}, "capital": ["Ava"], "altSpellings": ["AV", "Avél"], "translations": {"fra": {"official": "République d'Avel", "common": "Avel"}}, "latlng": [35.0, 105.5], "landlocked": False, "area": 1250.5, "demonyms": {"eng": {"f": "Avelan", "m": "Avelan"}}, "flag": "⚑", "maps": {"googlemaps": "https://example.com/g/av", "openStreetMaps": "https://example.com/o/av"}, "population": 1402112000, "car": {"signs": ["AV"], "side": "right"}, "timezones": ["UTC+08:00"], "continents": ["Asia"], "flags": {"png": "av.png", "svg": "av.svg"}, "coatOfArms": {"png": "av-c.png", "svg": "av-c.svg"}, "startOfWeek": "monday", "capitalInfo": {"latlng": [39.75, 116.25]}, "undeclared": 1},
    {"name": {"common": "Bor"}, "tld": [".bo"], "idd": {"suffixes": ["3", "4"]}, "capital": ["Bora"], "timezones": ["UTC+03:00", "UTC+04:00", "UTC+05:00"], "continents": ["Europe", "Asia"], "population": 144000000, "area": 17098243.0},
    {"name": {"common": "Cend"}, "tld": [".ce"], "idd": {"suffixes": ["7"]}, "capital": ["C1", "C2", "C3"], "timezones": ["UTC"], "continents": ["Africa"], "population": 60000000},
    {"name": {"common": "Dov"}, "tld": [".do"], "idd": {"suffixes": ["8"]}, "capital": ["Dova"], "timezones": ["UTC"], "continents": ["Africa"], "population": 60000000, "coatOfArms": {}, "capitalInfo": {}},
    {"name": {"common": "Elm"}, "tld": [".el"], "idd": {"suffixes": ["9"]}, "capital": ["Elma"], "timezones": ["UTC"], "continents": ["Europe"], "population": 50000000, "latlng": [10.0]},
    {"name": {"common": "Fen"}, "tld": [".fe"], "idd": {"suffixes": ["1"]}, "capital": ["Fena"], "timezones": ["UTC"], "continents": ["Oceania"], "population": 900, "area": 21},
    {"name": {"common": "Gal"}, "tld": [".ga"], "idd": {"suffixes": ["2"]}, "capital": ["Gala"], "timezones": ["UTC"], "continents": ["Europe"], "population": 800},
    {"name": {"common": "Hol"}, "tld": [".ho"], "idd": {}, "timezones": ["UTC"], "continents": ["Antarctica"], "population": 2000000000},
    {"name": {"common": "Ist"}, "tld": [], "idd": {"suffixes": ["5"]}, "capital": ["Ista"], "timezones": ["UTC"], "continents": ["Europe"], "population": 70000000},
    {"name": {"common": "Jun"}, "tld": [".ju"], "idd": {"suffixes": ["0"]}, "capital": [None], "timezones": ["UTC"], "continents": ["Oceania"]},
    {"tld": [".xx"], "idd": {"suffixes": ["11"]}, "capital": ["X"], "timezones": ["UTC"], "continents": ["Europe"], "population": 700},
]


def edge_table(spark):
    """The made-up records typed through the declared schema."""
    from atlaspark.sources.payloads import apply_schema

    rows = [(i, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(EDGE_RECORDS)]
    df = spark.createDataFrame(rows, "record_id long, text string")
    typed = apply_schema(df, "text")
    return typed.withColumn("snapshot_at", F.lit(None).cast("timestamp_ntz")).select(
        *COUNTRIES_TABLE_SCHEMA.fieldNames()
    )


def test_edge_records_row_multiplication(spark):
    df = edge_table(spark)
    assert flatten_countries(df).count() == 29
    assert flatten_countries(df, compat=False).count() == 25
    per = {r["common_name"]: r["count"] for r in flatten_countries(df).groupBy("common_name").count().collect()}
    assert per["Bor"] == 12 and per["Cend"] == 9 and "Hol" not in per and "Ist" not in per
    area = flatten_countries(df).where("common_name = 'Bor'").select("area").first()[0]
    assert area == 17098244.0  # float32 rounding of 17098243


def test_flatten_any_leaves_only(spark, odd):
    df = C.flatten_any_schema(spark, odd)
    nested = (T.StructType, T.ArrayType, T.MapType)
    assert not any(isinstance(f.dataType, nested) for f in df.schema.fields)
    assert "name_common" in df.columns and "capitalInfo_value" in df.columns
    src = C._countries(spark, odd)
    # every record keeps at least one row and its scalar leaves
    per = df.groupBy("record_id").agg(F.countDistinct("cca3").alias("c")).where("c > 1").count()
    assert per == 0
    assert df.select("record_id").distinct().count() == src.count()


def test_flatten_any_row_count_is_sum_of_elements(spark):
    data = [(1, [1, 2, 3], {"a": [1.0, 2.0]}), (2, None, {}), (3, [], {"b": None, "c": [5.0]})]
    df = spark.createDataFrame(data, "id int, xs array<int>, m map<string,array<float>>")
    out = flatten_any(df)
    assert sorted(out.columns) == ["id", "m_key", "m_value", "xs"]
    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    got = sorted(((r.id, r.xs, r.m_key, r.m_value) for r in out.collect()), key=key)
    want = sorted(
        [
            (1, 1, None, None), (1, 2, None, None), (1, 3, None, None),
            (1, None, "a", 1.0), (1, None, "a", 2.0),
            (2, None, None, None),
            (3, None, "b", None), (3, None, "c", 5.0),
        ],
        key=key,
    )
    assert got == want
    product = flatten_any(df, product=True)
    assert product.where("id = 1").count() == 6


def _leaf_rows(value, dtype):
    """Rows the generic flatten gives a value: the element counts of all its
    collections (found through structs) summed recursively, at least one."""
    def collections(v, t):
        if isinstance(t, T.StructType):
            for f in t.fields:
                yield from collections(None if v is None else v.get(f.name), f.dataType)
        elif isinstance(t, (T.ArrayType, T.MapType)):
            yield v, t

    total = 0
    for v, t in collections(value, dtype):
        if v is None:
            continue
        if isinstance(t, T.ArrayType):
            total += sum(_leaf_rows(e, t.elementType) for e in v)
        else:
            total += sum(_leaf_rows(e, t.valueType) for e in v.values())
    return max(1, total)


def test_flatten_any_rows_per_record(spark, odd):
    src = C._countries(spark, odd)
    want = {r["record_id"]: _leaf_rows(r, src.schema) for r in (x.asDict(recursive=True) for x in src.collect())}
    got = {r.record_id: r["count"] for r in C.flatten_any_schema(spark, odd).groupBy("record_id").count().collect()}
    assert got == want


def test_sorted_maps_compares_maps_by_content(spark):
    from pyspark.sql import functions as F

    from atlaspark.operators.columns import sorted_maps

    schema = "k long, s struct<a: string, m: map<string, map<string, int>>>"
    rows = [
        (1, ("x", {"b": {"z": 1, "y": 2}, "a": {}})),
        (2, ("x", {"a": {}, "b": {"y": 2, "z": 1}})),
        (3, None),
        (4, ("x", None)),
    ]
    df = spark.createDataFrame(rows, schema)
    out = df.select("k", F.to_json(sorted_maps(F.col("s"), df.schema["s"].dataType)).alias("j"))
    got = {r.k: r.j for r in out.collect()}
    assert got[1] == got[2] == '{"a":"x","m":{"a":{},"b":{"y":2,"z":1}}}'
    assert got[3] is None and got[4] == '{"a":"x"}'


def test_flatten_any_numbers_clashing_names(spark):
    rows = spark.sql(
        "SELECT 1 AS a_b, named_struct('b', 2, 'B_key', 3) AS a, map('k', 4) AS m, 5 AS m_key, array(6) AS x_y, named_struct('y', array(7)) AS x"
    )
    got = flatten_any(rows)
    assert got.columns == ["a_b", "a_b_2", "a_B_key", "m_key", "m_key_2", "m_value", "x_y", "x_y_2"]
    found = {(r.m_key_2, r.m_value, r.x_y, r.x_y_2) for r in got.collect()}
    assert found == {("k", 4, None, None), (None, None, 6, None), (None, None, None, 7)}


def test_flatten_any_has_no_limit_of_depth(spark):
    kind = "array<" * 70 + "int" + ">" * 70
    text = "[" * 70 + "1" + "]" * 70
    assert flatten_any(spark.sql(f"SELECT from_json('{text}', '{kind}') AS v")).columns == ["v"]
