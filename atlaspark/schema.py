"""Declared schemas of the country data and its source tables.

The country schema is fixed and applied on read; nothing is inferred.  Keys
match JSON keys case-sensitively, so a payload spelling the currency member
``Symbol`` leaves ``symbol`` null (the spelling ``symbol`` is the one used
here).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _names_struct() -> T.StructType:
    return T.StructType([T.StructField("official", S), T.StructField("common", S)])


# The 27 fields of a country record, in declared order.
COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField(
            "name",
            T.StructType(
                [
                    T.StructField("common", S),
                    T.StructField("official", S),
                    T.StructField("nativeName", T.MapType(S, _names_struct())),
                ]
            ),
        ),
        T.StructField("tld", T.ArrayType(S)),
        T.StructField("cca2", S),
        T.StructField("ccn3", S),
        T.StructField("cca3", S),
        T.StructField("independent", T.BooleanType()),
        T.StructField("status", S),
        T.StructField("unMember", T.BooleanType()),
        T.StructField(
            "currencies",
            T.MapType(S, T.StructType([T.StructField("name", S), T.StructField("symbol", S)])),
        ),
        T.StructField(
            "idd",
            T.StructType([T.StructField("root", S), T.StructField("suffixes", T.ArrayType(S))]),
        ),
        T.StructField("capital", T.ArrayType(S)),
        T.StructField("altSpellings", T.ArrayType(S)),
        T.StructField("translations", T.MapType(S, _names_struct())),
        T.StructField("latlng", T.ArrayType(T.FloatType())),
        T.StructField("landlocked", T.BooleanType()),
        T.StructField("area", T.FloatType()),
        T.StructField(
            "demonyms",
            T.MapType(S, T.StructType([T.StructField("f", S), T.StructField("m", S)])),
        ),
        T.StructField("flag", S),
        T.StructField(
            "maps",
            T.StructType([T.StructField("googlemaps", S), T.StructField("openStreetMaps", S)]),
        ),
        T.StructField("population", T.IntegerType()),
        T.StructField(
            "car",
            T.StructType([T.StructField("signs", T.ArrayType(S)), T.StructField("side", S)]),
        ),
        T.StructField("timezones", T.ArrayType(S)),
        T.StructField("continents", T.ArrayType(S)),
        T.StructField("flags", T.MapType(S, S)),
        T.StructField("coatOfArms", T.MapType(S, S)),
        T.StructField("startOfWeek", S),
        T.StructField("capitalInfo", T.MapType(S, T.ArrayType(T.FloatType()))),
    ]
)

COUNTRY_FIELDS = [f.name for f in COUNTRY_SCHEMA.fields]

# Member names declared inside one entry of the currencies map.
CURRENCY_MEMBERS = ["name", "symbol"]

# Snapshot history of countries: two bookkeeping columns, then the record.
COUNTRIES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]
    + list(COUNTRY_SCHEMA.fields)
)

# Fetch log: one row per fetch attempt.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("url_index", T.LongType()),
        T.StructField("url", S),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", S),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", S),
        T.StructField("error", S),
    ]
)

ENDPOINTS_SCHEMA = T.StructType(
    [
        T.StructField("url_index", T.LongType()),
        T.StructField("url", S),
        T.StructField("resource", S),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SNAPSHOT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("line", S),
    ]
)

# The five arrays the flat table expands; a record with any of them null or
# empty yields no flat rows.
EXPANDED_ARRAYS = [
    ("tld", ("tld",)),
    ("idd.suffixes", ("idd", "suffixes")),
    ("capital", ("capital",)),
    ("timezones", ("timezones",)),
    ("continents", ("continents",)),
]
