-- Expected rows of snapshot field changes: per cca3 and declared field, the
-- snapshots (by snapshot_at, then record_id) whose field JSON, with map
-- entries in key order, differs from the previous snapshot of the same code.
WITH c AS (
  SELECT cca3, snapshot_at, record_id,
         to_json(CASE WHEN name IS NOT NULL THEN struct_pack(common := name.common, official := name.official, nativeName := map_from_entries(list_sort(map_entries(name.nativeName)))) END) AS "name",
         to_json("tld") AS "tld",
         to_json("cca2") AS "cca2",
         to_json("ccn3") AS "ccn3",
         to_json("cca3") AS "cca3",
         to_json("independent") AS "independent",
         to_json("status") AS "status",
         to_json("unMember") AS "unMember",
         to_json(map_from_entries(list_sort(map_entries("currencies")))) AS "currencies",
         to_json("idd") AS "idd",
         to_json("capital") AS "capital",
         to_json("altSpellings") AS "altSpellings",
         to_json(map_from_entries(list_sort(map_entries("translations")))) AS "translations",
         to_json("latlng") AS "latlng",
         to_json("landlocked") AS "landlocked",
         to_json("area") AS "area",
         to_json(map_from_entries(list_sort(map_entries("demonyms")))) AS "demonyms",
         to_json("flag") AS "flag",
         to_json("maps") AS "maps",
         to_json("population") AS "population",
         to_json("car") AS "car",
         to_json("timezones") AS "timezones",
         to_json("continents") AS "continents",
         to_json(map_from_entries(list_sort(map_entries("flags")))) AS "flags",
         to_json(map_from_entries(list_sort(map_entries("coatOfArms")))) AS "coatOfArms",
         to_json("startOfWeek") AS "startOfWeek",
         to_json(map_from_entries(list_sort(map_entries("capitalInfo")))) AS "capitalInfo"
  FROM countries WHERE cca3 IS NOT NULL
), l AS (
  SELECT *,
         lag("name") OVER w AS "p_name",
         lag("tld") OVER w AS "p_tld",
         lag("cca2") OVER w AS "p_cca2",
         lag("ccn3") OVER w AS "p_ccn3",
         lag("cca3") OVER w AS "p_cca3",
         lag("independent") OVER w AS "p_independent",
         lag("status") OVER w AS "p_status",
         lag("unMember") OVER w AS "p_unMember",
         lag("currencies") OVER w AS "p_currencies",
         lag("idd") OVER w AS "p_idd",
         lag("capital") OVER w AS "p_capital",
         lag("altSpellings") OVER w AS "p_altSpellings",
         lag("translations") OVER w AS "p_translations",
         lag("latlng") OVER w AS "p_latlng",
         lag("landlocked") OVER w AS "p_landlocked",
         lag("area") OVER w AS "p_area",
         lag("demonyms") OVER w AS "p_demonyms",
         lag("flag") OVER w AS "p_flag",
         lag("maps") OVER w AS "p_maps",
         lag("population") OVER w AS "p_population",
         lag("car") OVER w AS "p_car",
         lag("timezones") OVER w AS "p_timezones",
         lag("continents") OVER w AS "p_continents",
         lag("flags") OVER w AS "p_flags",
         lag("coatOfArms") OVER w AS "p_coatOfArms",
         lag("startOfWeek") OVER w AS "p_startOfWeek",
         lag("capitalInfo") OVER w AS "p_capitalInfo",
         row_number() OVER w > 1 AS has_prev
  FROM c
  WINDOW w AS (PARTITION BY cca3 ORDER BY snapshot_at, record_id)
), f AS (
    SELECT cca3, 'name' AS field, ("p_name" IS DISTINCT FROM "name") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'tld' AS field, ("p_tld" IS DISTINCT FROM "tld") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'cca2' AS field, ("p_cca2" IS DISTINCT FROM "cca2") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'ccn3' AS field, ("p_ccn3" IS DISTINCT FROM "ccn3") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'cca3' AS field, ("p_cca3" IS DISTINCT FROM "cca3") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'independent' AS field, ("p_independent" IS DISTINCT FROM "independent") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'status' AS field, ("p_status" IS DISTINCT FROM "status") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'unMember' AS field, ("p_unMember" IS DISTINCT FROM "unMember") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'currencies' AS field, ("p_currencies" IS DISTINCT FROM "currencies") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'idd' AS field, ("p_idd" IS DISTINCT FROM "idd") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'capital' AS field, ("p_capital" IS DISTINCT FROM "capital") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'altSpellings' AS field, ("p_altSpellings" IS DISTINCT FROM "altSpellings") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'translations' AS field, ("p_translations" IS DISTINCT FROM "translations") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'latlng' AS field, ("p_latlng" IS DISTINCT FROM "latlng") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'landlocked' AS field, ("p_landlocked" IS DISTINCT FROM "landlocked") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'area' AS field, ("p_area" IS DISTINCT FROM "area") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'demonyms' AS field, ("p_demonyms" IS DISTINCT FROM "demonyms") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'flag' AS field, ("p_flag" IS DISTINCT FROM "flag") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'maps' AS field, ("p_maps" IS DISTINCT FROM "maps") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'population' AS field, ("p_population" IS DISTINCT FROM "population") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'car' AS field, ("p_car" IS DISTINCT FROM "car") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'timezones' AS field, ("p_timezones" IS DISTINCT FROM "timezones") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'continents' AS field, ("p_continents" IS DISTINCT FROM "continents") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'flags' AS field, ("p_flags" IS DISTINCT FROM "flags") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'coatOfArms' AS field, ("p_coatOfArms" IS DISTINCT FROM "coatOfArms") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'startOfWeek' AS field, ("p_startOfWeek" IS DISTINCT FROM "startOfWeek") AS changed FROM l WHERE has_prev
    UNION ALL SELECT cca3, 'capitalInfo' AS field, ("p_capitalInfo" IS DISTINCT FROM "capitalInfo") AS changed FROM l WHERE has_prev
), n AS (
  SELECT cca3, count(*) AS n_snapshots FROM c GROUP BY cca3
), every AS (
  SELECT cca3, unnest(['name', 'tld', 'cca2', 'ccn3', 'cca3', 'independent', 'status', 'unMember', 'currencies', 'idd', 'capital', 'altSpellings', 'translations', 'latlng', 'landlocked', 'area', 'demonyms', 'flag', 'maps', 'population', 'car', 'timezones', 'continents', 'flags', 'coatOfArms', 'startOfWeek', 'capitalInfo']) AS field, n_snapshots FROM n
)
SELECT e.cca3, e.field, e.n_snapshots,
       coalesce((SELECT count(*) FROM f WHERE f.cca3 = e.cca3 AND f.field = e.field AND f.changed), 0) AS n_changes
FROM every e
