-- Expected rows of undeclared record keys.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
), recs AS (
  SELECT o.response_id, e.pos, e.rec
  FROM o, unnest(CAST(json_extract(CASE WHEN usable THEN body END, '$[*]') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
  WHERE usable AND json_type(e.rec) = 'OBJECT'
), keys AS (
  SELECT DISTINCT response_id, pos, k.v AS key FROM recs, unnest(json_keys(rec)) k(v)
  UNION
  SELECT DISTINCT response_id, pos, 'currencies.*.' || m.v AS key
  FROM recs, unnest(json_keys(rec, '$.currencies')) c(v),
       unnest(json_keys(json_extract(rec, '$.currencies')->c.v)) m(v)
  WHERE json_type(rec, '$.currencies') = 'OBJECT'
), declared AS (
  SELECT unnest(['name', 'tld', 'cca2', 'ccn3', 'cca3', 'independent', 'status', 'unMember',
                 'currencies', 'idd', 'capital', 'altSpellings', 'translations', 'latlng',
                 'landlocked', 'area', 'demonyms', 'flag', 'maps', 'population', 'car',
                 'timezones', 'continents', 'flags', 'coatOfArms', 'startOfWeek', 'capitalInfo',
                 'currencies.*.name', 'currencies.*.symbol']) AS d
)
SELECT key, count(*) AS n_records,
       (SELECT d FROM declared WHERE lower(d) = lower(key)) AS case_of
FROM keys WHERE key NOT IN (SELECT d FROM declared)
GROUP BY key
