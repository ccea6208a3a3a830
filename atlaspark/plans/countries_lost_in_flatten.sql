-- Records the flat table drops, with the first null or empty array.
SELECT record_id, cca3, missing FROM (
  SELECT record_id, cca3,
         CASE WHEN coalesce(len(tld), 0) = 0 THEN 'tld'
              WHEN coalesce(len(c.idd.suffixes), 0) = 0 THEN 'idd.suffixes'
              WHEN coalesce(len(capital), 0) = 0 THEN 'capital'
              WHEN coalesce(len(timezones), 0) = 0 THEN 'timezones'
              WHEN coalesce(len(continents), 0) = 0 THEN 'continents' END AS missing
  FROM countries c
) WHERE missing IS NOT NULL
