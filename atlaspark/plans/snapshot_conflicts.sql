-- Expected rows of snapshot conflicts: (cca3, snapshot_at) loaded more than once.
SELECT cca3, snapshot_at, count(*) AS n_rows,
       count(DISTINCT to_json(struct_pack(name, tld, cca2, ccn3, cca3, independent, status, unMember,
                                          currencies, idd, capital, altSpellings, translations, latlng,
                                          landlocked, area, demonyms, flag, maps, population, car,
                                          timezones, continents, flags, coatOfArms, startOfWeek,
                                          capitalInfo))) AS n_contents,
       count(DISTINCT population) AS n_populations
FROM countries WHERE cca3 IS NOT NULL
GROUP BY cca3, snapshot_at
HAVING count(*) > 1
