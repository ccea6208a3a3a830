-- Expected rows of top five per continent.
WITH flat AS (
  SELECT c.record_id, c.name.common AS common_name, c.population, n.v AS continents
  FROM countries c, unnest(c.tld) t(v), unnest(c.idd.suffixes) s(v), unnest(c.capital) c1(v),
       unnest(c.capital) c2(v), unnest(c.timezones) z(v), unnest(c.continents) n(v)
)
SELECT DISTINCT continents, common_name, population, rank FROM (
  SELECT continents, common_name, population,
         CAST(dense_rank() OVER (PARTITION BY continents ORDER BY population DESC NULLS LAST) AS INTEGER) AS rank
  FROM flat
) WHERE rank <= 5
