-- Expected rows of count distinct countries.
WITH flat AS (
  SELECT c.record_id, c.name.common AS common_name, c.population, n.v AS continents
  FROM countries c, unnest(c.tld) t(v), unnest(c.idd.suffixes) s(v), unnest(c.capital) c1(v),
       unnest(c.capital) c2(v), unnest(c.timezones) z(v), unnest(c.continents) n(v)
)
SELECT count(*) AS n FROM (SELECT DISTINCT common_name FROM flat)
