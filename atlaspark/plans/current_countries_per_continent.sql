-- Expected rows of current countries per continent.
WITH cur AS (
  SELECT * FROM countries WHERE cca3 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cca3 ORDER BY snapshot_at DESC, record_id DESC) = 1
), flat AS (
  SELECT c.record_id, c.name.common AS common_name, c.population, n.v AS continents
  FROM cur c, unnest(c.tld) t(v), unnest(c.idd.suffixes) s(v), unnest(c.capital) c1(v),
       unnest(c.capital) c2(v), unnest(c.timezones) z(v), unnest(c.continents) n(v)
)
SELECT continents, count(*) AS count FROM (SELECT DISTINCT common_name, continents FROM flat)
GROUP BY continents
