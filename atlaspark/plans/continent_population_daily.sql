-- Every day with every country's last known population and continents on it.
WITH known AS (SELECT *, CAST(snapshot_at AS DATE) AS d FROM countries WHERE cca3 IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM known),
codes AS (SELECT DISTINCT cca3 FROM known),
per_day AS (
  SELECT cca3, d,
         arg_max(population, (snapshot_at, record_id)) FILTER (WHERE population IS NOT NULL) AS population,
         max((snapshot_at, record_id)) FILTER (WHERE population IS NOT NULL) AS population_at,
         arg_max(continents, (snapshot_at, record_id)) FILTER (WHERE len(list_filter(continents, lambda c: c IS NOT NULL)) > 0) AS continents,
         max((snapshot_at, record_id)) FILTER (WHERE len(list_filter(continents, lambda c: c IS NOT NULL)) > 0) AS continents_at
  FROM known GROUP BY cca3, d),
state AS (
  SELECT day, codes.cca3, arg_max(population, population_at) AS population, arg_max(continents, continents_at) AS continents
  FROM days, codes JOIN per_day ON per_day.cca3 = codes.cca3 AND per_day.d <= days.day
  GROUP BY day, codes.cca3),
members AS (
  SELECT DISTINCT day, cca3, population, unnest(continents) AS continent FROM state WHERE population IS NOT NULL AND continents IS NOT NULL)
SELECT day, continent, count(*) AS n_countries, CAST(sum(population) AS BIGINT) AS population
FROM members WHERE continent IS NOT NULL GROUP BY day, continent
