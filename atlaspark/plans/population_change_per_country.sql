-- First and last population per cca3.
WITH s AS (SELECT * FROM countries WHERE cca3 IS NOT NULL AND population IS NOT NULL)
SELECT cca3,
       arg_min(snapshot_at, (snapshot_at, record_id)) AS first_snapshot_at,
       arg_min(population, (snapshot_at, record_id)) AS first_population,
       arg_max(snapshot_at, (snapshot_at, record_id)) AS last_snapshot_at,
       arg_max(population, (snapshot_at, record_id)) AS last_population,
       CAST(arg_max(population, (snapshot_at, record_id)) AS BIGINT)
         - CAST(arg_min(population, (snapshot_at, record_id)) AS BIGINT) AS change,
       count(*) AS n_snapshots
FROM s GROUP BY cca3
