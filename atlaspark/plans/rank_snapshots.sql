SELECT record_id,
       dense_rank() OVER (ORDER BY snapshot_at DESC NULLS LAST) AS time_rank,
       dense_rank() OVER (ORDER BY area + CAST(0 AS FLOAT) DESC NULLS LAST) AS area_rank,
       dense_rank() OVER (ORDER BY name.official COLLATE "C" ASC NULLS LAST) AS name_rank
FROM countries
