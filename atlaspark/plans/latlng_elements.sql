-- latlng elements 0 and 1 (DuckDB lists start at 1).
SELECT record_id, latlng[1] AS latitude, latlng[2] AS longitude FROM countries
