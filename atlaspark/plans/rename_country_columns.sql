-- Top-level country columns picked and renamed.
SELECT record_id, snapshot_at, cca3 AS code3, cca2 AS code2, ccn3 AS numeric_code,
       unMember AS un_member, startOfWeek AS start_of_week, population
FROM countries
