-- Expected rows of currency changes: snapshots whose sorted currency codes differ from the previous one.
WITH c AS (
  SELECT cca3, record_id, snapshot_at, array_to_string(list_sort(map_keys(currencies)), ',') AS cur
  FROM countries WHERE cca3 IS NOT NULL
), l AS (
  SELECT *, lag(cur) OVER (PARTITION BY cca3 ORDER BY snapshot_at, record_id) AS prev,
         row_number() OVER (PARTITION BY cca3 ORDER BY snapshot_at, record_id) AS rn
  FROM c
)
SELECT cca3, record_id, snapshot_at, prev AS previous_currencies, cur AS currencies
FROM l WHERE rn > 1 AND cur IS DISTINCT FROM prev
