-- Hours from each code's newest snapshot to the table's newest snapshot.
SELECT cca3, max(snapshot_at) AS last_snapshot_at, count(*) AS n_snapshots,
       (epoch_us((SELECT max(snapshot_at) FROM countries)) - epoch_us(max(snapshot_at))) / 3600000000.0
         AS hours_behind
FROM countries WHERE cca3 IS NOT NULL
GROUP BY cca3
