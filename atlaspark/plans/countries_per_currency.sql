-- Distinct non-null cca3 per currency code.
SELECT k.v AS currency, count(DISTINCT c.cca3) AS n_countries
FROM countries c, unnest(map_keys(c.currencies)) k(v)
GROUP BY k.v
