-- Expected rows of population in words: groups of three digits spelled with word lists.
WITH w AS (SELECT ['', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten', 'eleven', 'twelve', 'thirteen', 'fourteen', 'fifteen', 'sixteen', 'seventeen', 'eighteen', 'nineteen'] AS u, ['', '', 'twenty', 'thirty', 'forty', 'fifty', 'sixty', 'seventy', 'eighty', 'ninety'] AS t),
g AS (
  SELECT record_id, population, abs(CAST(population AS BIGINT)) AS a FROM countries
), d AS (
  SELECT record_id, population, a % 1000 AS g0, (a // 1000) % 1000 AS g1,
         (a // 1000000) % 1000 AS g2, (a // 1000000000) % 1000 AS g3
  FROM g
), s AS (
  SELECT record_id, population, g0,
         concat_ws(' and ', CASE WHEN g0 >= 100 THEN u[g0 // 100 + 1] || ' hundred' END, CASE WHEN g0 % 100 = 0 THEN NULL WHEN g0 % 100 < 20 THEN u[g0 % 100 + 1] WHEN g0 % 10 = 0 THEN t[(g0 % 100) // 10 + 1] ELSE t[(g0 % 100) // 10 + 1] || '-' || u[g0 % 10 + 1] END) AS w0,
         concat_ws(', ',
           CASE WHEN g3 > 0 THEN concat_ws(' and ', CASE WHEN g3 >= 100 THEN u[g3 // 100 + 1] || ' hundred' END, CASE WHEN g3 % 100 = 0 THEN NULL WHEN g3 % 100 < 20 THEN u[g3 % 100 + 1] WHEN g3 % 10 = 0 THEN t[(g3 % 100) // 10 + 1] ELSE t[(g3 % 100) // 10 + 1] || '-' || u[g3 % 10 + 1] END) || ' billion' END,
           CASE WHEN g2 > 0 THEN concat_ws(' and ', CASE WHEN g2 >= 100 THEN u[g2 // 100 + 1] || ' hundred' END, CASE WHEN g2 % 100 = 0 THEN NULL WHEN g2 % 100 < 20 THEN u[g2 % 100 + 1] WHEN g2 % 10 = 0 THEN t[(g2 % 100) // 10 + 1] ELSE t[(g2 % 100) // 10 + 1] || '-' || u[g2 % 10 + 1] END) || ' million' END,
           CASE WHEN g1 > 0 THEN concat_ws(' and ', CASE WHEN g1 >= 100 THEN u[g1 // 100 + 1] || ' hundred' END, CASE WHEN g1 % 100 = 0 THEN NULL WHEN g1 % 100 < 20 THEN u[g1 % 100 + 1] WHEN g1 % 10 = 0 THEN t[(g1 % 100) // 10 + 1] ELSE t[(g1 % 100) // 10 + 1] || '-' || u[g1 % 10 + 1] END) || ' thousand' END) AS higher
  FROM d, w
)
SELECT record_id, population,
       CASE WHEN population IS NULL THEN NULL
            WHEN population = 0 THEN 'zero'
            ELSE (CASE WHEN population < 0 THEN 'minus ' ELSE '' END) ||
                 (CASE WHEN g0 = 0 THEN higher WHEN higher = '' THEN w0
                       WHEN g0 < 100 THEN higher || ' and ' || w0 ELSE higher || ', ' || w0 END)
       END AS words
FROM s
