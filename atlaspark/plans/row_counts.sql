-- Nested rows and flat rows (full expansion product, duplicates kept).
SELECT (SELECT count(*) FROM countries) AS nested_rows,
       (SELECT count(*) FROM countries c, unnest(c.tld) t(v), unnest(c.idd.suffixes) s(v),
               unnest(c.capital) c1(v), unnest(c.capital) c2(v), unnest(c.timezones) z(v),
               unnest(c.continents) n(v)) AS flat_rows
