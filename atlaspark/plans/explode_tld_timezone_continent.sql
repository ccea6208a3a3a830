-- Cartesian product of three arrays per record.
SELECT c.record_id, t.v AS tld, z.v AS timezone, n.v AS continent
FROM countries c, unnest(c.tld) t(v), unnest(c.timezones) z(v), unnest(c.continents) n(v)
