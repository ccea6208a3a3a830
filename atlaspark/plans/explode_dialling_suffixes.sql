-- One row per dialling suffix.
SELECT c.record_id, c.cca3, c.idd.root AS root_idd, s.v AS suffix
FROM countries c, unnest(c.idd.suffixes) s(v)
