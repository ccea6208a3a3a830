-- One row per top-level domain.
SELECT c.record_id, c.cca3, t.v AS tld FROM countries c, unnest(c.tld) t(v)
