-- One row per record and translation language.
SELECT c.record_id, e.kv.key AS lang, e.kv.value.official AS official, e.kv.value.common AS common
FROM countries c, unnest(map_entries(c.translations)) e(kv)
