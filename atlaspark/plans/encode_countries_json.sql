-- Compact JSON of chosen fields, nulls written out.
SELECT record_id,
       to_json({'cca3': cca3, 'common_name': c.name.common, 'tld': tld, 'population': population})::VARCHAR AS json
FROM countries c
