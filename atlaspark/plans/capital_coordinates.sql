-- Capital coordinates: map key latlng, then list position.
SELECT record_id, capitalInfo['latlng'][1] AS capital_lat, capitalInfo['latlng'][2] AS capital_long
FROM countries
