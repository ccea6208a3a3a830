-- Struct members lifted to columns.
SELECT record_id, c.name.common AS common_name, c.name.official AS official_name,
       c.idd.root AS root_idd, c.car.side AS side_of_driving, c.maps.googlemaps AS googlemaps
FROM countries c
