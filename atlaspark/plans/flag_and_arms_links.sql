-- Image links looked up by map key.
SELECT record_id, flags['png'] AS flag_in_png, flags['svg'] AS flag_in_svg,
       coatOfArms['png'] AS coatOfArms_png, coatOfArms['svg'] AS coatOfArms_svg
FROM countries
