-- One row per response_id (copies are identical).
SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
