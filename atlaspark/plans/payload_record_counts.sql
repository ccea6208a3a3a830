-- Expected rows of payload record counts.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
)
SELECT response_id, url_index, http_status,
       CASE WHEN usable THEN CAST(json_array_length(CASE WHEN usable THEN body END) AS INTEGER) END AS n_records
FROM o
