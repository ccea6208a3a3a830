-- Expected rows of latest response per endpoint.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
)
SELECT url_index, response_id, fetched_at, CAST(json_array_length(CASE WHEN usable THEN body END) AS INTEGER) AS n_records
FROM o WHERE usable
QUALIFY row_number() OVER (PARTITION BY url_index ORDER BY fetched_at DESC, response_id DESC) = 1
