-- Expected rows of quarantine responses.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
)
SELECT response_id, url_index, http_status, reason FROM (
  SELECT response_id, url_index, http_status,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM o
) WHERE reason IS NOT NULL
