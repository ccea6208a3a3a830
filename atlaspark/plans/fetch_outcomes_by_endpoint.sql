-- Expected rows of fetch outcomes by endpoint.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
)
SELECT o.url_index, e.url, count(*) AS n_fetches,
       count(*) FILTER (WHERE usable) AS n_ok,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299 AND NOT usable) AS n_bad_body,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS n_client_error,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_no_response
FROM o LEFT JOIN endpoints e ON o.url_index = e.url_index
GROUP BY o.url_index, e.url
