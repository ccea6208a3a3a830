-- Expected rows of records per endpoint day.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
)
SELECT url_index, CAST(fetched_at AS DATE) AS day, count(*) AS n_fetches,
       CAST(coalesce(sum(CASE WHEN usable THEN json_array_length(CASE WHEN usable THEN body END) END), 0) AS BIGINT) AS n_records
FROM o GROUP BY url_index, CAST(fetched_at AS DATE)
