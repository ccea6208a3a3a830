-- Expected rows of busiest endpoints.
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
)
SELECT url_index, n_fetches, CAST(position AS INTEGER) AS position FROM (
  SELECT url_index, count(*) AS n_fetches,
         row_number() OVER (ORDER BY count(*) DESC, url_index ASC) AS position
  FROM o GROUP BY url_index
) WHERE position <= 10
