-- Expected rows of endpoint poll backoff: per active endpoint, the fetches
-- after its newest usable one and the next poll time that follows from them
-- (900 s doubled per trailing failure, at most 6 doublings).
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT url_index, response_id, fetched_at,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
), s AS (
  SELECT url_index, max(fetched_at) AS last_attempt_at,
         max(fetched_at) FILTER (WHERE usable) AS last_success_at
  FROM o GROUP BY url_index
), t AS (
  SELECT o.url_index, count(*) AS trailing_failures
  FROM o
  WHERE NOT EXISTS (
    SELECT 1 FROM o AS g
    WHERE g.url_index = o.url_index AND g.usable
      AND (g.fetched_at > o.fetched_at OR (g.fetched_at = o.fetched_at AND g.response_id >= o.response_id))
  )
  GROUP BY o.url_index
), j AS (
  SELECT e.url_index, e.url, e.added_at, s.last_attempt_at, s.last_success_at,
         CAST(coalesce(t.trailing_failures, 0) AS BIGINT) AS trailing_failures
  FROM endpoints e
  LEFT JOIN s ON s.url_index = e.url_index
  LEFT JOIN t ON t.url_index = e.url_index
  WHERE e.active IS NOT FALSE
)
SELECT url_index, url, last_attempt_at, last_success_at, trailing_failures,
       CAST(900 * pow(2, least(trailing_failures, 6)) AS BIGINT) AS backoff_seconds,
       coalesce(last_attempt_at + to_seconds(CAST(900 * pow(2, least(trailing_failures, 6)) AS BIGINT)),
                added_at) AS next_poll_at
FROM j
