-- Expected rows of endpoint failure streaks (gaps and islands over each endpoint's fetches).
WITH r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
), s AS (
  SELECT url_index, response_id, fetched_at, NOT usable AS failed,
         sum(CASE WHEN usable THEN 1 ELSE 0 END)
           OVER (PARTITION BY url_index ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM o
), runs AS (
  SELECT url_index, grp, count(*) AS len, max(fetched_at) AS ended FROM s WHERE failed GROUP BY url_index, grp
), best AS (
  SELECT url_index, len, ended FROM runs
  QUALIFY row_number() OVER (PARTITION BY url_index ORDER BY len DESC, ended DESC) = 1
)
SELECT s.url_index, count(*) AS n_fetches, count(*) FILTER (WHERE failed) AS n_failed,
       coalesce(b.len, 0) AS longest_failure_run, b.ended AS run_ended_at
FROM s LEFT JOIN best b ON s.url_index = b.url_index
GROUP BY s.url_index, b.len, b.ended
