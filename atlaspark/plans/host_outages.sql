-- Expected rows of host outages: per host (from the allowed endpoint URLs)
-- and hour of fetched_at, the endpoints fetched and those whose every fetch
-- in that hour failed.
WITH t AS (
  SELECT url_index, url, regexp_replace(url, '^\s+|\s+$', '', 'g') AS tu FROM endpoints
), p AS (
  SELECT url_index, url,
         regexp_matches(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$') AS m,
         lower(regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 1)) AS scheme,
         lower(regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 2)) AS host
  FROM t
), e AS (
  SELECT url_index, host FROM p
  WHERE url IS NOT NULL AND m AND scheme IN ('http', 'https') AND host <> ''
), o AS (
  SELECT url_index, date_trunc('hour', fetched_at) AS hour,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM responses
), per AS (
  SELECT url_index, hour, bool_or(usable) AS any_ok FROM o GROUP BY url_index, hour
)
SELECT e.host, per.hour,
       count(*) AS n_endpoints,
       count(*) FILTER (WHERE NOT any_ok) AS n_failed_endpoints,
       (count(*) FILTER (WHERE NOT any_ok)) / count(*) AS failed_share,
       count(*) >= 2 AND count(*) FILTER (WHERE NOT any_ok) = count(*) AS outage
FROM per JOIN e ON e.url_index = per.url_index
GROUP BY e.host, per.hour
