-- Expected rows of mirror agreement: for each path listed under two or more
-- hosts, how many distinct sorted cca3 lists the latest usable responses of
-- its endpoints carry.
WITH t AS (
  SELECT url_index, url, regexp_replace(url, '^\s+|\s+$', '', 'g') AS tu FROM endpoints
), p AS (
  SELECT url_index, url,
         regexp_matches(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$') AS m,
         lower(regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 1)) AS scheme,
         lower(regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 2)) AS host,
         regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 3) AS path
  FROM t
), e AS (
  SELECT url_index, host, path FROM p
  WHERE url IS NOT NULL AND m AND scheme IN ('http', 'https') AND host <> ''
), r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), o AS (
  SELECT *,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS usable
  FROM r
), l AS (
  SELECT url_index,
         list_sort(list_transform(json_extract(body, '$[*]'), lambda x: json_extract_string(x, '$.cca3'))) AS codes
  FROM o WHERE usable
  QUALIFY row_number() OVER (PARTITION BY url_index ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT e.path,
       count(DISTINCT e.host) AS n_hosts,
       count(DISTINCT CASE WHEN l.codes IS NOT NULL THEN e.host END) AS n_hosts_with_data,
       count(DISTINCT l.codes) AS n_versions,
       count(DISTINCT l.codes) <= 1 AS agree
FROM e LEFT JOIN l ON l.url_index = e.url_index
GROUP BY e.path
HAVING count(DISTINCT e.host) >= 2
