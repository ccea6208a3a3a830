-- Expected rows of region page completeness: paged region URLs, the state of
-- each listed page after its latest fetch, and the first page up to
-- max_page + 1 that is not ok.
WITH t AS (
  SELECT url_index, url, regexp_replace(url, '^\s+|\s+$', '', 'g') AS tu FROM endpoints
), p AS (
  SELECT url_index, url, tu,
         regexp_matches(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$') AS m,
         lower(regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 1)) AS scheme,
         lower(regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 2)) AS host,
         regexp_extract(tu, '(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$', 3) AS rest
  FROM t
), n AS (
  SELECT url_index, scheme || '://' || host || rest AS normalized
  FROM p
  WHERE url IS NOT NULL AND m AND scheme IN ('http', 'https') AND host <> ''
), paged AS (
  SELECT url_index,
         regexp_extract(normalized, '^([^?#]+)\?page=([0-9]+)$', 1) AS region_url,
         TRY_CAST(regexp_extract(normalized, '^([^?#]+)\?page=([0-9]+)$', 2) AS BIGINT) AS page
  FROM n
  WHERE regexp_matches(normalized, '^([^?#]+)\?page=([0-9]+)$')
), paged1 AS (
  SELECT * FROM paged WHERE page >= 1
), r AS (
  SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), latest AS (
  SELECT url_index,
         coalesce(http_status BETWEEN 200 AND 299, false)
           AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS ok
  FROM r
  QUALIFY row_number() OVER (PARTITION BY url_index ORDER BY fetched_at DESC, response_id DESC) = 1
), pages AS (
  SELECT g.region_url, g.page,
         bool_or(coalesce(l.ok, false)) AS ok,
         bool_or(l.url_index IS NOT NULL) AS fetched
  FROM paged1 g LEFT JOIN latest l ON l.url_index = g.url_index
  GROUP BY g.region_url, g.page
), per_region AS (
  SELECT region_url, count(*) AS n_pages, max(page) AS max_page,
         count(*) FILTER (WHERE ok) AS n_ok_pages,
         count(*) FILTER (WHERE fetched AND NOT ok) AS n_failed_pages,
         count(*) FILTER (WHERE NOT fetched) AS n_unfetched_pages
  FROM pages GROUP BY region_url
), ranked AS (
  SELECT region_url, page, row_number() OVER (PARTITION BY region_url ORDER BY page) AS place
  FROM pages WHERE ok
), first_missing AS (
  -- from page 1 on, ok pages without a gap stand at their own place
  SELECT pr.region_url, 1 + count(k.page) AS first_missing_page
  FROM per_region pr LEFT JOIN ranked k ON k.region_url = pr.region_url AND k.page = k.place
  GROUP BY pr.region_url
)
SELECT pr.region_url, pr.n_pages, pr.max_page, pr.n_ok_pages, pr.n_failed_pages,
       pr.n_unfetched_pages, pr.max_page - pr.n_pages AS n_unlisted_pages,
       f.first_missing_page, f.first_missing_page > pr.max_page AS complete
FROM per_region pr JOIN first_missing f USING (region_url)
