-- Normalised URLs, allowed schemes and repeated URLs.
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
  SELECT url_index, url,
         CASE WHEN url IS NULL THEN NULL WHEN m THEN scheme || '://' || host || rest ELSE tu END AS normalized,
         coalesce(url IS NOT NULL AND m AND scheme IN ('http', 'https') AND host <> '', false) AS allowed
  FROM p
)
SELECT url_index, url, normalized, allowed,
       CASE WHEN normalized IS NOT NULL
                 AND min(url_index) OVER (PARTITION BY normalized) <> url_index
            THEN min(url_index) OVER (PARTITION BY normalized) END AS duplicate_of
FROM n
