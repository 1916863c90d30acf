-- Address / symbol / name confidence of each lookup identifier by its trimmed UTF-8 byte length.
WITH req AS (
  SELECT req_offset, json_extract_string(payload, '$[0]') AS identifier
  FROM lookup_requests
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY' AND json_type(payload, '$[0]') = 'VARCHAR'
), t AS (
  SELECT req_offset, identifier,
         regexp_replace(identifier,
           '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS s
  FROM req
), m AS (
  SELECT *, strlen(s) AS n, regexp_full_match(s, '[A-Za-z0-9]*') AS alnum FROM t
)
SELECT req_offset, identifier,
       CASE WHEN n BETWEEN 32 AND 44 AND regexp_full_match(s, '[1-9A-HJ-NP-Za-km-z]*') THEN 'High' END AS address,
       CASE WHEN alnum AND n <= 10 THEN CASE WHEN n <= 6 THEN 'High' ELSE 'Medium' END END AS symbol,
       CASE WHEN n > 0 THEN CASE WHEN NOT alnum THEN 'High' WHEN n > 10 THEN 'Medium' ELSE 'Low' END END AS name
FROM m
