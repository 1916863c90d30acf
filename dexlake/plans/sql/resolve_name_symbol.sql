-- Tokens whose symbol, else whose name, equals a request identifier ignoring case and outer spaces.
WITH req AS (
  SELECT req_offset, lower(trim(json_extract_string(payload, '$[0]'))) AS q
  FROM lookup_requests
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY' AND json_array_length(payload) = 2
    AND json_type(payload, '$[0]') = 'VARCHAR' AND json_type(payload, '$[1]') = 'VARCHAR'
), by_symbol AS (
  SELECT DISTINCT r.req_offset, t.mint, 'symbol' AS matched_on
  FROM req r JOIN token_catalog t ON lower(trim(t.symbol)) = r.q
  WHERE r.q <> ''
), by_name AS (
  SELECT DISTINCT r.req_offset, t.mint, 'name' AS matched_on
  FROM req r JOIN token_catalog t ON lower(trim(t.name)) = r.q
  WHERE r.q <> '' AND r.req_offset NOT IN (SELECT req_offset FROM by_symbol)
)
SELECT * FROM by_symbol UNION ALL SELECT * FROM by_name
