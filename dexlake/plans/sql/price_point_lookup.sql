-- Price-cache answers to lookup requests keyed by bonding curve.
WITH req AS (
  SELECT req_offset, json_extract_string(payload, '$[0]') AS k
  FROM lookup_requests
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY' AND json_array_length(payload) = 2
    AND json_type(payload, '$[0]') = 'VARCHAR' AND json_type(payload, '$[1]') = 'VARCHAR'
), best AS (
  SELECT bonding_curve, price FROM cached_prices
  QUALIFY row_number() OVER (PARTITION BY bonding_curve ORDER BY updated_at DESC, mint DESC) = 1
)
SELECT r.req_offset, r.k AS bonding_curve,
       CASE WHEN b.bonding_curve IS NULL THEN 'not_found' ELSE 'ok' END AS status, b.price
FROM req r LEFT JOIN best b ON b.bonding_curve = r.k
