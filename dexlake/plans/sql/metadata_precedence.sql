-- Name, symbol and uri per token: token-2022 first, then metaplex, else empty strings.
WITH clean AS (
  SELECT mint, standard,
         regexp_replace(name, '\x00+$', '') AS name,
         regexp_replace(symbol, '\x00+$', '') AS symbol,
         regexp_replace(uri, '\x00+$', '') AS uri,
         CASE standard WHEN 'token2022' THEN 0 WHEN 'metaplex' THEN 1 END AS rk
  FROM onchain_metadata
), best AS (
  SELECT * FROM clean WHERE rk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mint ORDER BY rk) = 1
)
SELECT t.mint, coalesce(b.standard, 'none') AS source, coalesce(b.name, '') AS name,
       coalesce(b.symbol, '') AS symbol, coalesce(b.uri, '') AS uri
FROM token_catalog t LEFT JOIN best b ON b.mint = t.mint
