-- On-chain metadata strings with trailing NUL padding removed.
SELECT mint, standard,
       regexp_replace(name, '\x00+$', '') AS name,
       regexp_replace(symbol, '\x00+$', '') AS symbol,
       regexp_replace(uri, '\x00+$', '') AS uri
FROM onchain_metadata
