-- Each catalogued token with its pools ordered by (created_at, pool).
SELECT t.mint, t.name, t.symbol, t.platform, t.status,
       coalesce((SELECT list({'pool': p.pool, 'platform': p.platform, 'quote_mint': p.quote_mint,
                              'pool_state': p.pool_state, 'created_at': p.created_at}
                             ORDER BY p.created_at, p.pool)
                 FROM pool_catalog p WHERE p.mint = t.mint), []) AS pools
FROM token_catalog t
