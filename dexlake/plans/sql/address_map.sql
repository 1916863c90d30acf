-- Each token's bonding curve, its earliest PumpSwap pool and the first known pool state.
SELECT t.mint, t.bonding_curve,
       (SELECT p.pool FROM pool_catalog p
         WHERE p.mint = t.mint AND p.platform = 'PumpSwap'
         ORDER BY p.created_at, p.pool LIMIT 1) AS pool,
       (SELECT p.pool_state FROM pool_catalog p
         WHERE p.mint = t.mint AND p.pool_state IS NOT NULL
         ORDER BY p.created_at, p.pool LIMIT 1) AS pool_state
FROM token_catalog t
