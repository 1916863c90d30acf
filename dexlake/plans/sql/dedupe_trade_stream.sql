-- Trade events kept by signature unless an earlier kept copy arrived at most one hour before.
WITH RECURSIVE msg AS (
  SELECT msg_id, ingest_ts, try_cast(value AS JSON) AS j FROM bus_messages WHERE topic = 'pf_trade_event'
), rec AS (
  SELECT msg_id, ingest_ts, j -> '$.data.PfChTradeOccurred' AS r FROM msg
  WHERE json_type(j) = 'OBJECT' AND j ->> '$.event_type' = 'PF_CH_TRADE_OCCURRED'
), typed AS (
  SELECT msg_id, ingest_ts,
    r ->> '$.signature' AS signature,
    r ->> '$.blockhash' AS blockhash,
    r ->> '$.signer' AS signer,
    r ->> '$.fee_payer' AS fee_payer,
    r ->> '$.user' AS user,
    r ->> '$.creator' AS creator,
    r ->> '$.fee_recipient' AS fee_recipient,
    r ->> '$.mint' AS mint,
    r ->> '$.bonding_curve' AS bonding_curve,
    r ->> '$.ix_name' AS ix_name,
    try_cast(r ->> '$.is_pump_pool' AS BOOLEAN) AS is_pump_pool,
    try_cast(r ->> '$.is_buy' AS BOOLEAN) AS is_buy,
    try_cast(r ->> '$.track_volume' AS BOOLEAN) AS track_volume,
    CASE WHEN try_cast(r ->> '$.slot' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.slot' AS HUGEINT) END AS slot,
    CASE WHEN try_cast(r ->> '$.sol_amount' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.sol_amount' AS HUGEINT) END AS sol_amount,
    CASE WHEN try_cast(r ->> '$.token_amount' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.token_amount' AS HUGEINT) END AS token_amount,
    CASE WHEN try_cast(r ->> '$.trade_size_lamports' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.trade_size_lamports' AS HUGEINT) END AS trade_size_lamports,
    CASE WHEN try_cast(r ->> '$.transaction_fee' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.transaction_fee' AS HUGEINT) END AS transaction_fee,
    CASE WHEN try_cast(r ->> '$.fee_lamports' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.fee_lamports' AS HUGEINT) END AS fee_lamports,
    CASE WHEN try_cast(r ->> '$.fee_basis_points' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.fee_basis_points' AS HUGEINT) END AS fee_basis_points,
    CASE WHEN try_cast(r ->> '$.creator_fee_lamports' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.creator_fee_lamports' AS HUGEINT) END AS creator_fee_lamports,
    CASE WHEN try_cast(r ->> '$.creator_fee_basis_points' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.creator_fee_basis_points' AS HUGEINT) END AS creator_fee_basis_points,
    CASE WHEN try_cast(r ->> '$.virtual_sol_reserves' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.virtual_sol_reserves' AS HUGEINT) END AS virtual_sol_reserves,
    CASE WHEN try_cast(r ->> '$.virtual_token_reserves' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.virtual_token_reserves' AS HUGEINT) END AS virtual_token_reserves,
    CASE WHEN try_cast(r ->> '$.real_sol_reserves' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.real_sol_reserves' AS HUGEINT) END AS real_sol_reserves,
    CASE WHEN try_cast(r ->> '$.real_token_reserves' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.real_token_reserves' AS HUGEINT) END AS real_token_reserves,
    CASE WHEN try_cast(r ->> '$.market_cap_lamports' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.market_cap_lamports' AS HUGEINT) END AS market_cap_lamports,
    CASE WHEN try_cast(r ->> '$.total_unclaimed_tokens' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.total_unclaimed_tokens' AS HUGEINT) END AS total_unclaimed_tokens,
    CASE WHEN try_cast(r ->> '$.total_claimed_tokens' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.total_claimed_tokens' AS HUGEINT) END AS total_claimed_tokens,
    CASE WHEN try_cast(r ->> '$.current_sol_volume' AS HUGEINT) BETWEEN 0 AND 18446744073709551615 THEN try_cast(r ->> '$.current_sol_volume' AS HUGEINT) END AS current_sol_volume,
    try_cast(r ->> '$.decimals' AS SMALLINT) AS decimals,
    try_cast(r ->> '$.last_update_timestamp' AS BIGINT) AS last_update_timestamp,
    CAST(timezone('UTC', try_cast(r ->> '$.ts' AS TIMESTAMPTZ)) AS TIMESTAMP) AS ts
  FROM rec
), events AS (
  SELECT * FROM typed WHERE signature IS NOT NULL AND blockhash IS NOT NULL AND signer IS NOT NULL AND fee_payer IS NOT NULL AND user IS NOT NULL AND creator IS NOT NULL AND fee_recipient IS NOT NULL AND mint IS NOT NULL AND bonding_curve IS NOT NULL AND ix_name IS NOT NULL AND is_pump_pool IS NOT NULL AND is_buy IS NOT NULL AND track_volume IS NOT NULL AND slot IS NOT NULL AND sol_amount IS NOT NULL AND token_amount IS NOT NULL AND trade_size_lamports IS NOT NULL AND transaction_fee IS NOT NULL AND fee_lamports IS NOT NULL AND fee_basis_points IS NOT NULL AND creator_fee_lamports IS NOT NULL AND creator_fee_basis_points IS NOT NULL AND virtual_sol_reserves IS NOT NULL AND virtual_token_reserves IS NOT NULL AND real_sol_reserves IS NOT NULL AND real_token_reserves IS NOT NULL AND market_cap_lamports IS NOT NULL AND total_unclaimed_tokens IS NOT NULL AND total_claimed_tokens IS NOT NULL AND current_sol_volume IS NOT NULL AND decimals IS NOT NULL AND last_update_timestamp IS NOT NULL AND ts IS NOT NULL
), ordered AS (
  SELECT msg_id, signature, ingest_ts,
         row_number() OVER (PARTITION BY signature ORDER BY ingest_ts, msg_id) AS rn
  FROM events
), walk AS (
  SELECT signature, rn, msg_id, ingest_ts, ingest_ts AS last_kept, true AS kept FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.signature, o.rn, o.msg_id, o.ingest_ts,
         CASE WHEN o.ingest_ts - w.last_kept > INTERVAL 1 HOUR THEN o.ingest_ts ELSE w.last_kept END,
         o.ingest_ts - w.last_kept > INTERVAL 1 HOUR
  FROM walk w JOIN ordered o ON o.signature = w.signature AND o.rn = w.rn + 1
)
SELECT msg_id, signature, ingest_ts FROM walk WHERE kept
