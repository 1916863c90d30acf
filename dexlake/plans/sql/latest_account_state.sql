-- Latest snapshot per account by (slot, write_version, ingest_ts).
SELECT pubkey, owner, data, CAST(lamports AS DECIMAL(20,0)) AS lamports, CAST(slot AS DECIMAL(20,0)) AS slot,
       write_version, ingest_ts
FROM account_snapshots
QUALIFY row_number() OVER (PARTITION BY pubkey ORDER BY slot DESC, write_version DESC, ingest_ts DESC) = 1
