-- Runs of slots missing between consecutive distinct archived slots.
WITH s AS (SELECT DISTINCT slot FROM raw_tx WHERE slot IS NOT NULL),
n AS (SELECT slot, lead(slot) OVER (ORDER BY slot) AS nxt FROM s)
SELECT CAST(slot + 1 AS DECIMAL(20,0)) AS gap_start, CAST(nxt - 1 AS DECIMAL(20,0)) AS gap_end,
       CAST(nxt - slot - 1 AS DECIMAL(20,0)) AS missing
FROM n WHERE nxt - slot > 1
