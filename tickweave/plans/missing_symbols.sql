-- Stored symbols not listed, and trading perpetuals with no hourly bar at 2025-01-31 23:00.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), um AS (SELECT * FROM cb WHERE market = 'um')
SELECT DISTINCT symbol, 'unlisted' AS kind FROM um WHERE symbol NOT IN (SELECT symbol FROM contracts)
UNION ALL
SELECT DISTINCT symbol, 'no_bar' AS kind FROM contracts
WHERE status = 'TRADING' AND contract_type = 'PERPETUAL'
  AND symbol NOT IN (SELECT symbol FROM um WHERE interval = '1h' AND open_ms = 1738364400000)
