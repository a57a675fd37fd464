-- Distinct contracts at the newest hourly close within two steps of 2025-02-01 against the trading universe.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), r AS (
    SELECT symbol, close_ms FROM cb
    WHERE market = 'um' AND interval = '1h' AND close_ms > 1738368000000 - 2 * 3600000 AND close_ms <= 1738368000000
), n AS (
    SELECT max(close_ms) AS newest_ms FROM r
), p AS (
    SELECT count(DISTINCT symbol) AS present FROM r WHERE close_ms = (SELECT newest_ms FROM n)
), e AS (
    SELECT count(DISTINCT symbol) AS expected FROM contracts WHERE status = 'TRADING' AND contract_type = 'PERPETUAL'
)
SELECT make_timestamp(newest_ms * 1000) AS newest,
       CASE WHEN newest_ms IS NOT NULL THEN present END AS present, expected,
       coalesce(newest_ms IS NOT NULL AND present >= expected - 1, false) AS complete
FROM n, p, e
