-- Missing hourly ranges per non-USDC perpetual between 2024-11-01 and 2025-02-01.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), c AS (
    SELECT symbol, epoch_ms(onboard_date) AS on_ms, epoch_ms(delivery_date) AS off_ms FROM contracts
    WHERE contract_type = 'PERPETUAL' AND NOT symbol LIKE '%USDC'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (listing_source = 'live') DESC) = 1
), l AS (
    SELECT symbol, max(close_ms) AS latest_ms FROM cb WHERE market = 'um' AND interval = '1h' GROUP BY symbol
), r AS (
    SELECT c.symbol, greatest(1730419200000, on_ms, coalesce(latest_ms, 1730419200000)) AS f,
           least(1738368000000, off_ms) AS t
    FROM c LEFT JOIN l USING (symbol)
)
SELECT symbol, make_timestamp(f * 1000) AS from_time, make_timestamp(t * 1000) AS to_time,
       CASE WHEN t - f > 720 * 3600000 THEN 'archive' ELSE 'api' END AS source
FROM r WHERE t - f >= 3600000
