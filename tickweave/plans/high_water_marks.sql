-- Latest stored close time per perpetual and interval, or 2024-11-01 when none.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), u AS (
    SELECT DISTINCT symbol, unnest(['1m', '1h', '1d']) AS interval FROM contracts WHERE contract_type = 'PERPETUAL'
), l AS (
    SELECT symbol, interval, max(close_ms) AS latest_ms FROM cb WHERE market = 'um' GROUP BY symbol, interval
)
SELECT u.symbol, u.interval, coalesce(make_timestamp(l.latest_ms * 1000), TIMESTAMP '2024-11-01 00:00:00') AS latest,
       l.latest_ms IS NOT NULL AS stored
FROM u LEFT JOIN l USING (symbol, interval)
