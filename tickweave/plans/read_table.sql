-- Bars with 2025-01-30 23:59:58 < open_time <= 2025-01-31 12:00:00 (start minus two seconds).
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
)
SELECT symbol, interval, market, make_timestamp(open_ms * 1000) AS open_time, open, high, low, close, volume
FROM cb WHERE open_ms > 1738281600000 - 2000 AND open_ms <= 1738324800000
