-- Hourly futures bars with the spot volume of the latest spot bar within 30 days.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), fu AS (
    SELECT symbol, open_ms, close_ms + 1 AS t FROM cb WHERE market = 'um' AND interval = '1h'
    QUALIFY row_number() OVER (PARTITION BY symbol, open_ms ORDER BY ingested_at DESC) = 1
), sp AS (
    SELECT symbol, (close_ms + 1000 + 30000) // 60000 * 60000 AS st, volume FROM cb WHERE market = 'spot' AND interval = '1h'
    QUALIFY row_number() OVER (PARTITION BY symbol, open_ms ORDER BY ingested_at DESC) = 1
), j AS (
    SELECT fu.symbol, fu.open_ms, fu.t, sp.st, sp.volume
    FROM fu ASOF LEFT JOIN sp ON fu.symbol = sp.symbol AND fu.t >= sp.st
), v AS (
    SELECT symbol, open_ms, CASE WHEN st >= t - 2592000000 THEN volume END AS spot_volume FROM j
)
SELECT symbol, make_timestamp(open_ms * 1000) AS open_time, spot_volume, spot_volume IS NOT NULL AS has_spot FROM v
