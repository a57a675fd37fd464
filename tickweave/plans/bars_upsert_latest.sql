-- One row per bar key, the most recently fetched.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), d AS (
    SELECT * FROM cb
    QUALIFY row_number() OVER (PARTITION BY symbol, market, interval, open_ms ORDER BY ingested_at DESC) = 1
)
SELECT symbol, market, interval, make_timestamp(open_ms * 1000) AS open_time, make_timestamp(close_ms * 1000) AS close_time,
       open, high, low, close, volume, quote_volume, "count", timezone('UTC', ingested_at) AS ingested_at
FROM d
