-- Finished, deduplicated bars as of 2025-02-01 with interior holes filled by synthetic bars.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), fin AS (
    SELECT * FROM cb WHERE close_ms <= epoch_ms(ingested_at) AND close_ms <= 1738368000000
), d AS (
    SELECT * FROM fin
    QUALIFY row_number() OVER (PARTITION BY symbol, market, interval, open_ms ORDER BY ingested_at DESC) = 1
), s AS (
    SELECT *, CASE interval WHEN '1s' THEN 1000 WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END AS step FROM d
), n AS (
    SELECT *, lead(open_ms) OVER (PARTITION BY symbol, market, interval ORDER BY open_ms) AS next_ms FROM s
), holes AS (
    SELECT symbol, market, interval, open_ms, step, open, high, low, close,
           unnest(range(1, (next_ms - open_ms) // step)) AS k
    FROM n WHERE step IS NOT NULL AND next_ms - open_ms > step
), allrows AS (
    SELECT symbol, market, interval, open_ms, close_ms, open, high, low, close, volume, quote_volume, "count",
           taker_buy_volume, taker_buy_quote_volume, false AS synthetic
    FROM d
    UNION ALL
    SELECT symbol, market, interval, open_ms + k * step, open_ms + (k + 1) * step - 1, open, high, low, close,
           0.0, 0.0, 0, 0.0, 0.0, true
    FROM holes
)
SELECT symbol, market, interval, make_timestamp(open_ms * 1000) AS open_time, make_timestamp(close_ms * 1000) AS close_time,
       open, high, low, close, volume, quote_volume, "count", taker_buy_volume, taker_buy_quote_volume, synthetic
FROM allrows WHERE open_ms < 1738368000000
