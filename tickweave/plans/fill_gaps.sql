-- Finished, deduplicated bars as of 2025-02-01: holes patched from complete finer bars, the rest synthesized.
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
), patch AS (
    SELECT symbol, market, '1h' AS interval, open_ms // 3600000 * 3600000 AS open_ms,
           open_ms // 3600000 * 3600000 + 3599999 AS close_ms,
           arg_min(open, open_ms) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_ms) AS close,
           sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum("count") AS BIGINT) AS "count",
           sum(taker_buy_volume) AS taker_buy_volume, sum(taker_buy_quote_volume) AS taker_buy_quote_volume
    FROM d WHERE interval = '1m' GROUP BY symbol, market, open_ms // 3600000 HAVING count(*) = 60
    UNION ALL
    SELECT symbol, market, '1d' AS interval, open_ms // 86400000 * 86400000 AS open_ms,
           open_ms // 86400000 * 86400000 + 86399999 AS close_ms,
           arg_min(open, open_ms) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_ms) AS close,
           sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum("count") AS BIGINT) AS "count",
           sum(taker_buy_volume) AS taker_buy_volume, sum(taker_buy_quote_volume) AS taker_buy_quote_volume
    FROM d WHERE interval = '1h' GROUP BY symbol, market, open_ms // 86400000 HAVING count(*) = 24
), span AS (
    SELECT symbol, market, interval, min(open_ms) AS lo, max(open_ms) AS hi FROM d GROUP BY symbol, market, interval
), fresh AS (
    SELECT p.* FROM patch p JOIN span s ON p.symbol = s.symbol AND p.market = s.market AND p.interval = s.interval
    WHERE p.open_ms > s.lo AND p.open_ms < s.hi
      AND NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = p.symbol AND d.market = p.market
                      AND d.interval = p.interval AND d.open_ms = p.open_ms)
), base AS (
    SELECT symbol, market, interval, open_ms, close_ms, open, high, low, close, volume, quote_volume, "count",
           taker_buy_volume, taker_buy_quote_volume, false AS patched FROM d
    UNION ALL
    SELECT symbol, market, interval, open_ms, close_ms, open, high, low, close, volume, quote_volume, "count",
           taker_buy_volume, taker_buy_quote_volume, true FROM fresh
), st AS (
    SELECT *, CASE interval WHEN '1s' THEN 1000 WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END AS step FROM base
), n AS (
    SELECT *, lead(open_ms) OVER (PARTITION BY symbol, market, interval ORDER BY open_ms) AS next_ms FROM st
), holes AS (
    SELECT symbol, market, interval, open_ms, step, open, high, low, close,
           unnest(range(1, (next_ms - open_ms) // step)) AS k
    FROM n WHERE step IS NOT NULL AND next_ms - open_ms > step
), allrows AS (
    SELECT symbol, market, interval, open_ms, close_ms, open, high, low, close, volume, quote_volume, "count",
           taker_buy_volume, taker_buy_quote_volume, false AS synthetic, patched
    FROM base
    UNION ALL
    SELECT symbol, market, interval, open_ms + k * step, open_ms + (k + 1) * step - 1, open, high, low, close,
           0.0, 0.0, 0, 0.0, 0.0, true, false
    FROM holes
)
SELECT symbol, market, interval, make_timestamp(open_ms * 1000) AS open_time, make_timestamp(close_ms * 1000) AS close_time,
       open, high, low, close, volume, quote_volume, "count", taker_buy_volume, taker_buy_quote_volume, synthetic, patched
FROM allrows
