-- Streamed closed bars of pairs whose batch is continuous with stored one-minute history.
WITH m AS (
    SELECT payload FROM kline_messages WHERE json_valid(payload)
), d AS (
    SELECT coalesce(json_extract(payload, '$.data'), CAST(payload AS JSON)) AS data FROM m
), k AS (
    SELECT data, json_extract(data, '$.k') AS k FROM d
), f AS (
    SELECT json_extract_string(k, '$.s') AS pair, json_extract_string(k, '$.i') AS interval,
           TRY_CAST(json_extract(data, '$.E') AS BIGINT) AS e, TRY_CAST(json_extract(k, '$.t') AS BIGINT) AS t,
           TRY_CAST(json_extract(k, '$.T') AS BIGINT) AS tt,
           TRY_CAST(json_extract_string(k, '$.o') AS DOUBLE) AS open, TRY_CAST(json_extract_string(k, '$.c') AS DOUBLE) AS close,
           TRY_CAST(json_extract_string(k, '$.h') AS DOUBLE) AS high, TRY_CAST(json_extract_string(k, '$.l') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(k, '$.v') AS DOUBLE) AS volume,
           TRY_CAST(json_extract_string(k, '$.q') AS DOUBLE) AS quote_volume,
           TRY_CAST(json_extract_string(k, '$.V') AS DOUBLE) AS taker_buy_volume,
           TRY_CAST(json_extract_string(k, '$.Q') AS DOUBLE) AS taker_buy_quote_volume,
           TRY_CAST(json_extract(k, '$.n') AS BIGINT) AS n, TRY_CAST(json_extract(k, '$.x') AS BOOLEAN) AS x
    FROM k WHERE k IS NOT NULL
), c AS (
    SELECT DISTINCT * FROM f
    WHERE x AND pair IS NOT NULL AND interval IS NOT NULL AND e IS NOT NULL AND t IS NOT NULL AND tt IS NOT NULL
      AND open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
      AND quote_volume IS NOT NULL AND taker_buy_volume IS NOT NULL AND taker_buy_quote_volume IS NOT NULL
      AND n IS NOT NULL
), cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), stored AS (
    SELECT * FROM cb
    WHERE market = 'um' AND interval = '1m' AND close_ms <= epoch_ms(ingested_at) AND close_ms <= 1738368000000
    QUALIFY row_number() OVER (PARTITION BY symbol, open_ms ORDER BY ingested_at DESC) = 1
), last_close AS (
    SELECT symbol AS pair, interval, max(close_ms) AS last_ms FROM stored GROUP BY symbol, interval
), g AS (
    SELECT *, t - lag(t) OVER (PARTITION BY pair, interval ORDER BY t) AS gap FROM c
), decision AS (
    SELECT g.pair, g.interval, max(gap) AS max_gap, min(t) AS first_ms FROM g GROUP BY g.pair, g.interval
), ok AS (
    SELECT v.pair, v.interval FROM decision v JOIN last_close l USING (pair, interval)
    WHERE coalesce(v.max_gap, 0) <= CASE v.interval WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END
      AND v.first_ms <= l.last_ms + 1000 AND l.last_ms >= v.first_ms - 2592000000
)
SELECT c.pair AS symbol, c.interval, make_timestamp(t * 1000) AS open_time, make_timestamp(tt * 1000) AS close_time,
       open, high, low, close, volume, quote_volume, n AS "count", taker_buy_volume, taker_buy_quote_volume,
       make_timestamp(e * 1000) AS event_time
FROM c JOIN ok USING (pair, interval)
