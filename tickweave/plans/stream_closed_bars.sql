-- Closed bars of valid kline messages, one row per (pair, interval, open time).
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
)
SELECT pair, interval, make_timestamp(e * 1000) AS event_time, make_timestamp(t * 1000) AS open_time,
       make_timestamp(tt * 1000) AS close_time, open, close, high, low, volume, quote_volume, taker_buy_volume,
       taker_buy_quote_volume, n AS "count"
FROM c
