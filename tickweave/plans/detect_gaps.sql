-- Holes between consecutive distinct open times of each bar series.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), t AS (
    SELECT DISTINCT symbol, market, interval, open_ms, CASE interval WHEN '1s' THEN 1000 WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END AS step FROM cb
), n AS (
    SELECT *, lead(open_ms) OVER (PARTITION BY symbol, market, interval ORDER BY open_ms) AS next_ms
    FROM t WHERE step IS NOT NULL
)
SELECT symbol, market, interval, make_timestamp(open_ms * 1000) AS prev_open_time,
       make_timestamp(next_ms * 1000) AS next_open_time, CAST((next_ms - open_ms) // step - 1 AS BIGINT) AS missing
FROM n WHERE next_ms - open_ms > step
