-- Bar epochs cut to milliseconds, UTC times, close boundary and date key.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
)
SELECT symbol, market, interval, open_ms, make_timestamp(open_ms * 1000) AS open_time,
       make_timestamp(close_ms * 1000) AS close_time, make_timestamp((close_ms + 1) * 1000) AS close_boundary,
       strftime(make_timestamp(open_ms * 1000), '%Y-%m-%d') AS open_date
FROM cb
