-- Hourly perpetual bars with funding at their boundary and the funding interval filled.
WITH cb AS (
    SELECT *,
           CASE WHEN open_time >= 10000000000000 THEN CAST(left(CAST(open_time AS VARCHAR), 13) AS BIGINT)
                ELSE open_time END AS open_ms,
           CASE WHEN close_time >= 10000000000000 THEN CAST(left(CAST(close_time AS VARCHAR), 13) AS BIGINT)
                ELSE close_time END AS close_ms
    FROM crypto_bars
), b AS (
    SELECT * FROM cb
    WHERE market = 'um' AND interval = '1h' AND close_ms <= epoch_ms(ingested_at)
    QUALIFY row_number() OVER (PARTITION BY symbol, open_ms ORDER BY ingested_at DESC) = 1
), f AS (
    SELECT symbol, calc_time - calc_time % 3600000 AS ftime, calc_time,
           TRY_CAST(last_funding_rate AS DOUBLE) AS funding_rate, TRY_CAST(mark_price AS DOUBLE) AS mark_price
    FROM funding_rates
    QUALIFY row_number() OVER (PARTITION BY symbol, calc_time - calc_time % 3600000 ORDER BY calc_time DESC) = 1
), fg AS (
    SELECT *, CAST((ftime - lag(ftime) OVER (PARTITION BY symbol ORDER BY ftime)) // 3600000 AS INTEGER) AS gap_hours
    FROM f
), m AS (
    SELECT *, epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS cms FROM market_metrics
), ms AS (
    SELECT *, cms - cms % 300000 AS slot FROM m
    QUALIFY row_number() OVER (PARTITION BY symbol, cms - cms % 300000 ORDER BY cms DESC) = 1
), j AS (
    SELECT b.symbol, b.open_ms, b.close, b.volume, fg.funding_rate, fg.mark_price, fg.gap_hours,
           ms.sum_open_interest AS open_interest, ms.sum_open_interest_value AS oi_value,
           ms.count_long_short_ratio AS long_short_account
    FROM b
    LEFT JOIN fg ON b.symbol = fg.symbol AND b.close_ms + 1 = fg.ftime
    LEFT JOIN ms ON b.symbol = ms.symbol AND b.close_ms + 1 = ms.slot
)
SELECT symbol, make_timestamp(open_ms * 1000) AS open_time, close, funding_rate, mark_price,
       CAST(coalesce(
           last_value(gap_hours IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY open_ms
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(gap_hours IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY open_ms
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS INTEGER) AS funding_interval
FROM j
