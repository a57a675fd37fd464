-- Fifteen-minute bars closed and labelled on the right edge.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, open, high, low, close, volume, amount
    FROM minute_bars
), l AS (
    SELECT *, epoch_us(date_trunc('day', datetime)) AS day_us,
           epoch_us(datetime) - epoch_us(date_trunc('day', datetime)) AS off_us
    FROM b
), k AS (
    SELECT *, make_timestamp(day_us + CAST(ceil(off_us / 900000000.0) AS BIGINT) * 900000000) AS label FROM l
)
SELECT code, label AS datetime, arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) AS close, sum(volume) AS volume, sum(amount) AS amount
FROM k GROUP BY code, label
