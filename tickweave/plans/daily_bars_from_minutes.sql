-- Daily bars from one-minute bars: returns run across days, money flow is
-- log2(1 + 10 * return) * amount where defined.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, open, high, low, close, volume, amount
    FROM minute_bars
), r AS (
    SELECT *, lag(close) OVER (PARTITION BY code ORDER BY datetime) AS prev_close FROM b
), f AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM r
), m AS (
    SELECT *, CASE WHEN ret IS NOT NULL AND amount IS NOT NULL AND 1 + 10 * ret > 0
                   THEN log2(1 + 10 * ret) * amount END AS mf
    FROM f
)
SELECT code, CAST(datetime AS DATE) AS date,
       arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, datetime) AS close,
       min(datetime) AS first_time, max(datetime) AS last_time,
       sum(volume) AS volume, sum(amount) AS amount, sum(mf) AS money_flow,
       sum(amount) AS quote_volume
FROM m
GROUP BY code, CAST(datetime AS DATE)
