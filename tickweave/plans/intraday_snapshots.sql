-- Day-so-far OHLCV, running money flow and day returns at each minute bar.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, open, high, low, close, volume, amount
    FROM minute_bars
), r AS (
    SELECT *, CAST(datetime AS DATE) AS d, lag(close) OVER (PARTITION BY code ORDER BY datetime) AS prev_close FROM b
), f AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM r
), m AS (
    SELECT *, CASE WHEN ret IS NOT NULL AND amount IS NOT NULL AND 1 + 10 * ret > 0
                   THEN log2(1 + 10 * ret) * amount END AS mf
    FROM f
), days AS (
    SELECT code, CAST(datetime AS DATE) AS d, arg_max(close, datetime) AS dclose
    FROM b GROUP BY code, CAST(datetime AS DATE)
), dl AS (
    SELECT code, d, dclose, lag(dclose) OVER (PARTITION BY code ORDER BY d) AS dclose_lag1 FROM days
), s AS (
    SELECT code, d, datetime,
           first_value(open) OVER w AS open,
           max(high) OVER w AS high,
           min(low) OVER w AS low,
           close,
           sum(volume) OVER w AS volume,
           sum(amount) OVER w AS amount,
           sum(mf) OVER w AS money_flow,
           ret AS chgpct_1m
    FROM m
    WINDOW w AS (PARTITION BY code, d ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT s.code, s.datetime, s.open, s.high, s.low, s.close, s.volume, s.amount, s.money_flow, s.chgpct_1m,
       dl.dclose, dl.dclose_lag1,
       CASE WHEN dl.dclose_lag1 <> 0 THEN s.close / dl.dclose_lag1 - 1 END AS dchgpct,
       CASE WHEN dl.dclose_lag1 <> 0 THEN dl.dclose / dl.dclose_lag1 - 1 END AS dchgpct_next0
FROM s JOIN dl USING (code, d)
