-- Per-bar return against the previous bar's close of the same code (across
-- days) and the money-flow proxy.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, close, amount FROM minute_bars
), r AS (
    SELECT *, lag(close) OVER (PARTITION BY code ORDER BY datetime) AS prev_close FROM b
), f AS (
    SELECT code, datetime, close, amount,
           CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS chgpct
    FROM r
)
SELECT *, CASE WHEN chgpct IS NOT NULL AND amount IS NOT NULL AND 1 + 10 * chgpct > 0
               THEN log2(1 + 10 * chgpct) * amount END AS money_flow
FROM f
