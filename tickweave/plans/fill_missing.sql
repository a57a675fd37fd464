-- Per-code fill of null amounts: nearest earlier value first, then nearest later.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, amount FROM minute_bars
), fwd AS (
    SELECT *, last_value(amount IGNORE NULLS) OVER (
        PARTITION BY code ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a1
    FROM b
), bwd AS (
    SELECT *, first_value(a1 IGNORE NULLS) OVER (
        PARTITION BY code ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS a2
    FROM fwd
)
SELECT code, datetime, a2 AS amount, (amount IS NULL AND a2 IS NOT NULL) AS filled FROM bwd
