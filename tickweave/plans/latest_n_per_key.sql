-- The newest bar per code since 2024-01-01, ranked newest first.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, close, volume FROM minute_bars
    WHERE timezone('UTC', datetime) >= TIMESTAMP '2024-01-01 00:00:00'
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY datetime DESC) AS INTEGER) AS row_n FROM b
)
SELECT code, datetime, close, volume, row_n FROM r WHERE row_n <= 1
