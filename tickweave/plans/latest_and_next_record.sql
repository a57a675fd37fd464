-- Per code, the newest bar and the first bar strictly after 2024-12-31 11:00.
WITH b AS (
    SELECT DISTINCT code, timezone('UTC', datetime) AS datetime, close FROM minute_bars
), latest AS (
    SELECT code, max(datetime) AS latest_time, arg_max(close, datetime) AS latest_close FROM b GROUP BY code
), nxt AS (
    SELECT code, min(datetime) AS next_time, arg_min(close, datetime) AS next_close
    FROM b WHERE datetime > TIMESTAMP '2024-12-31 11:00:00' GROUP BY code
)
SELECT latest.code, latest_time, latest_close, next_time, next_close
FROM latest LEFT JOIN nxt USING (code)
