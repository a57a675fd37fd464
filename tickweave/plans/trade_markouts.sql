-- Per share, day and horizon in seconds, the mean move from a trade's price to the last one within the horizon.
WITH f AS (
    SELECT CASE split_part(symbol, '.', 2) WHEN 'SH' THEN 'SHSE' WHEN 'SZ' THEN 'SZSE' WHEN 'BJ' THEN 'BJSE' END
               || '.' || split_part(symbol, '.', 1) AS code,
           make_date(trade_date // 10000, (trade_date // 100) % 100, trade_date % 100) AS date,
           ((CAST(trade_time AS BIGINT) // 10000000 * 60 + (trade_time // 100000) % 100) * 60 + (trade_time // 1000) % 100) * 1000
               + trade_time % 1000 AS ms,
           trade_id, side AS bs, price_raw / 10000 AS price, volume
    FROM (SELECT DISTINCT * FROM tick_trades) WHERE exec_type = 'F' AND price_raw > 0
), l AS (
    SELECT code, date, ms, price AS later FROM f
    QUALIFY row_number() OVER (PARTITION BY code, date, ms ORDER BY trade_id DESC) = 1
), q AS (
    SELECT f.*, horizon, ms + horizon * 1000 AS due
    FROM f, (SELECT unnest([1, 10, 60]) AS horizon) WHERE bs IN ('B', 'S')
), m AS (
    SELECT q.*, CASE WHEN bs = 'B' THEN later / price - 1 ELSE 1 - later / price END AS move
    FROM q ASOF JOIN l ON q.code = l.code AND q.date = l.date AND q.due >= l.ms
)
SELECT code, date, horizon, count(*) AS fills, sum(price * volume) AS amount, round(avg(move), 12) AS move_mean,
       round(sum(move * price * volume) / nullif(sum(price * volume), 0), 12) AS move_weighted,
       count(*) FILTER (move < 0) / count(*) AS adverse
FROM m GROUP BY code, date, horizon
