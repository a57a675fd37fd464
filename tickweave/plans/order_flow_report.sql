-- Per share, statistics of the minute buy/sell imbalance between 09:30 and 10:00.
WITH t AS (SELECT DISTINCT * FROM tick_trades), n AS (
    SELECT CASE split_part(symbol, '.', 2) WHEN 'SH' THEN 'SHSE' WHEN 'SZ' THEN 'SZSE' WHEN 'BJ' THEN 'BJSE' END
               || '.' || split_part(symbol, '.', 1) AS code,
           make_timestamp(epoch_us(CAST(make_date(trade_date // 10000, (trade_date // 100) % 100, trade_date % 100) AS TIMESTAMP))
               + ((CAST(trade_time AS BIGINT) // 10000000 * 60 + (trade_time // 100000) % 100) * 60 + (trade_time // 1000) % 100) * 1000000
               + (CAST(trade_time AS BIGINT) % 1000) * 1000) AS datetime,
           trade_id AS ex_order_id, exec_type AS cancel, side AS bs, price_raw / 10000 AS price, volume,
           sell_order_id AS sell_id, buy_order_id AS buy_id, trade_time
    FROM t
), m AS (
    SELECT code, date_trunc('minute', datetime) AS minute,
           sum(CASE WHEN bs = 'B' THEN price * volume END) AS buy,
           sum(CASE WHEN bs = 'S' THEN price * volume END) AS sell
    FROM n WHERE cancel = 'F' AND trade_time BETWEEN 93000000 AND 100000000
    GROUP BY code, date_trunc('minute', datetime)
), r AS (
    SELECT code, (buy - sell) / (buy + sell) AS ratio, buy - sell AS net
    FROM m WHERE buy IS NOT NULL AND sell IS NOT NULL
)
SELECT code, count(*) AS n_minutes, sum(ratio) AS ratio_sum, avg(ratio) AS ratio_mean,
       stddev_samp(ratio) AS ratio_std,
       CASE WHEN count(*) >= 4 AND stddev_samp(ratio) <> 0 THEN kurtosis(ratio) END AS ratio_kurt,
       CASE WHEN stddev_samp(net) <> 0 THEN avg(net) / stddev_samp(net) END AS net_ir
FROM r GROUP BY code
