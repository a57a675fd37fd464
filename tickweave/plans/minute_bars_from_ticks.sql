-- One-minute bars from fills labelled by the right edge of the minute.
WITH t AS (SELECT DISTINCT * FROM tick_trades), n AS (
    SELECT CASE split_part(symbol, '.', 2) WHEN 'SH' THEN 'SHSE' WHEN 'SZ' THEN 'SZSE' WHEN 'BJ' THEN 'BJSE' END
               || '.' || split_part(symbol, '.', 1) AS code,
           make_timestamp(epoch_us(CAST(make_date(trade_date // 10000, (trade_date // 100) % 100, trade_date % 100) AS TIMESTAMP))
               + ((CAST(trade_time AS BIGINT) // 10000000 * 60 + (trade_time // 100000) % 100) * 60 + (trade_time // 1000) % 100) * 1000000
               + (CAST(trade_time AS BIGINT) % 1000) * 1000) AS datetime,
           trade_id AS ex_order_id, exec_type AS cancel, side AS bs, price_raw / 10000 AS price, volume,
           sell_order_id AS sell_id, buy_order_id AS buy_id, trade_time
    FROM t
), f AS (
    SELECT *, CASE WHEN epoch_us(datetime) % 60000000 = 0 THEN epoch_us(datetime)
                   ELSE (epoch_us(datetime) // 60000000 + 1) * 60000000 END AS label_us
    FROM n WHERE cancel = 'F'
)
SELECT code, make_timestamp(label_us) AS datetime,
       first(price ORDER BY datetime, ex_order_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY datetime DESC, ex_order_id ASC) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, sum(price * volume) AS amount, count(*) AS trades
FROM f GROUP BY code, label_us
