-- Per-share trade amount statistics and a 200-bin equal-width histogram.
WITH t AS (SELECT DISTINCT * FROM tick_trades), n AS (
    SELECT CASE split_part(symbol, '.', 2) WHEN 'SH' THEN 'SHSE' WHEN 'SZ' THEN 'SZSE' WHEN 'BJ' THEN 'BJSE' END
               || '.' || split_part(symbol, '.', 1) AS code,
           make_timestamp(epoch_us(CAST(make_date(trade_date // 10000, (trade_date // 100) % 100, trade_date % 100) AS TIMESTAMP))
               + ((CAST(trade_time AS BIGINT) // 10000000 * 60 + (trade_time // 100000) % 100) * 60 + (trade_time // 1000) % 100) * 1000000
               + (CAST(trade_time AS BIGINT) % 1000) * 1000) AS datetime,
           trade_id AS ex_order_id, exec_type AS cancel, side AS bs, price_raw / 10000 AS price, volume,
           sell_order_id AS sell_id, buy_order_id AS buy_id, trade_time
    FROM t
), a AS (
    SELECT code, price * volume AS amt FROM n WHERE cancel = 'F'
), s AS (
    SELECT code, min(amt) AS lo, max(amt) AS hi, count(*) AS code_count, avg(amt) AS code_mean,
           stddev_samp(amt) AS code_std, (max(amt) - min(amt)) / 200.0 AS width
    FROM a GROUP BY code
), b AS (
    SELECT a.code, CASE WHEN width = 0 THEN 1 WHEN amt = hi THEN 200
                        ELSE least(CAST(floor((amt - lo) / width) AS INTEGER) + 1, 200) END AS bin,
           lo, width, code_count, code_mean, code_std
    FROM a JOIN s USING (code)
)
SELECT code, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * width AS bin_low, count(*) AS n,
       code_count, code_mean, code_std
FROM b GROUP BY code, bin, lo, width, code_count, code_mean, code_std
