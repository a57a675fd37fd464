-- Per share and day, amounts traded by parent orders of at least 200,000 on either side.
WITH f AS (
    SELECT CASE split_part(symbol, '.', 2) WHEN 'SH' THEN 'SHSE' WHEN 'SZ' THEN 'SZSE' WHEN 'BJ' THEN 'BJSE' END
               || '.' || split_part(symbol, '.', 1) AS code,
           make_date(trade_date // 10000, (trade_date // 100) % 100, trade_date % 100) AS date,
           price_raw * volume AS size, buy_order_id, sell_order_id
    FROM (SELECT DISTINCT * FROM tick_trades) WHERE exec_type = 'F'
), o AS (
    SELECT code, date, 'B' AS side, sum(size) AS size FROM f WHERE buy_order_id IS NOT NULL GROUP BY code, date, buy_order_id
    UNION ALL
    SELECT code, date, 'S' AS side, sum(size) AS size FROM f WHERE sell_order_id IS NOT NULL GROUP BY code, date, sell_order_id
), l AS (
    SELECT code, date, sum(size) FILTER (side = 'B') AS bought, sum(size) FILTER (side = 'S') AS sold,
           count(*) FILTER (side = 'B') AS buys, count(*) FILTER (side = 'S') AS sells
    FROM o WHERE size >= 2000000000 GROUP BY code, date
), a AS (
    SELECT code, date, sum(size) AS size FROM f GROUP BY code, date
)
SELECT a.code, a.date, a.size / 10000 AS amount, coalesce(bought, 0) / 10000 AS large_buy, coalesce(sold, 0) / 10000 AS large_sell,
       coalesce(buys, 0) AS buy_orders, coalesce(sells, 0) AS sell_orders,
       (coalesce(bought, 0) - coalesce(sold, 0)) / 10000 AS net,
       (coalesce(bought, 0) - coalesce(sold, 0)) / nullif(a.size, 0) AS net_share
FROM a LEFT JOIN l ON a.code = l.code AND a.date = l.date
