-- Per hour, how the return over 24 hours ranks the next hour's return across perpetual contracts.
WITH b AS (
    SELECT symbol, close, open_ms FROM (
        SELECT *, CASE WHEN open_time >= 10000000000000 THEN open_time // 1000 ELSE open_time END AS open_ms
        FROM crypto_bars WHERE market = 'um' AND interval = '1h')
    QUALIFY row_number() OVER (PARTITION BY symbol, open_ms ORDER BY ingested_at DESC) = 1
), s AS (
    SELECT b.symbol, b.open_ms, b.close / p.close - 1 AS factor, n.close / b.close - 1 AS target
    FROM b JOIN b p ON b.symbol = p.symbol AND p.open_ms = b.open_ms - 24 * 3600000
           JOIN b n ON b.symbol = n.symbol AND n.open_ms = b.open_ms + 3600000
    WHERE p.close <> 0 AND b.close <> 0
), r AS (
    SELECT *, count(*) OVER (PARTITION BY open_ms) AS n,
           rank() OVER (PARTITION BY open_ms ORDER BY factor) + (count(*) OVER (PARTITION BY open_ms, factor) - 1) / 2 AS x,
           rank() OVER (PARTITION BY open_ms ORDER BY target) + (count(*) OVER (PARTITION BY open_ms, target) - 1) / 2 AS y,
           row_number() OVER (PARTITION BY open_ms ORDER BY factor, symbol) AS k
    FROM s
), g AS (
    SELECT open_ms, n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rank_ic,
           avg(target) FILTER ((k - 1) * 3 // n = 2) AS top_return, avg(target) FILTER ((k - 1) * 3 // n = 0) AS bottom_return
    FROM r WHERE n >= 3 GROUP BY open_ms, n
)
SELECT make_timestamp(open_ms * 1000) AS open_time, n, rank_ic, top_return, bottom_return, top_return - bottom_return AS long_short
FROM g
