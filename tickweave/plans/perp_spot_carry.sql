-- Per live perpetual and day, its premium over the matching spot pair and the funding paid.
WITH b AS (
    SELECT market, symbol, close, open_ms FROM (
        SELECT *, CASE WHEN open_time >= 10000000000000 THEN open_time // 1000 ELSE open_time END AS open_ms
        FROM crypto_bars WHERE interval = '1h')
    QUALIFY row_number() OVER (PARTITION BY market, symbol, open_ms ORDER BY ingested_at DESC) = 1
), c AS (
    SELECT DISTINCT symbol, quote_asset, base_asset, regexp_extract(base_asset, '^(1000000|1000|100|1MIL)', 1) AS prefix
    FROM contracts WHERE listing_source = 'live' AND contract_type = 'PERPETUAL'
), p AS (
    SELECT symbol, substr(base_asset, length(prefix) + 1) || quote_asset AS spot_symbol,
           CASE prefix WHEN '' THEN 1 WHEN '1MIL' THEN 1000000 ELSE TRY_CAST(prefix AS INTEGER) END AS m
    FROM c
), h AS (
    SELECT p.symbol, p.spot_symbol, u.open_ms, CAST(make_timestamp(u.open_ms * 1000) AS DATE) AS date,
           u.close / nullif(m * s.close, 0) - 1 AS premium
    FROM p JOIN b u ON u.market = 'um' AND u.symbol = p.symbol
           JOIN b s ON s.market = 'spot' AND s.symbol = p.spot_symbol AND s.open_ms = u.open_ms
), f AS (
    SELECT symbol, CAST(make_timestamp(calc_time // 1000 * 1000000) AS DATE) AS date, TRY_CAST(last_funding_rate AS DOUBLE) AS rate
    FROM funding_rates
    QUALIFY row_number() OVER (PARTITION BY symbol, calc_time // 1000 ORDER BY calc_time DESC) = 1
), d AS (
    SELECT symbol, date, round(sum(rate), 10) AS funding FROM f GROUP BY symbol, date
)
SELECT h.symbol, h.date, spot_symbol, count(*) AS hours, avg(premium) AS premium_mean, min(premium) AS premium_min,
       max(premium) AS premium_max, last(premium ORDER BY open_ms) AS premium_last, any_value(funding) AS funding
FROM h LEFT JOIN d ON h.symbol = d.symbol AND h.date = d.date
GROUP BY h.symbol, h.date, spot_symbol
