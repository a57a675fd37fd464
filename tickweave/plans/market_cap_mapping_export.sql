-- Contracts mapped to the largest coin sharing their base ticker.
WITH s AS (SELECT DISTINCT symbol FROM contracts), q AS (
    SELECT symbol, CASE WHEN symbol LIKE '%USDT' AND length(symbol) > 4 THEN left(symbol, length(symbol) - 4)
                WHEN symbol LIKE '%USDC' AND length(symbol) > 4 THEN left(symbol, length(symbol) - 4)
                WHEN symbol LIKE '%BUSD' AND length(symbol) > 4 THEN left(symbol, length(symbol) - 4)
                WHEN symbol LIKE '%FDUSD' AND length(symbol) > 5 THEN left(symbol, length(symbol) - 5)
                WHEN symbol LIKE '%TUSD' AND length(symbol) > 4 THEN left(symbol, length(symbol) - 4)
                WHEN symbol LIKE '%DAI' AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
                WHEN symbol LIKE '%USD' AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
                WHEN symbol LIKE '%EUR' AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
                WHEN symbol LIKE '%BNB' AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
                WHEN symbol LIKE '%BTC' AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
                WHEN symbol LIKE '%ETH' AND length(symbol) > 3 THEN left(symbol, length(symbol) - 3)
                ELSE symbol END AS q FROM s
), b AS (
    SELECT symbol, CASE WHEN q LIKE '1000000%' THEN substr(q, 8) WHEN q LIKE '1000%' THEN substr(q, 5)
                WHEN q LIKE '100%' THEN substr(q, 4) WHEN q LIKE '1MIL%' THEN substr(q, 5) ELSE q END AS base FROM q
), t AS (
    SELECT lower(symbol) AS ticker, id AS coin_id, market_cap, total_supply, circulating_supply FROM coin_markets
    WHERE symbol IS NOT NULL AND symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(symbol) ORDER BY market_cap DESC NULLS LAST, id) = 1
)
SELECT b.symbol, b.base, t.coin_id, t.market_cap, t.total_supply, t.circulating_supply
FROM b JOIN t ON lower(b.base) = t.ticker
