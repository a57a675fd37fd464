-- The largest coin of each non-empty lower-cased ticker, ties by smaller id.
SELECT lower(symbol) AS ticker, id AS coin_id, market_cap FROM coin_markets
WHERE symbol IS NOT NULL AND symbol <> ''
QUALIFY row_number() OVER (PARTITION BY lower(symbol) ORDER BY market_cap DESC NULLS LAST, id) = 1
