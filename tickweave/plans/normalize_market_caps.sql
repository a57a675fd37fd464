-- Coin catalog with upper-case tickers and market-cap to diluted-value ratio.
SELECT id, CASE WHEN upper(trim(symbol)) <> '' THEN upper(trim(symbol)) END AS ticker, name, current_price, market_cap,
       market_cap_rank, total_supply, circulating_supply,
       CASE WHEN fully_diluted_valuation IS NULL OR fully_diluted_valuation = 0 THEN 1.0
            WHEN market_cap IS NULL THEN NULL
            ELSE market_cap / fully_diluted_valuation END AS mcap_fdv_ratio
FROM coin_markets
