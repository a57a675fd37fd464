-- One perpetual row per symbol, the live listing preferred.
SELECT symbol, status, timezone('UTC', onboard_date) AS onboard_date, timezone('UTC', delivery_date) AS delivery_date,
       listing_source
FROM contracts WHERE contract_type = 'PERPETUAL'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY (listing_source = 'live') DESC) = 1
