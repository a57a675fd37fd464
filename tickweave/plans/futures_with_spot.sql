-- Live USDT futures that trade and whose pair trades on spot with spot permission; no dated contracts.
SELECT DISTINCT ON (symbol) symbol, base_asset, quote_asset FROM contracts
WHERE symbol LIKE '%USDT' AND listing_source = 'live' AND status = 'TRADING' AND quote_asset = 'USDT' AND spot_status = 'TRADING'
  AND coalesce(len(list_filter(spot_permissions, lambda p: list_contains(p, 'SPOT'))) > 0, false)
