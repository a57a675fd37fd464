-- Live trading USDT perpetuals and the history set of non-USDC perpetuals.
WITH a AS (
    SELECT symbol,
           bool_or(contract_type = 'PERPETUAL' AND status = 'TRADING' AND quote_asset = 'USDT') AS live,
           bool_or(contract_type = 'PERPETUAL' AND quote_asset <> 'USDC') AS history
    FROM contracts GROUP BY symbol
)
SELECT * FROM a WHERE live OR history
