-- Bars with positive quote volume; 1s and 1m bars all kept.
SELECT symbol, interval, market, open_time, quote_volume, volume FROM crypto_bars
WHERE quote_volume > 0 OR interval IN ('1s', '1m')
