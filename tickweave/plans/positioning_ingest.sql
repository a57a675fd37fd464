-- Positioning rows keyed by symbol and five-minute slot, latest create time per slot.
WITH m AS (
    SELECT *, epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS cms FROM market_metrics
), s AS (
    SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY symbol, cms - cms % 300000 ORDER BY cms DESC) = 1
)
SELECT symbol, make_timestamp((cms - cms % 300000) * 1000) AS datetime, sum_open_interest, sum_open_interest_value,
       count_toptrader_long_short_ratio, sum_toptrader_long_short_ratio, count_long_short_ratio,
       sum_taker_long_short_vol_ratio
FROM s
