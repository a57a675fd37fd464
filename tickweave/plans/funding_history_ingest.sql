-- Typed funding rows, one per (symbol, funding second), latest calculation kept.
WITH f AS (
    SELECT *, calc_time - calc_time % 1000 AS fms FROM funding_rates
    QUALIFY row_number() OVER (PARTITION BY symbol, calc_time - calc_time % 1000 ORDER BY calc_time DESC) = 1
)
SELECT symbol, make_timestamp(fms * 1000) AS funding_time, CAST(funding_interval_hours AS INTEGER) AS funding_interval_hours,
       TRY_CAST(last_funding_rate AS DOUBLE) AS funding_rate, TRY_CAST(mark_price AS DOUBLE) AS mark_price
FROM f
