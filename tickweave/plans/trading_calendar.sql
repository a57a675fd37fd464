-- Trading dates of share bars (bond codes 11xxxx on SHSE and 12xxxx on SZSE
-- excluded) with a non-zero open, numbered from 0.
WITH d AS (
    SELECT DISTINCT date FROM daily_bars
    WHERE open <> 0
      AND NOT (code LIKE 'SHSE.11%' OR code LIKE 'SZSE.12%')
)
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS day_index FROM d
