-- Minute bars over the half-open range [2024-12-31 09:30, 2024-12-31 13:00).
SELECT timezone('UTC', datetime) AS datetime, code, open, high, low, close, volume, amount
FROM minute_bars
WHERE timezone('UTC', datetime) >= TIMESTAMP '2024-12-31 09:30:00'
  AND timezone('UTC', datetime) < TIMESTAMP '2024-12-31 13:00:00'
