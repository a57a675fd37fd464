-- Every minute bar, copies included, with its yyyyMM month.
SELECT timezone('UTC', datetime) AS datetime, code, open, high, low, close, volume, amount,
       CAST(year(timezone('UTC', datetime)) * 100 + month(timezone('UTC', datetime)) AS INTEGER) AS month
FROM minute_bars
