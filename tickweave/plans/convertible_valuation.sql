-- Daily convertible-bond value, premium, double low and size against the underlying's close.
WITH b AS (SELECT DISTINCT * FROM daily_bars), k AS (
    SELECT split_part(code, '.', 2) AS six, date, close, volume FROM b
), bonds AS (
    SELECT code, underlying_code, conversion_price, coalesce(remaining_size, issued_size) AS size
    FROM securities WHERE kind = 'bond'
), j AS (
    SELECT bonds.code AS bond_code, k.date, bonds.underlying_code AS stock_code, k.close / 10 AS close,
           k.volume * 1000 AS volume, s.close AS share_close, bonds.conversion_price, bonds.size
    FROM k JOIN bonds ON k.six = bonds.code
    JOIN k s ON s.six = bonds.underlying_code AND s.date = k.date
), v AS (
    SELECT *, CASE WHEN 100 / conversion_price * share_close <> 0 THEN 100 / conversion_price * share_close END AS value
    FROM j
)
SELECT bond_code, date, stock_code, close, volume, share_close, value, close / value - 1 AS premium,
       close + (close / value - 1) * 1.0 AS double_low, size
FROM v
