-- Listed convertible bonds as of 2024-12-31, bonds being called (R, O) left out.
SELECT code AS bond_code,
       CASE WHEN code LIKE '11%' THEN 'SHSE' WHEN code LIKE '12%' THEN 'SZSE' END AS exchange,
       name AS bond_name, underlying_code AS stock_code, conversion_price, issued_size,
       coalesce(remaining_size, issued_size) AS size, list_date AS listing_date, redeem_flag
FROM securities
WHERE kind = 'bond' AND trim(name) <> '' AND list_date <= DATE '2024-12-31'
  AND NOT coalesce(redeem_flag IN ('R', 'O'), false)
