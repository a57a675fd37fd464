-- Daily share bars with name (trailing blanks trimmed) and industry.
WITH b AS (SELECT DISTINCT * FROM daily_bars)
SELECT b.code, b.date, rtrim(s.name) AS name, s.industry, b.open, b.high, b.low, b.close, b.volume, b.amount
FROM b JOIN securities s ON split_part(b.code, '.', 2) = s.code AND s.kind = 'share'
