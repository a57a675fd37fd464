-- Tradable list: no indices, ETFs by name, main-board shares.
SELECT code, name, kind FROM securities
WHERE kind <> 'index' AND NOT contains(name, '指数')
  AND (contains(name, 'ETF')
       OR (kind = 'share' AND regexp_matches(code, '^(600|601|602|603|605|000|001|003|002|30)')))
