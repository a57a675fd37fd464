-- Ex-rights events and float changes with real dates, one row per distinct input row.
WITH a AS (SELECT DISTINCT * FROM corporate_actions)
SELECT code, CAST(TRY_STRPTIME(CAST(ex_date AS VARCHAR), '%Y%m%d') AS DATE) AS ex_date, category,
       CASE WHEN category = 'ex_rights' THEN 'xdxr' ELSE 'float' END AS kind,
       dividend_or_float_before AS v1, rights_price_or_total_before AS v2,
       bonus_or_float_after AS v3, rights_or_total_after AS v4
FROM a
WHERE category IN ('ex_rights', 'rights_listing', 'capital_change', 'transfer_rights_listing')
