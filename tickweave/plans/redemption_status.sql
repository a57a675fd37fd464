-- Trigger ratio, unsafe-day count, status and at-risk flag of each bond.
WITH t AS (
    SELECT code, trigger_ratio, redeem_flag,
           regexp_replace(coalesce(redeem_count_text, ''), '<[^>]*>', '', 'g') AS txt
    FROM securities WHERE kind = 'bond'
)
SELECT code AS bond_code,
       TRY_CAST(regexp_replace(trigger_ratio, '[\s%]', '', 'g') AS DOUBLE) AS trigger_ratio,
       CASE WHEN contains(txt, '/') THEN TRY_CAST(trim(split_part(txt, '/', 1)) AS INTEGER) ELSE 30 END AS unsafe_days,
       CASE redeem_flag WHEN 'R' THEN 'announced' WHEN 'O' THEN 'will_announce' WHEN 'G' THEN 'not_calling'
                        WHEN 'B' THEN 'condition_met' ELSE 'none' END AS status,
       coalesce(redeem_flag IN ('R', 'O', 'B'), false) AS at_risk
FROM t
