-- Listing board of each share code by prefix, first match wins.
SELECT code,
       CASE WHEN regexp_matches(code, '^(600|601|602|603|605)') THEN 'sh_main'
            WHEN regexp_matches(code, '^(000|001|003)') THEN 'sz_main'
            WHEN code LIKE '002%' THEN 'sme'
            WHEN code LIKE '30%' THEN 'chinext'
            WHEN code LIKE '688%' THEN 'star'
            WHEN code LIKE '4%' THEN 'neeq_old'
            WHEN code LIKE '8%' THEN 'neeq'
            WHEN code LIKE '900%' THEN 'sh_b'
            WHEN code LIKE '200%' THEN 'sz_b'
            WHEN code LIKE '730%' THEN 'ipo_subscription'
            WHEN code LIKE '700%' OR code LIKE '080%' THEN 'rights_subscription'
       END AS board
FROM securities WHERE kind = 'share'
