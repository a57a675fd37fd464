-- Exchange of every security code by the first matching prefix rule, and its qualified form.
WITH e AS (
    SELECT code,
           CASE WHEN lower(trim(code)) LIKE 'sh%' THEN 'SHSE'
                WHEN lower(trim(code)) LIKE 'sz%' THEN 'SZSE'
                WHEN regexp_matches(trim(code), '^(50|51|60|68|90|110|113|132|204)') THEN 'SHSE'
                WHEN regexp_matches(trim(code), '^(00|12|13|15|16|18|20|30|39|115)') THEN 'SZSE'
                WHEN regexp_matches(trim(code), '^[5679]') THEN 'SHSE'
                WHEN regexp_matches(trim(code), '^[48]') THEN 'BJSE'
                ELSE 'SHSE' END AS exchange
    FROM securities
)
SELECT code, exchange, exchange || '.' || right(trim(code), 6) AS qualified FROM e
