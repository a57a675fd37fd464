-- Per token, chain and snapshot, what wallets moved since the snapshot before.
WITH u AS (
    SELECT * FROM token_holders
    QUALIFY row_number() OVER (PARTITION BY code, chain, datetime, wallet_address) = 1
), w AS (
    SELECT code, lower(trim(chain)) AS chain, lower(trim(wallet_address)) AS wallet, datetime, sum(amount) AS amount
    FROM u WHERE trim(wallet_address) <> '' AND amount > 0 GROUP BY ALL
), s AS (
    SELECT code, chain, datetime, lag(datetime) OVER (PARTITION BY code, chain ORDER BY datetime) AS before,
           count(*) AS holders, sum(amount) AS amount, sum(amount * amount) / (sum(amount) * sum(amount)) AS concentration
    FROM w GROUP BY code, chain, datetime
), now AS (
    SELECT s.code, s.chain, s.datetime, w.wallet, w.amount FROM s JOIN w USING (code, chain, datetime)
), old AS (
    SELECT s.code, s.chain, s.datetime, w.wallet, w.amount
    FROM s JOIN w ON s.code = w.code AND s.chain = w.chain AND s.before = w.datetime
), m AS (
    SELECT code, chain, datetime,
           sum(CASE WHEN old.amount IS NULL THEN now.amount ELSE 0 END) AS entered,
           sum(CASE WHEN now.amount IS NULL THEN old.amount ELSE 0 END) AS gone,
           sum(coalesce(greatest(now.amount - old.amount, 0), 0)) AS bought,
           sum(CASE WHEN old.amount > now.amount THEN old.amount - now.amount ELSE 0 END) AS sold
    FROM now FULL JOIN old USING (code, chain, datetime, wallet) GROUP BY code, chain, datetime
)
SELECT code, chain, datetime, holders, s.amount, concentration,
       CASE WHEN before IS NOT NULL THEN round(entered, 4) END AS entered, CASE WHEN before IS NOT NULL THEN round(gone, 4) END AS "left",
       CASE WHEN before IS NOT NULL THEN round(CASE WHEN bought > 0 THEN bought ELSE 0 END, 4) END AS bought,
       CASE WHEN before IS NOT NULL THEN round(sold, 4) END AS sold
FROM s JOIN m USING (code, chain, datetime)
