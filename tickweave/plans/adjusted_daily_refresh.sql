-- Forward-adjusted daily share bars with float shares, float cap and turnover.
WITH sh AS (
    SELECT code AS six FROM securities WHERE kind = 'share'
), bars AS (
    SELECT DISTINCT b.*, split_part(b.code, '.', 2) AS six FROM daily_bars b
    WHERE split_part(b.code, '.', 2) IN (SELECT six FROM sh)
), first_bar AS (
    SELECT six, min(date) AS first_date FROM bars GROUP BY six
), ev AS (
    SELECT code AS six, CAST(TRY_STRPTIME(CAST(ex_date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
           sum(coalesce(dividend_or_float_before, 0)) AS cash,
           sum(coalesce(rights_price_or_total_before, 0)) AS rights_price,
           sum(coalesce(bonus_or_float_after, 0)) AS bonus,
           sum(coalesce(rights_or_total_after, 0)) AS rights
    FROM (SELECT DISTINCT * FROM corporate_actions) WHERE category = 'ex_rights' GROUP BY 1, 2
), ev2 AS (
    SELECT ev.* FROM ev JOIN first_bar USING (six) WHERE date >= first_date
), tl AS (
    SELECT coalesce(bars.six, ev2.six) AS six, coalesce(bars.date, ev2.date) AS date, bars.code,
           bars.open, bars.high, bars.low, bars.close, bars.volume, bars.amount, bars.six IS NOT NULL AS is_bar,
           coalesce(ev2.cash, 0) AS cash, coalesce(ev2.rights_price, 0) AS rights_price,
           coalesce(ev2.bonus, 0) AS bonus, coalesce(ev2.rights, 0) AS rights
    FROM bars FULL JOIN ev2 ON bars.six = ev2.six AND bars.date = ev2.date
), c AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (
        PARTITION BY six ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_close
    FROM tl
), p AS (
    SELECT *, (10 * lag(raw_close) OVER (PARTITION BY six ORDER BY date) - cash + rights * rights_price)
              / NULLIF(10 + rights + bonus, 0) AS preclose
    FROM c
), r AS (
    SELECT *, coalesce(lead(preclose) OVER (PARTITION BY six ORDER BY date) / NULLIF(raw_close, 0), 1) AS ratio FROM p
), a AS (
    SELECT *, product(ratio) OVER (
        PARTITION BY six ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj
    FROM r
), fl AS (
    SELECT code AS six, CAST(TRY_STRPTIME(CAST(ex_date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
           max(bonus_or_float_after) * 10000 AS fe
    FROM corporate_actions WHERE category IN ('rights_listing', 'capital_change', 'transfer_rights_listing')
    GROUP BY 1, 2
), b2 AS (
    SELECT a.*, fl.fe FROM a LEFT JOIN fl USING (six, date) WHERE is_bar
), f2 AS (
    SELECT *, coalesce(
        last_value(fe IGNORE NULLS) OVER (PARTITION BY six ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(fe IGNORE NULLS) OVER (PARTITION BY six ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS float_shares
    FROM b2
), o AS (
    SELECT code, date, open, high, low, close, adj,
           round_even(open * adj * 100, 0) / 100 AS open_adj, round_even(high * adj * 100, 0) / 100 AS high_adj,
           round_even(low * adj * 100, 0) / 100 AS low_adj, round_even(close * adj * 100, 0) / 100 AS close_adj,
           volume, amount, float_shares
    FROM f2 WHERE open <> 0
)
SELECT *, float_shares * close_adj AS float_cap,
       round_even(volume / NULLIF(float_shares, 0) * 100 * 1e5, 0) / 1e5 AS turnover
FROM o
