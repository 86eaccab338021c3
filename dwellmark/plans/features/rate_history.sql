-- uses: rate_feed_ingest
-- The rate features of each month, for the series as stored and as revised by the latest release.
WITH series AS (
    SELECT false AS revised, rate_month, loanrate FROM loan_rates
    UNION ALL
    SELECT true, rate_month, coalesce(release.loanrate, loan_rates.loanrate)
    FROM loan_rates FULL JOIN (FROM rate_feed_ingest WHERE loanrate IS NOT NULL) AS release USING (rate_month)
), looking_back AS (
    SELECT revised, rate_month AS contract_ym, lag(loanrate) OVER in_order AS loanrate_1m,
           list(round(100 * loanrate)) OVER (in_order ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS earlier
    FROM series
    WINDOW in_order AS (PARTITION BY revised ORDER BY rate_month)
)
SELECT revised, contract_ym, loanrate_1m,
       if(list_count(earlier[-3:]) = 3, round_even(list_sum(earlier[-3:]) / 3, 0) / 100, NULL) AS loanrate_3m,
       if(list_count(earlier[-6:]) = 6, round_even(list_sum(earlier[-6:]) / 6, 0) / 100, NULL) AS loanrate_6m,
       if(list_count(earlier) = 12, round_even(list_sum(earlier) / 12, 0) / 100, NULL) AS loanrate_12m
FROM looking_back
