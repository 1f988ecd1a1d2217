-- uses: bar_trades, daily_returns
WITH market AS (
    SELECT ticker AS benchmark, day, previous_day, ret AS x
    FROM daily_returns
    WHERE ticker = (SELECT ticker FROM bar_trades GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
SELECT
    ticker, benchmark, count(*) AS days,
    if(count(DISTINCT x) > 1, regr_slope(ret, x), NULL) AS beta,
    avg(ret) - beta * avg(x) AS alpha,
    if(count(DISTINCT x) > 1 AND count(DISTINCT ret) > 1, corr(ret, x), NULL) AS correlation
FROM daily_returns JOIN market USING (day, previous_day)
WHERE ticker <> benchmark
GROUP BY 1, 2
HAVING days >= 10
