-- uses: bars_1d
WITH priced AS (
    SELECT ticker, ts, close, liquidity, (ln(high) + ln(low)) / 2 AS middle
    FROM bars_1d
    WHERE low > 0
), steps AS (
    SELECT
        bar.ticker, bar.ts,
        2 * sqrt(greatest((ln(prior.close) - prior.middle) * (ln(prior.close) - bar.middle), 0))
            AS spread,
        abs(ln(bar.close / prior.close)) / nullif(bar.liquidity, 0) * 1e6 AS impact
    FROM priced AS bar ASOF JOIN priced AS prior ON bar.ticker = prior.ticker AND bar.ts > prior.ts
)
SELECT
    ticker, date_trunc('month', ts)::DATE AS month, count(spread) AS days, avg(spread) AS spread,
    avg(impact) AS impact_per_million,
    CASE WHEN days >= 10 THEN 'estimated' WHEN days > 0 THEN 'few days' ELSE 'no estimate' END
        AS status
FROM bars_1d LEFT JOIN steps USING (ticker, ts)
GROUP BY 1, 2
