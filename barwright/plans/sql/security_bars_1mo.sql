-- uses: bar_trades, stored_snapshots
WITH owners AS (
    SELECT ticker, ts AS since, max(composite_figi) AS composite_figi
    FROM stored_snapshots
    WHERE ticker <> '' AND composite_figi <> ''
    GROUP BY 1, 2
)
SELECT
    date_trunc('month', day)::DATE AS ts, composite_figi, count(DISTINCT trade.ticker) AS tickers,
    {bar_measures}
FROM bar_trades AS trade ASOF JOIN owners ON trade.ticker = owners.ticker AND day >= since
GROUP BY 1, 2
