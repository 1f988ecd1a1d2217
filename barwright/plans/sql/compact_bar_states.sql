-- uses: bar_trades
SELECT
    time_bucket(INTERVAL 30 MINUTES, ts) AS ts, ticker, {bar_measures},
    count(DISTINCT file_name) AS states_before
FROM bar_trades
GROUP BY 1, 2
