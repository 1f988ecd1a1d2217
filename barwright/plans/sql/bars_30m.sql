-- uses: bar_trades
SELECT time_bucket(INTERVAL 30 MINUTES, ts) AS ts, ticker, {bar_measures}
FROM bar_trades
GROUP BY 1, 2
