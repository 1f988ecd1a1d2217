-- uses: bar_trades
SELECT day AS ts, ticker, {bar_measures} FROM bar_trades GROUP BY 1, 2
