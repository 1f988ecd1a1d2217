-- uses: bar_trades
SELECT date_trunc('month', day)::DATE AS ts, ticker, {bar_measures} FROM bar_trades GROUP BY 1, 2
