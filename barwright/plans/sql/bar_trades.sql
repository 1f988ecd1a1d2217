-- uses: stored_trades
SELECT * FROM stored_trades WHERE eligible
