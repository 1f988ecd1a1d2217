-- uses: decoded_trades
SELECT * EXCLUDE (day, is_test) FROM decoded_trades
