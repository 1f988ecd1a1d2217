-- uses: accepted_trades
SELECT * FROM accepted_trades WHERE file_name IS NOT NULL
