-- uses: bar_trades
SELECT ticker, day, ts_ns, seqnum, price, size, exchange FROM bar_trades
