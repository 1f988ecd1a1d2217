-- uses: stored_trades, bars_1m
SELECT
    trade.ticker, ts_ns, seqnum, price, size, replace(conditions::VARCHAR, ' ', '') AS conditions,
    correction, venue_name AS exchange, eligible, date_trunc('minute', trade.ts) AS bar_ts,
    high AS bar_high, low AS bar_low, count AS bar_count
FROM stored_trades AS trade
JOIN venues ON venue_code = trade.exchange
LEFT JOIN bars_1m AS bar ON bar.ticker = trade.ticker AND bar.ts = date_trunc('minute', trade.ts)
WHERE wall_clock >= '2025-03-07 09:30:00' AND wall_clock < '2025-03-10 16:00:00'
