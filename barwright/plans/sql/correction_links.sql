-- uses: stored_trades
SELECT
    ticker, day, exchange, raw_id,
    count(*) AS reports,
    first(price ORDER BY ts_ns, seqnum, price, correction) AS first_price,
    first(correction ORDER BY ts_ns, seqnum, price, correction) AS first_correction,
    last(price ORDER BY ts_ns, seqnum, price, correction) AS last_price,
    last(correction ORDER BY ts_ns, seqnum, price, correction) AS last_correction,
    max(ts_ns) - min(ts_ns) AS delay_ns
FROM stored_trades
WHERE raw_id <> ''
GROUP BY 1, 2, 3, 4
HAVING max(correction) > 0
