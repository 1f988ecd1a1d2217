-- uses: bar_trades
SELECT
    file_name, ticker, ts, open, open_ts_ns, open_seqnum, high, low, close, close_ts_ns,
    close_seqnum, volume, liquidity, count
FROM (
    SELECT
        file_name, ticker, date_trunc('minute', ts) AS ts,
        min(ts_ns) AS open_ts_ns, first(seqnum ORDER BY ts_ns, seqnum) AS open_seqnum,
        max(ts_ns) AS close_ts_ns, last(seqnum ORDER BY ts_ns, seqnum) AS close_seqnum,
        {bar_measures}
    FROM bar_trades
    GROUP BY 1, 2, 3
)
