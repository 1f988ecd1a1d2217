-- uses: bar_trades
SELECT ticker, bar_no, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns, {bar_measures}
FROM (
    SELECT *, ((sum(size) OVER so_far - size) // 10000)::BIGINT AS bar_no
    FROM bar_trades
    WINDOW so_far AS (
        PARTITION BY ticker ORDER BY ts_ns, seqnum, price, size ROWS UNBOUNDED PRECEDING
    )
)
GROUP BY 1, 2
