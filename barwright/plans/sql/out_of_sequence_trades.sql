-- uses: stored_trades
SELECT ticker, day, seqnum, ts_ns, max(ts_ns) OVER lower_numbers - ts_ns AS behind_ns
FROM stored_trades
WHERE seqnum <> 0
WINDOW lower_numbers AS (
    PARTITION BY ticker, day ORDER BY seqnum RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY behind_ns > 0
