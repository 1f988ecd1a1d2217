-- uses: eligible_trades
SELECT
    ticker, day, ts_ns, seqnum, price,
    list_median(prices) AS median_price, len(prices)::INT AS neighbours
FROM (
    SELECT *, list(price) OVER around AS prices
    FROM eligible_trades
    WINDOW around AS (
        PARTITION BY ticker, day ORDER BY ts_ns, seqnum, price
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE neighbours >= 4 AND abs(price - median_price) > abs(median_price) / 10 + 1e-7
