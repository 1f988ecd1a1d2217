-- uses: bar_trades, session_bars
WITH closes AS (
    SELECT
        ticker, day, hour(wall_clock) * 60 + minute(wall_clock) AS minute,
        last(price ORDER BY ts_ns, seqnum, price) AS last_price
    FROM bar_trades
    WHERE wall_clock::TIME >= '09:30' AND wall_clock::TIME < '16:00'
    GROUP BY 1, 2, 3
), grid AS (
    SELECT * FROM session_bars, range(570, 960) AS minutes (minute) WHERE session = 'regular'
)
SELECT
    grid.ticker, grid.day, count(DISTINCT closes.minute) AS traded_minutes, open, close, vwap,
    avg(last_price) AS twap
FROM grid
ASOF JOIN closes
    ON grid.ticker = closes.ticker AND grid.day = closes.day AND grid.minute >= closes.minute
GROUP BY ALL
