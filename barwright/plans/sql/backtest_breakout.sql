-- Each symbol's orders, one after another: the next is the first signal that goes the other way.
-- uses: bars_1m
WITH RECURSIVE signals AS (
    SELECT
        ticker, ts,
        count(*) OVER twenty = 20 AND close > max(high) OVER twenty AS buy,
        close < min(low) OVER (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS sell,
        lead(ts) OVER history AS next_ts,
        lead(open) OVER history AS next_open
    FROM bars_1m
    WHERE low > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY ts),
        twenty AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY (buy OR sell) AND next_ts IS NOT NULL
), fills (ticker, number, ts, price) AS (
    SELECT DISTINCT ticker, 0, TIMESTAMP '0001-01-01', 0::DOUBLE FROM signals
    UNION ALL
    SELECT ticker, number + 1, min(next_ts), arg_min(next_open, next_ts)
    FROM fills JOIN signals USING (ticker)
    WHERE signals.ts >= fills.ts AND if(number % 2 = 0, buy, sell)
    GROUP BY 1, 2
)
SELECT
    bought.ticker, bought.ts AS entry_ts, bought.price AS entry_price, sold.ts AS exit_ts,
    sold.price AS exit_price, (sold.price - bought.price) / bought.price AS ret
FROM fills AS bought
LEFT JOIN fills AS sold ON sold.ticker = bought.ticker AND sold.number = bought.number + 1
WHERE bought.number % 2 = 1
