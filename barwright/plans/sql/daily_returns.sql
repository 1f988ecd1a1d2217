-- uses: bars_1d
SELECT
    ticker, ts AS day, lag(ts) OVER by_day AS previous_day, close,
    lag(close) OVER by_day AS previous_close, volume,
    (close - previous_close) / previous_close AS ret,
    (open - previous_close) / previous_close AS overnight_ret
FROM bars_1d
WHERE close > 0
WINDOW by_day AS (PARTITION BY ticker ORDER BY ts)
QUALIFY previous_day IS NOT NULL
