-- uses: bars_1m
SELECT
    ticker, day, count(change) AS return_count, sqrt(sum(change * change)) AS realized_vol,
    max(abs(change)) AS largest_move
FROM (
    SELECT
        ticker, timezone('America/New_York', timezone('UTC', ts))::DATE AS day,
        ln(close / lag(close) OVER (PARTITION BY ticker, day ORDER BY ts)) AS change
    FROM bars_1m
    WHERE close > 0
)
GROUP BY 1, 2
HAVING return_count > 0
