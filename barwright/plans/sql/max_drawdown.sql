-- uses: bars_1m
WITH falls AS (
    SELECT
        ticker, ts, close,
        max(close) OVER (PARTITION BY ticker ORDER BY ts) AS peak,
        (peak - close) / peak AS drawdown
    FROM bars_1m
    WHERE close > 0
), worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY -drawdown, ts) = 1
)
SELECT
    ticker,
    worst.drawdown AS max_drawdown,
    min(falls.ts) FILTER (falls.close = worst.peak) AS peak_ts,
    worst.peak AS peak_close,
    worst.ts AS trough_ts,
    worst.close AS trough_close,
    min(falls.ts) FILTER (worst.drawdown > 0 AND falls.ts > worst.ts AND falls.close >= worst.peak)
        AS recovery_ts
FROM worst JOIN falls USING (ticker)
GROUP BY ALL
