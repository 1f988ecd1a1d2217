-- uses: bars_1m
SELECT
    ticker, ts, close,
    (sum(volume) OVER so_far)::BIGINT AS day_volume,
    max(high) OVER so_far AS day_high,
    min(low) OVER so_far AS day_low,
    sum(liquidity) OVER so_far / nullif(day_volume, 0) AS day_vwap
FROM bars_1m
WINDOW so_far AS (
    PARTITION BY ticker, timezone('America/New_York', timezone('UTC', ts))::DATE ORDER BY ts
)
