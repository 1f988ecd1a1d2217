-- uses: bars_1d
WITH complete AS (
    SELECT
        ticker, ts,
        avg(close) OVER recent AS sma_20,
        max(high) OVER recent AS high_20,
        min(low) OVER recent AS low_20,
        avg(volume) OVER recent AS avg_volume_20,
        sum(liquidity) OVER recent / nullif(sum(volume) OVER recent, 0) AS vwap_20,
        volume / nullif(avg_volume_20, 0) AS relative_volume
    FROM bars_1d
    WINDOW recent AS (PARTITION BY ticker ORDER BY ts ROWS 19 PRECEDING)
    QUALIFY count(*) OVER recent = 20
)
SELECT ticker, ts AS day, close, complete.* EXCLUDE (ticker, ts)
FROM bars_1d LEFT JOIN complete USING (ticker, ts)
